"""Operations on rasters in long format: one row per pixel ``(px, py)``, one column per band.

A masked pixel has no row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr

from landgauge.execution import (
    input_bytes,
    materialize_pixels,
    hint_sort_merge_join,
    spread,
    repartition_by_size,
    estimate_partition_count,
)
from landgauge.functions.crs import KNOWN_CRS, LON_LAT, convert_x
from landgauge.functions.expressions import explode_range, double, floor_div, lookup
from landgauge.functions.grid import Grid, tile_id_expr, tile_indices
from landgauge.operators.pruning import prefilter_by_id_bitmap
from landgauge.operators.rectangles import BOUNDS, join_points, join_rectangles
from landgauge.operators.runs import RUN_END

# A pixel counts as inside a box if its overlap fraction exceeds this threshold.
MIN_BOX_SHARE = double(1e-6)
_RUN_LENGTH = 8
_MIN_WINDOW_SIZE = 64

# Partition keys: sheets (tiles of an image's own grid) for per-image work, plots (tiles of the common grid) across images.
SHEET, SHEET_SIZE = "sheet", 128
PLOT, PLOT_SIZE = "plot", 16

# Array column of the sheet IDs in an image's footprint. Each limit amounts to a few MB, as catalog rows or as one array.
SHEETS = "sheets"
MAX_SHEETS_PER_TASK = 2**15
MAX_SHEETS_PER_IMAGE = 2**20

# With this many plots per side, a sheet's plots fit in a 64-bit bitmap.
_PLOTS_PER_SHEET_SIDE = SHEET_SIZE // PLOT_SIZE

# Estimated join fan-out per pixel, since the bounding boxes of a town and its subdivisions overlap.
_BOXES_PER_PIXEL = 4

# Roughly the on-disk size of a catalog with tens of thousands of images.
MAX_BROADCAST_CATALOG_BYTES = 2**20

# SQL predicate: the centre of a source pixel lies within its image's ``footprint_in_pixels``.
IN_FOOTPRINT = (
    "px >= least_px AND px <= greatest_px AND py >= least_py AND py <= greatest_py"
)


def footprint_in_pixels() -> list[str]:
    """Return SQL expressions that derive the bounds used by ``IN_FOOTPRINT`` from an image's grid columns."""
    return [
        "ceil((xmin - x0) / cell_size - 0.5D) AS least_px",
        "floor((xmax - x0) / cell_size - 0.5D) AS greatest_px",
        "ceil((y0 - ymax) / cell_size - 0.5D) AS least_py",
        "floor((y0 - ymin) / cell_size - 0.5D) AS greatest_py",
    ]


def with_sheets(images: DataFrame, pixels: DataFrame) -> DataFrame:
    """Add each footprint's ``SHEETS`` to a large catalog, so that ``align`` need not scan the pixels for them.

    The catalog is returned unchanged if there are too many sheets, as when footprints far exceed their stored pixels.
    """
    if _is_small_catalog(images):
        return images
    footprints = images.selectExpr("*", *footprint_in_pixels())
    x_range, y_range = (
        [floor_div(f"{bound}_{axis}", SHEET_SIZE) for bound in ("least", "greatest")]
        for axis in ("px", "py")
    )
    sheet_count = " * ".join(
        f"(abs(double({last}) - {first}) + 1D)" for first, last in (x_range, y_range)
    )
    total_sheets, max_sheets = footprints.selectExpr(
        f"sum({sheet_count})", f"max({sheet_count})"
    ).first()
    if (
        total_sheets is None
        or total_sheets > MAX_SHEETS_PER_TASK * estimate_partition_count(pixels, images)
        or max_sheets > MAX_SHEETS_PER_IMAGE
    ):
        return images
    column_sheet_ids = (
        f"transform(sequence({', '.join(y_range)}), y -> {tile_id_expr(1, 'x', 'y')})"
    )
    sheet_ids = (
        f"flatten(transform(sequence({', '.join(x_range)}), x -> {column_sheet_ids}))"
    )
    return footprints.selectExpr(*images.columns, f"{sheet_ids} AS {SHEETS}")


def join_images(pixels: DataFrame, images: DataFrame) -> DataFrame:
    """Join pixels to their image's columns and add their ``SHEET``. Pixels of uncatalogued images are dropped.

    A small catalog is broadcast. A larger one is replicated per non-empty sheet and joined on image and sheet, so that
    no task holds an entire large image, or the entire catalog, which is many times larger in memory than on disk.
    If the catalog has a ``SHEETS`` column, those sheets are used instead, and pixels in other sheets are dropped.
    """
    pixels = pixels.selectExpr("*", f"{tile_id_expr(SHEET_SIZE)} AS {SHEET}")
    join_keys = ["image_id", SHEET]
    if _is_small_catalog(images):
        return pixels.join(broadcast(images), "image_id")
    num_partitions = estimate_partition_count(pixels, images)
    catalog = repartition_by_size(images, "image_id")
    if SHEETS in images.columns:
        sheets = catalog.withColumn(SHEET, explode(SHEETS)).drop(SHEETS)
    else:
        sheets = (
            pixels.select(join_keys)
            .distinct()
            .join(hint_sort_merge_join(catalog), "image_id")
        )
    sheets = sheets.repartition(num_partitions, *join_keys)
    return (
        prefilter_by_id_bitmap(pixels, images, "image_id")
        .repartition(num_partitions, *join_keys)
        .join(sheets.hint("shuffle_hash"), join_keys)
    )


def by_plot(pixels: DataFrame, x: str = "px", y: str = "py") -> DataFrame:
    """Add ``PLOT`` and repartition by it with bounded partition sizes. Grouping within a plot needs no further shuffle."""
    return repartition_by_size(
        pixels.withColumn(PLOT, expr(tile_id_expr(PLOT_SIZE, x, y))), PLOT
    )


def align(
    pixels: DataFrame,
    images: DataFrame,
    target_grid: Grid,
    image_columns: Sequence[str] = (),
) -> DataFrame:
    """Resample catalogued images by nearest neighbour: each target pixel takes the source pixel containing its centre.

    The source indices become ``source_px`` and ``source_py``, and ``SHEET`` and ``image_columns`` are added.
    Pixels of uncatalogued images are dropped, as are those outside their image's footprint, which makes it safe
    to filter images by footprint. Each source pixel computes the target centres it contains, so no pixel lookup
    is needed.
    """

    def first_column_expr(px: str) -> str:
        return f"ceil((x_offset + ({px}) * x_step) / {double(target_grid.cell_size)} - 0.5D)"

    def first_row_expr(y: str) -> str:
        crs_cases = (
            f"WHEN {crs_no} THEN {target_grid.v(y, crs)}"
            for crs_no, crs in enumerate(KNOWN_CRS)
        )
        return f"ceil(CASE crs_no {' '.join(crs_cases)} END - 0.5D)"

    # The x axis maps linearly between all supported CRSs, so compute its offset and step once per image.
    image_transforms = images.selectExpr(
        "image_id",
        *image_columns,
        f"{lookup('crs', {crs: crs_no for crs_no, crs in enumerate(KNOWN_CRS)})} AS crs_no",
        f"{convert_x('x0', 'crs', target_grid.crs)} - {double(target_grid.x0)} AS x_offset",
        f"{convert_x('cell_size', 'crs', target_grid.crs)} AS x_step",
        "y0",
        "cell_size",
        *footprint_in_pixels(),
        *([SHEETS] if SHEETS in images.columns else []),
    )
    passthrough_columns = [
        *(name for name in pixels.columns if name not in ("px", "py")),
        *image_columns,
        SHEET,
    ]
    return (
        join_images(pixels, image_transforms)
        .filter(IN_FOOTPRINT)
        .selectExpr(
            "*",
            "y0 - py * cell_size AS y_top",
            "y0 - (py + 1D) * cell_size AS y_bottom",
        )
        .selectExpr(
            *passthrough_columns,
            "px AS source_px",
            "py AS source_py",
            f"{first_column_expr('px')} AS px_from",
            f"{first_column_expr('px + 1D')} AS px_until",
            f"{first_row_expr('y_top')} AS py_from",
            f"{first_row_expr('y_bottom')} AS py_until",
        )
        .transform(_explode_pixel_ranges)
    )


def aggregate_per_pixel(
    pixels: DataFrame, by: Sequence[str], **aggregates: tuple[str, str]
) -> DataFrame:
    """Group by the ``by`` columns and pixel. Each aggregate is a (function, band) pair, e.g. ``("max", "st_b10")``.

    Few rows in a file share a pixel, so a plain aggregation would shuffle nearly all of them. Instead, runs of
    eight adjacent pixels are packed into one shuffle row with a single key.
    """
    slot = f"int(px & {_RUN_LENGTH - 1})"
    slot_aggregates = (
        expr(f"{function}(if({slot} = {i}, {band}, NULL)) AS {name}_{i}")
        for name, (function, band) in aggregates.items()
        for i in range(_RUN_LENGTH)
    )

    def unpack_expr(name: str) -> str:
        return f"CASE slot {' '.join(f'WHEN {i} THEN {name}_{i}' for i in range(_RUN_LENGTH))} END AS {name}"

    return (
        pixels.groupBy(*by, expr(f"{floor_div('px', _RUN_LENGTH)} AS run"), "py")
        .agg(expr(f"bit_or(shiftleft(1, {slot})) AS filled"), *slot_aggregates)
        .selectExpr("*", f"explode(sequence(0, {_RUN_LENGTH - 1})) AS slot")
        .filter("shiftright(filled, slot) & 1 = 1")
        .selectExpr(
            *by,
            f"run * {_RUN_LENGTH} + slot AS px",
            "py",
            *map(unpack_expr, aggregates),
        )
    )


def max_per_pixel(
    pixels: DataFrame, bands: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each band's maximum per pixel and ``by`` group. This also removes duplicates."""
    return aggregate_per_pixel(pixels, by, **{band: ("max", band) for band in bands})


def deduplicate_image_pixels(
    pixels: DataFrame, bands: Sequence[str], image_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each image's pixels, retaining ``image_columns``. Duplicates always share a ``SHEET``."""
    return max_per_pixel(pixels, bands, by=["image_id", SHEET, *image_columns]).drop(
        SHEET
    )


def clip_to_boxes(
    pixels: DataFrame,
    boxes: DataFrame,
    grid: Grid,
    image_box_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return one row per pixel and overlapping box, with the box's columns except its bounds, partitioned by ``PLOT``.

    If given, ``image_box_pairs`` (``image_id`` plus box columns) restricts each box to the pixels of its paired images.
    Boxes are joined to the non-empty plots first, so each pixel is shuffled once, regardless of box size.
    """
    pixels = materialize_pixels(pixels).selectExpr(
        "*", f"{tile_id_expr(PLOT_SIZE)} AS {PLOT}"
    )
    plot_boxes = _join_plots(
        _to_pixel_windows(boxes, grid),
        pixels,
        [] if image_box_pairs is None else ["image_id"],
    )
    condition = f"{_overlap_fraction('px', 'u')} * {_overlap_fraction('py', 'v')} > {MIN_BOX_SHARE}"
    if image_box_pairs is not None:
        plot_boxes = plot_boxes.join(
            image_box_pairs, image_box_pairs.columns, "left_semi"
        ).withColumnRenamed("image_id", "paired_id")
        # Use XOR: Catalyst would treat a plain equality as a join key and shuffle a plot's images to different partitions.
        condition += " AND (image_id ^ paired_id) = 0"
    num_partitions = estimate_partition_count(pixels, boxes, growth=_BOXES_PER_PIXEL)
    return (
        pixels.repartition(num_partitions, PLOT)
        .join(hint_sort_merge_join(plot_boxes.repartition(num_partitions, PLOT)), PLOT)
        .filter(condition)
        .drop("paired_id", "u_min", "u_max", "v_min", "v_max")
    )


def box_extents(boxes: DataFrame, grid: Grid) -> DataFrame:
    """Replace each box's bounds with the first and last pixel column and row that overlap it."""
    extent_exprs = []
    for index, axis in (("px", "u"), ("py", "v")):
        extent_exprs += [
            f"floor({axis}_min + {MIN_BOX_SHARE}) AS first_{index}",
            f"ceil({axis}_max - {MIN_BOX_SHARE}) - 1 AS last_{index}",
        ]
    return _to_pixel_coordinates(boxes, grid).selectExpr(
        *boxes.drop(*BOUNDS).columns, *extent_exprs
    )


def box_cells(boxes: DataFrame, grid: Grid, factor: int) -> DataFrame:
    """Return each box's cells of ``factor`` by ``factor`` pixels, with each cell's ``pixel_count`` inside the box.

    Pixels are counted without enumerating them: each axis splits into first, interior and last pixels, and within
    each of the nine resulting parts all pixels have the same overlap fraction.
    """

    def segments_expr(axis: str, cell: str) -> str:
        first = f"floor({axis}_min)"
        last = f"floor({axis}_max)"
        spans = [
            (first, first),
            (f"{first} + 1", f"{last} - 1"),
            (f"greatest({last}, {first} + 1)", last),
        ]
        structs = (
            f"named_struct('share', {_overlap_fraction(start, axis)}, 'pixels', "
            f"greatest(least({end} + 1, ({cell} + 1) * {factor}) - greatest({start}, {cell} * {factor}), 0))"
            for start, end in spans
        )
        return f"array({', '.join(structs)})"

    def explode_cells_expr(axis: str) -> str:
        first, last = (
            floor_div(f"floor({axis}_{bound})", factor) for bound in ("min", "max")
        )
        return f"explode(sequence({first}, {last}))"

    pixel_count = " + ".join(
        f"if(across[{i}].share * down[{j}].share > {MIN_BOX_SHARE}, across[{i}].pixels * down[{j}].pixels, 0)"
        for i in range(3)
        for j in range(3)
    )
    box_columns = boxes.drop(*BOUNDS).columns
    return (
        spread(
            _to_pixel_coordinates(boxes, grid).selectExpr(
                "*", f"{explode_cells_expr('u')} AS cell_x"
            ),
            *box_columns,
            "cell_x",
        )
        .selectExpr("*", f"{explode_cells_expr('v')} AS cell_y")
        .selectExpr(
            "*",
            f"{segments_expr('u', 'cell_x')} AS across",
            f"{segments_expr('v', 'cell_y')} AS down",
        )
        .selectExpr(
            *box_columns,
            "cell_x",
            "cell_y",
            f"explode(array_remove(array({pixel_count}), 0L)) AS pixel_count",
        )
    )


def covered_cells(
    coverage: DataFrame, boxes: DataFrame, grid: Grid, factor: int
) -> DataFrame:
    """Like ``box_cells``, but count only the pixels in one region's ``compact_coverage``.

    Each run splits into a partial cell at either end and full-height cells in between. These segments are summed
    across a cell's pixel columns before being exploded into cells, so interior pixels are never materialized.
    """
    last_row = f"coalesce({RUN_END}, py)" if RUN_END in coverage.columns else "py"
    runs = coverage.selectExpr(
        "px", "px AS west", "py AS south", "px AS east", f"{last_row} AS north"
    )
    x_overlap = _overlap_fraction("px", "u")
    trim_top, trim_bottom = (
        f"int({x_overlap} * {_overlap_fraction(row, 'v')} <= {MIN_BOX_SHARE})"
        for row in ("south", "north")
    )
    segments = f"""array(
        struct(head AS from_y, head AS to_y, least(until, (head + 1) * {factor}) - first AS pixels),
        struct(head + 1 AS from_y, tail - 1 AS to_y, bigint({factor}) AS pixels),
        struct(greatest(tail, head + 1) AS from_y, tail AS to_y, until - tail * {factor} AS pixels)
    )"""
    group_keys = [*boxes.drop(*BOUNDS).columns, "cell_x"]
    segment_totals = (
        join_rectangles(_to_pixel_windows(boxes, grid), runs, finest=_MIN_WINDOW_SIZE)
        .selectExpr(
            "*",
            f"greatest(south + {trim_top}, other_south) AS first",
            f"least(north - {trim_bottom}, other_north) + 1 AS until",
        )
        .filter(f"{x_overlap} > {MIN_BOX_SHARE} AND first < until")
        .selectExpr(
            "*",
            f"{floor_div('first', factor)} AS head",
            f"{floor_div('until - 1', factor)} AS tail",
        )
        .selectExpr("*", f"{floor_div('px', factor)} AS cell_x", f"inline({segments})")
        .filter("from_y <= to_y")
        .groupBy(*group_keys, "from_y", "to_y")
        .agg(expr("sum(pixels) AS pixels"))
    )
    cells = spread(segment_totals, *group_keys).selectExpr(
        "*", "explode(sequence(from_y, to_y)) AS cell_y"
    )
    return cells.groupBy(*group_keys, "cell_y").agg(expr("sum(pixels) AS pixel_count"))


def with_cells(pixels: DataFrame, factor: int | str) -> DataFrame:
    """Add ``cell_x`` and ``cell_y``, the indices of the ``factor`` by ``factor`` cell containing each pixel."""
    return pixels.selectExpr(
        "*",
        f"{floor_div('px', factor)} AS cell_x",
        f"{floor_div('py', factor)} AS cell_y",
    )


def unmask(
    pixels: DataFrame,
    domain: DataFrame,
    key: Sequence[str],
    fill_values: Mapping[str, float],
) -> DataFrame:
    """Left join ``domain`` to the raster's bands, using ``fill_values`` for masked pixels."""
    return domain.join(pixels, list(key), "left").fillna(dict(fill_values))


def sample(
    pixels: DataFrame, grid: Grid, other_pixels: DataFrame, other_grid: Grid
) -> DataFrame:
    """Add the bands of a raster on another grid, sampled at each pixel's centre. Pixels masked there are dropped."""
    centres = pixels.selectExpr(
        "*",
        f"floor({other_grid.u(grid.x('px + 0.5D', grid.crs), grid.crs)}) AS other_px",
        f"floor({other_grid.v(grid.y('py + 0.5D', grid.crs), grid.crs)}) AS other_py",
    )
    bands = other_pixels.withColumnsRenamed({"px": "other_px", "py": "other_py"})
    return centres.join(bands, ["other_px", "other_py"]).drop("other_px", "other_py")


def compute_overlap_weights(
    pixels: DataFrame, grid: Grid, target_grid: Grid
) -> DataFrame:
    """Return one row per source pixel and overlapping target ``(px, py)``; ``weight`` is the target fraction covered."""
    bands = [name for name in pixels.columns if name not in ("px", "py")]
    return (
        pixels.selectExpr(
            *bands,
            f"{target_grid.u(grid.x('px', grid.crs), grid.crs)} AS u_min",
            f"{target_grid.u(grid.x('px + 1', grid.crs), grid.crs)} AS u_max",
            f"{target_grid.v(grid.y('py', grid.crs), grid.crs)} AS v_min",
            f"{target_grid.v(grid.y('py + 1', grid.crs), grid.crs)} AS v_max",
        )
        .selectExpr("*", "floor(u_min) AS px_from", "ceil(u_max) AS px_until")
        .selectExpr("*", "floor(v_min) AS py_from", "ceil(v_max) AS py_until")
        .transform(_explode_pixel_ranges)
        .selectExpr(
            *bands,
            "px",
            "py",
            f"{_overlap_fraction('px', 'u')} * {_overlap_fraction('py', 'v')} AS weight",
        )
    )


def downsample_mean(
    pixels: DataFrame, band: str, grid: Grid, target_grid: Grid
) -> DataFrame:
    """Return a band's area-weighted mean and the ``observed_share`` for each target pixel."""
    return (
        compute_overlap_weights(pixels.select("px", "py", band), grid, target_grid)
        .groupBy("px", "py")
        .agg(
            expr(f"sum(weight * {band}) / sum(weight) AS {band}"),
            expr("least(sum(weight), 1D) AS observed_share"),
        )
    )


def _is_small_catalog(images: DataFrame) -> bool:
    return 0 < input_bytes(images) <= MAX_BROADCAST_CATALOG_BYTES


def _to_pixel_coordinates(boxes: DataFrame, grid: Grid) -> DataFrame:
    """Replace bounds in degrees with continuous pixel coordinates."""
    return boxes.selectExpr(
        *boxes.drop(*BOUNDS).columns,
        f"{grid.u('west', LON_LAT)} AS u_min",
        f"{grid.u('east', LON_LAT)} AS u_max",
        f"{grid.v('north', LON_LAT)} AS v_min",
        f"{grid.v('south', LON_LAT)} AS v_max",
    )


def _to_pixel_windows(boxes: DataFrame, grid: Grid) -> DataFrame:
    """Convert boxes to pixel coordinates, with their first and last pixel column and row as bounds."""
    return _to_pixel_coordinates(boxes, grid).selectExpr(
        "*",
        "floor(u_min) AS west",
        "floor(v_min) AS south",
        "floor(u_max) AS east",
        "floor(v_max) AS north",
    )


def _join_plots(windows: DataFrame, pixels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per window, overlapping non-empty ``PLOT`` and ``by`` group in that plot, without the bounds.

    The spatial join runs on whole sheets, each with a bitmap of its non-empty plots. This keeps the join small, even
    for a box that covers everything, and window-plot pairs are exploded only after repartitioning by input size.
    """

    def plot_bit_expr(x: str, y: str) -> str:
        return f"shiftleft(1L, int(pmod({y}, {_PLOTS_PER_SHEET_SIDE}) * {_PLOTS_PER_SHEET_SIDE} + pmod({x}, {_PLOTS_PER_SHEET_SIDE})))"

    def explode_plots_expr(name: str, axis: str) -> str:
        first, last = (
            floor_div(f"floor({axis}_{bound})", PLOT_SIZE) for bound in ("min", "max")
        )
        start = f"sheet_{name} * {_PLOTS_PER_SHEET_SIDE}"
        return f"explode(sequence(greatest({first}, {start}), least({last}, {start} + {_PLOTS_PER_SHEET_SIDE - 1})))"

    sheet_indices = (
        expr(f"{index} AS sheet_{name}")
        for index, name in zip(tile_indices(SHEET_SIZE), "xy", strict=True)
    )
    sheets = pixels.groupBy(*by, *sheet_indices).agg(
        expr(f"bit_or({plot_bit_expr(*tile_indices(PLOT_SIZE))}) AS filled")
    )
    sheet_windows = windows.withColumns(
        {name: expr(floor_div(name, SHEET_SIZE)) for name in BOUNDS}
    )
    # Also partition by u_min, or Catalyst could treat this shuffle as redundant with the groupBy's and remove it.
    return (
        repartition_by_size(
            join_points(sheet_windows, sheets, "sheet_x", "sheet_y", finest=1),
            "sheet_x",
            "sheet_y",
            "u_min",
        )
        .selectExpr("*", f"{explode_plots_expr('x', 'u')} AS plot_x")
        .selectExpr("*", f"{explode_plots_expr('y', 'v')} AS plot_y")
        .filter(f"(filled & {plot_bit_expr('plot_x', 'plot_y')}) != 0")
        .selectExpr(
            f"{tile_id_expr(1, 'plot_x', 'plot_y')} AS {PLOT}",
            *by,
            *windows.drop(*BOUNDS).columns,
        )
    )


def _overlap_fraction(index: str, axis: str) -> str:
    return f"greatest(least({axis}_max, {index} + 1D) - greatest({axis}_min, double({index})), 0D)"


def _explode_pixel_ranges(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per pixel in ``[px_from, px_until)`` by ``[py_from, py_until)``."""
    range_columns = ("px_from", "px_until", "py_from", "py_until")
    width = "(px_until - px_from)"
    return rows.selectExpr(
        "*", f"{explode_range(f'{width} * (py_until - py_from)')} AS nth"
    ).selectExpr(
        *(name for name in rows.columns if name not in range_columns),
        f"px_from + nth % {width} AS px",
        f"py_from + nth div {width} AS py",
    )
