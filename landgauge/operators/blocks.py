"""Exact pixel weights on fine grids, where a list of all covered pixels would be far larger than the raster.

Zones are encoded per block instead, and weights are computed only for the pixels that a raster stores.
Within a block, a zone is a few signed edges (the ``side_*`` columns). Each contributes +1 or -1 to every point
south of it, summing to 1 inside the zone and 0 outside. An interior block has one edge, along its north border.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.functions.expressions import double, floor_div, evaluate_once
from landgauge.functions.grid import Grid
from landgauge.operators.coverage import MIN_WEIGHT
from landgauge.operators.outline import split_edges_by_cell, sweep_columns
from landgauge.operators.runs import RUN_END, Runs, join_cells, get_shuffle_keys

# Block width and height in pixels, equal to the number of bits in a bigint.
BLOCK_SIZE = 64
_MAX_BLOCK_OFFSET = BLOCK_SIZE - 1


def block_coverage(
    zones: DataFrame, grid: Grid, key_cols: Sequence[str] = ("zone_key",)
) -> DataFrame:
    """Return the per-block edges of valid zones with their ``key_cols``, which must uniquely identify a zone.

    An edge runs from ``(side_west, side_y)`` to ``side_east``, in pixels from the origin of block ``(cx, cy)``, with
    ``side_slope`` and ``side_sign``. Interior blocks of tall zones are run-length encoded; see ``runs``.
    """
    boundary_edge = _edge_expr(
        sign="if(y1 = 0D AND y2 = 0D, 0D, signum(x2 - x1))",
        west="least(x1, x2)",
        east="greatest(x1, x2)",
        y="if(x1 < x2, y1, y2)",
        slope="if(x1 = x2, 0D, (y2 - y1) / (x2 - x1))",
    )
    # The boundary north of a block only determines which parts of its north border are inside the zone. That changes
    # where the boundary crosses this border, and is otherwise an integer constant, the remainder of `level`.
    enters = "double(y1 = 0D)"
    leaves = "double(y2 = 0D)"
    crossing_edge = _edge_expr(sign=f"{leaves} - {enters}", west="if(y1 = 0D, x1, x2)")
    north_border_edge = _edge_expr(sign="if(closes_cell, rint(level), 0D)")
    level_delta = f"x2 - x1 + {leaves} * (1D - x2) - {enters} * (1D - x1)"

    edges = f"if(step = 0, array({boundary_edge}, {crossing_edge}, {north_border_edge}), array({_edge_expr(sign='1D')}))"
    block_grid = grid.resized(grid.cell_size * BLOCK_SIZE)
    runs = Runs.plan(zones, block_grid, "cx", "cy")
    return (
        sweep_columns(
            split_edges_by_cell(zones, block_grid, key_cols),
            key_cols,
            level_delta,
            runs,
        )
        .selectExpr(
            *([*key_cols, RUN_END] if runs else key_cols),
            "cx",
            "cy + step AS cy",
            f"inline({edges})",
        )
        .filter("side_sign != 0D AND side_west < side_east")
    )


def compute_pixel_weights(blocks: DataFrame, pixels: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each raster pixel in every zone of a ``block_coverage`` that covers it."""
    crossings = _join_edges_to_pixel_columns(
        blocks, pixels.selectExpr("*", f"{floor_div('py', BLOCK_SIZE)} AS cy")
    )
    shuffle_keys = get_shuffle_keys(crossings)
    return (
        crossings.selectExpr("*", f"double(py & {_MAX_BLOCK_OFFSET}) AS row")
        .filter("high < row + 1D")
        .groupBy(*shuffle_keys, *_zone_columns(blocks), *pixels.columns)
        .agg(
            expr(f"least(sum(width * {_fraction_south_of_edge('row')}), 1D) AS weight")
        )
        .filter(f"weight > {MIN_WEIGHT}")
        .drop(*shuffle_keys)
    )


def compute_bitmap_weights(
    blocks: DataFrame, bitmaps: DataFrame, grid: Grid, by_centres: bool = False
) -> DataFrame:
    """Like ``compute_pixel_weights``, for a binary raster packed into one ``bitmap`` per ``px`` and block ``cy``.

    Vertical runs of equal-weight pixels share one row, so ``weight`` is their sum and ``pixel_m2`` their mean
    ground area. With ``by_centres``, a pixel counts fully if its centre is inside the zone and otherwise not at all.
    This avoids a sort, but individual rows may have negative weights.
    """
    # Within a block, pixel ground area is linear in the row index.
    first_m2, last_m2 = (
        grid.pixel_area(f"cy * {BLOCK_SIZE} + {row}") for row in (0, _MAX_BLOCK_OFFSET)
    )
    with_area = bitmaps.selectExpr(
        "*",
        f"{first_m2} AS first_m2",
        f"({last_m2} - {first_m2}) / {_MAX_BLOCK_OFFSET} AS m2_per_row",
    )
    crossings = _join_edges_to_pixel_columns(blocks, with_area, at_centre=by_centres)
    group_cols = [*_zone_columns(blocks), *bitmaps.drop("px", "cy", "bitmap").columns]
    if by_centres:
        bit_ranges = crossings.selectExpr(
            "*", "width AS each", f"{_mask_bits_from('ceil(low - 0.5D)')} AS bits"
        )
    else:
        bit_ranges = _covered_bit_ranges(crossings, group_cols)
    return bit_ranges.selectExpr(
        *group_cols,
        "each * bit_count(bits) AS weight",
        f"first_m2 + m2_per_row * {_mean_set_bit_position('bits')} AS pixel_m2",
    )


def _edge_expr(
    sign: str, west: str = "0D", east: str = "1D", y: str = "0D", slope: str = "0D"
) -> str:
    """Build an edge struct, scaled from the block's unit square to pixels. Defaults to the full north border."""
    size = double(BLOCK_SIZE)
    return (
        f"named_struct('side_sign', {sign}, 'side_west', {west} * {size}, 'side_east', {east} * {size}, "
        f"'side_y', {y} * {size}, 'side_slope', {slope})"
    )


def _zone_columns(blocks: DataFrame) -> list[str]:
    return [
        name
        for name in blocks.columns
        if name not in ("cx", "cy", RUN_END) and not name.startswith("side_")
    ]


def _join_edges_to_pixel_columns(
    blocks: DataFrame, raster: DataFrame, at_centre: bool = False
) -> DataFrame:
    """Join raster rows with ``px`` and ``cy`` to the edges in the same block that cross their pixel column.

    In that column, an edge has a signed ``width`` and spans ``high`` to ``low``, in rows from the block's north border.
    """
    x_offset = f"double(px & {_MAX_BLOCK_OFFSET})"
    if at_centre:
        x_from = x_to = f"({x_offset} + 0.5D)"
        crosses = f"side_west <= {x_from} AND side_east > {x_to}"
        width = "1D"
    else:
        x_from, x_to = (
            f"greatest(side_west, {x_offset})",
            f"least(side_east, {x_offset} + 1D)",
        )
        crosses = f"side_west < {x_offset} + 1D AND side_east > {x_offset}"
        width = f"({x_to} - {x_from})"
    endpoint_ys = ", ".join(
        f"side_y + side_slope * ({x} - side_west)" for x in (x_from, x_to)
    )
    keyed_raster = raster.selectExpr("*", f"{floor_div('px', BLOCK_SIZE)} AS cx")
    return (
        join_cells(blocks, keyed_raster, "cx", "cy", 1, in_place=not at_centre)
        .filter(crosses)
        .selectExpr(
            "*",
            f"side_sign * {width} AS width",
            f"least({endpoint_ys}) AS high",
            f"greatest({endpoint_ys}) AS low",
        )
    )


def _fraction_south_of_edge(row: str) -> str:
    """Build a SQL expression for the fraction of ``[row, row + 1]`` south of an edge spanning ``high`` to ``low``."""
    entry_y = f"greatest(high, {row})"
    exit_y = f"least(low, {row} + 1D)"
    within_pixel = (
        f"({exit_y} - {entry_y}) * ({row} + 1D - ({entry_y} + {exit_y}) * 0.5D)"
    )
    return f"""CASE
        WHEN low <= {row} THEN 1D
        WHEN high >= {row} + 1D THEN 0D
        WHEN high = low THEN {row} + 1D - low
        ELSE ({entry_y} - high + {within_pixel}) / (low - high)
    END"""


def _covered_bit_ranges(crossings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Split the ``bits`` that a zone covers into ranges with a constant per-pixel weight, stored in ``each``.

    Along a pixel column, an edge changes the weight only at the set bits it crosses and once just south of them.
    A running sum of these deltas gives the weight of every set pixel.
    """

    def covered_fraction(row: str) -> str:
        return f"if({row} >= low OR shiftright(bitmap, int({row})) & 1 = 1, {_fraction_south_of_edge(row)}, 0D)"

    first_row = f"if({_mask_bits_from('floor(high)')} = {_mask_bits_from('ceil(low)')}, ceil(low), floor(high))"
    weight_delta = f"width * ({covered_fraction('row')} - if(nth = 0, 0D, {covered_fraction('(row - 1)')}))"
    # Spark sorts fastest on the first key, so lead with a hash that distinguishes the pixel columns.
    column_key = f"{', '.join(group_cols)}, px, cy"
    shuffle_keys = get_shuffle_keys(crossings)
    window_spec = f"PARTITION BY column_hash, {column_key}, {', '.join(shuffle_keys)} ORDER BY row"
    passthrough_cols = [
        *shuffle_keys,
        *group_cols,
        "px",
        "cy",
        "bitmap",
        "first_m2",
        "m2_per_row",
    ]
    return (
        crossings.selectExpr(
            "*", f"posexplode(sequence({first_row}, ceil(low))) AS (nth, row)"
        )
        .selectExpr(
            *passthrough_cols, "row", f"{evaluate_once(weight_delta)} AS change"
        )
        .filter(f"change != 0D AND {_mask_bits_from('row')} != 0")
        .selectExpr("*", f"hash({column_key}) AS column_hash")
        .selectExpr(
            "*",
            f"sum(change) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS each",
            f"lead(row, 1, {BLOCK_SIZE}) OVER ({window_spec}) AS next_row",
        )
        .selectExpr(
            "*", f"{_mask_bits_from('row')} ^ {_mask_bits_from('next_row')} AS bits"
        )
        .filter(f"each > {MIN_WEIGHT} AND bits != 0")
    )


def _mask_bits_from(row: str) -> str:
    return f"if({row} > {_MAX_BLOCK_OFFSET}, 0L, bitmap & shiftleft(-1L, int(greatest({row}, 0))))"


def _mean_set_bit_position(bits: str) -> str:
    """Build a SQL expression for the mean set-bit position (0 if none), summing positions per binary digit."""
    terms = []
    for place_value in (2**digit for digit in range(_MAX_BLOCK_OFFSET.bit_length())):
        zero_digit_mask = sum(
            1 << position
            for position in range(BLOCK_SIZE)
            if not position & place_value
        )
        terms.append(f"{place_value}D * bit_count({bits} & ~{zero_digit_mask}L)")
    return f"(({' + '.join(terms)}) / greatest(bit_count({bits}), 1))"
