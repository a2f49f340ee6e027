"""Conservative filters for data skipping. They may keep extra rows but never drop needed ones or change a result."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, floor, shiftright

from landgauge.functions.crs import LON_LAT
from landgauge.functions.expressions import double, is_in
from landgauge.functions.grid import Grid, tile_indices
from landgauge.operators.rectangles import Box

# Maximum number of boxes tested per catalog row, and the much lower limit for boxes compiled into a scan filter.
MAX_CATALOG_BOXES, MAX_SCAN_BOXES = 1024, 8

# Up to this many ids are pushed down as an IN list. Larger sets become a few ranges that exclude the widest gaps.
MAX_LISTED_IDS, MAX_ID_RANGES = 20_000, 24

# Maximum number of 64-bit words in a bitmap filter, enough to reject most non-matches for a few million ids.
_BITMAP_FILTER_WORDS = 2**18

# Resampling can shift a pixel slightly outside its image's footprint; this margin in degrees easily covers that.
_MARGIN = 0.01


def covering_boxes(
    regions: DataFrame, max_boxes: int, period: str = "int(0)"
) -> list[tuple[int, Box]]:
    """Return at most ``max_boxes`` bounding boxes per ``period`` value that together cover all regions.

    ``max_boxes`` must be at least 4. Regions whose south-west corners fall in the same one-degree cell share a box,
    which bounds the number of rows collected to the driver. The cell size is then doubled until the limit is met.
    """
    cells = regions.groupBy(expr(period), floor("west"), floor("south"))
    by_period = defaultdict(list)
    for period_no, _, _, *bounds in cells.agg(
        F.min("west"), F.min("south"), F.max("east"), F.max("north")
    ).collect():
        by_period[period_no].append(Box(*bounds))
    return [
        (period_no, box)
        for period_no, boxes in sorted(by_period.items())
        for box in _coarsen_boxes(boxes, max_boxes)
    ]


def prune_footprints(footprints: DataFrame, regions: DataFrame) -> DataFrame:
    """Keep the footprints that may intersect a region, matching on ``season_no`` if both inputs have it."""
    period = (
        "season_no"
        if "season_no" in footprints.columns and "season_no" in regions.columns
        else "int(0)"
    )
    boxes = [
        [
            period_no,
            box.west - _MARGIN,
            box.south - _MARGIN,
            box.east + _MARGIN,
            box.north + _MARGIN,
        ]
        for period_no, box in covering_boxes(regions, MAX_CATALOG_BOXES, period)
    ]
    intersects = f"box[0] = {period} AND box[1] <= east AND box[2] <= north AND box[3] >= west AND box[4] >= south"
    return footprints.filter(
        f"exists(from_json('{json.dumps(boxes)}', 'array<array<double>>'), box -> {intersects})"
    )


def prune_pixels(pixels: DataFrame, regions: DataFrame, grid: Grid) -> DataFrame:
    """Keep the pixels that may lie within a region.

    The range predicates push down to a Parquet scan and skip the areas between regions.
    """
    boxes = covering_boxes(regions, MAX_SCAN_BOXES)
    return pixels.filter(" OR ".join(box.is_near(grid) for _, box in boxes) or "false")


def prune_zones(zones: DataFrame, pixels: DataFrame, grid: Grid) -> DataFrame:
    """Keep the valid zones that may cover one of the pixels, using range predicates that push down to Parquet."""
    pixel_ranges = pixels.groupBy(*map(expr, tile_indices(4096))).agg(
        *(
            expr(f"{func}({index}) AS {func}_{index}")
            for func in ("min", "max")
            for index in ("px", "py")
        )
    )
    extents = pixel_ranges.selectExpr(
        f"{grid.x('min_px - 1', LON_LAT)} AS west",
        f"{grid.y('max_py + 2', LON_LAT)} AS south",
        f"{grid.x('max_px + 2', LON_LAT)} AS east",
        f"{grid.y('min_py - 1', LON_LAT)} AS north",
    )
    intersects = "(east >= {} AND north >= {} AND west <= {} AND south <= {})"
    boxes = covering_boxes(extents, MAX_SCAN_BOXES)
    return zones.filter(
        " OR ".join(intersects.format(*map(double, box)) for _, box in boxes) or "false"
    )


def id_pushdown_predicate(df: DataFrame, id_col: str) -> str:
    """Build a Parquet pushdown predicate that matches a superset of the values in the bigint column ``id_col``."""
    ids = [value for (value,) in df.select(id_col).limit(MAX_LISTED_IDS + 1).collect()]
    if len(ids) <= MAX_LISTED_IDS:
        return is_in(id_col, ids)
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    buckets = df.groupBy(
        shiftright(id_col, min(((max_id - min_id) // MAX_LISTED_IDS).bit_length(), 63))
    )
    spans = sorted(
        (first, last)
        for _, first, last in buckets.agg(F.min(id_col), F.max(id_col)).collect()
    )
    gaps = sorted(
        ((before[1], after[0]) for before, after in pairwise(spans)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = [
        min_id,
        *(bound for gap in sorted(gaps[: MAX_ID_RANGES - 1]) for bound in gap),
        max_id,
    ]
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return " OR ".join(
        f"({id_col} >= {first} AND {id_col} <= {last})" for first, last in ranges
    )


def prefilter_by_id_bitmap(
    df: DataFrame, target_ids: DataFrame, id_col: str
) -> DataFrame:
    """Keep the rows whose id may be in ``target_ids``; hash collisions can cause false positives.

    Only a bitmap of bounded size is broadcast, regardless of the number of ids.
    """
    id_hash = f"hash(bigint({id_col}))"
    word = f"(shiftright({id_hash}, 6) & {_BITMAP_FILTER_WORDS - 1})"
    bit = f"shiftleft(1L, {id_hash} & 63)"
    bitmap = target_ids.groupBy(expr(f"{word} AS sieve_word")).agg(
        expr(f"bit_or({bit}) AS sieve_bits")
    )
    return df.join(
        broadcast(bitmap),
        expr(f"{word} = sieve_word AND (sieve_bits & {bit}) != 0"),
        "left_semi",
    )


def _coarsen_boxes(boxes: Sequence[Box], max_boxes: int) -> list[Box]:
    cell_size = 1
    while len(boxes) > max_boxes:
        cell_size *= 2
        boxes_by_cell = defaultdict(list)
        for box in boxes:
            boxes_by_cell[box.west // cell_size, box.south // cell_size].append(box)
        boxes = [
            Box(min(wests), min(souths), max(easts), max(norths))
            for wests, souths, easts, norths in (
                zip(*cell_boxes, strict=True) for cell_boxes in boxes_by_cell.values()
            )
        ]
    return sorted(boxes)
