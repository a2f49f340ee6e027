"""Height mosaics and overviews built from canopy tiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.errors import require_positive
from landgauge.functions.bands import has_height
from landgauge.functions.expressions import double, floor_div
from landgauge.functions.grid import Grid
from landgauge.operators.blocks import BLOCK_SIZE
from landgauge.operators.raster import PLOT, align, by_plot, max_per_pixel, with_cells

# Default minimum height in metres for vegetation to count as a tree.
TREE_HEIGHT_M = 3


def align_heights(
    pixels: DataFrame, tiles: DataFrame, grid: Grid, min_height: float | None = None
) -> DataFrame:
    """Align valid tile heights to ``grid`` without deduplicating pixels within or across tiles.

    A maximum reaches ``min_height`` if and only if one of its inputs does, so that filter is pushed down to the scan.
    """
    valid_pixels = pixels.filter(has_height())
    return align(
        (
            valid_pixels
            if min_height is None
            else valid_pixels.filter(f"height_m >= {double(min_height)}")
        ),
        tiles,
        grid,
    )


def max_mosaic(heights: DataFrame) -> DataFrame:
    """Return the maximum ``height_m`` per pixel."""
    return max_per_pixel(by_plot(heights), ["height_m"], by=[PLOT]).drop(PLOT)


def build_height_bitmaps(heights: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Encode the mosaic as bitmaps, assigning each pixel to the highest ``threshold`` that it reaches.

    Bit ``i`` of ``bitmap`` represents pixel ``(px, cy * 64 + i)``. Overlapping tiles are merged with a bitwise OR,
    and each shuffled row holds 64 pixels.
    """
    pixel_bit = f"shiftleft(1L, int(py & {BLOCK_SIZE - 1}))"
    bitmap_aggs = []
    height_classes = []
    taller_mask = "0L"
    for i, threshold in enumerate(sorted(set(thresholds), reverse=True)):
        bitmap_aggs.append(
            expr(
                f"bit_or(if(height_m >= {double(threshold)}, {pixel_bit}, 0L)) AS reached_{i}"
            )
        )
        height_classes.append(
            f"struct({double(threshold)}, reached_{i} & ~{taller_mask})"
        )
        taller_mask = f"reached_{i}"
    return (
        heights.groupBy("px", expr(f"{floor_div('py', BLOCK_SIZE)} AS cy"))
        .agg(*bitmap_aggs)
        .selectExpr(
            "px",
            "cy",
            f"inline(array({', '.join(height_classes)})) AS (threshold, bitmap)",
        )
        .filter("bitmap != 0")
    )


def build_overviews(mosaic: DataFrame, factors: Sequence[int]) -> DataFrame:
    """Compute ``pixel_count``, ``mean_height_m`` and ``max_height_m`` per cell for each downsampling ``factor``.

    All levels are rolled up from cells at the greatest common divisor of the factors, rather than from the pixels.
    """
    for factor in factors:
        require_positive(factor=factor)
    base_factor = math.gcd(*factors)
    base_cells = (
        with_cells(mosaic, base_factor)
        .groupBy(expr("cell_x AS px"), expr("cell_y AS py"))
        .agg(
            expr("count(*) AS pixels"),
            expr("sum(height_m) AS total"),
            expr("max(height_m) AS tallest"),
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, sorted(set(factors))))})) AS factor",
        )
    )
    return (
        with_cells(base_cells, f"(factor div {base_factor})")
        .groupBy("factor", "cell_x", "cell_y")
        .agg(
            expr("sum(pixels) AS pixel_count"),
            expr("sum(total) / sum(pixels) AS mean_height_m"),
            expr("max(tallest) AS max_height_m"),
        )
    )
