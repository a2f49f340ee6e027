"""Build temperature rasters from thermal scenes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.functions.bands import celsius, is_clear
from landgauge.functions.grid import Grid
from landgauge.operators.raster import (
    PLOT,
    aggregate_per_pixel,
    align,
    by_plot,
    max_per_pixel,
    deduplicate_image_pixels,
)


def deduplicate_scene_pixels(pixels: DataFrame) -> DataFrame:
    """Deduplicate each scene's pixels on its native grid."""
    return max_per_pixel(pixels, ["st_b10", "qa_pixel"], by=["image_id"])


def mask_clouds(pixels: DataFrame) -> DataFrame:
    """Set ``st_b10`` to null where it is not a valid surface measurement, without dropping rows."""
    return pixels.withColumn("st_b10", expr(f"if({is_clear()}, st_b10, NULL)"))


def clear_observations(
    pixels: DataFrame, scenes: DataFrame, grid: Grid, scene_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per scene and cloud-free pixel of ``grid``, including ``scene_columns``.

    ``st_b10`` stays an integer: it is smaller to shuffle than degrees and sums exactly, so
    composites don't depend on row order.
    """
    return deduplicate_image_pixels(
        align(pixels.filter(is_clear()), scenes, grid, scene_columns),
        ["st_b10"],
        scene_columns,
    )


def all_observations(
    pixels: DataFrame, scenes: DataFrame, grid: Grid, scene_columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``clear_observations``, but retain stored pixels that are not clear, with a null ``st_b10``."""
    return deduplicate_image_pixels(
        align(mask_clouds(pixels), scenes, grid, scene_columns),
        ["st_b10"],
        scene_columns,
    )


def temporal_mean(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a composite with ``clear_count`` and mean ``temperature_c`` per pixel and period (the ``by`` columns)."""
    aggregates = {"clear_count": ("count", "st_b10"), "total": ("sum", "st_b10")}
    pixels = aggregate_per_pixel(by_plot(observations), [PLOT, *by], **aggregates)
    mean_celsius = celsius("try_divide(total, clear_count)")
    return pixels.selectExpr(
        *by, "px", "py", "clear_count", f"{mean_celsius} AS temperature_c"
    )
