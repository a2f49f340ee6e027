"""Filtering and pivoting of the built-surface raster by epoch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.functions.bands import EPOCHS, has_built_data
from landgauge.functions.expressions import is_in

# Default epoch that jobs use for the present day.
CURRENT_EPOCH = 2020


def filter_usable_built_pixels(
    pixels: DataFrame, epochs: Sequence[int] = EPOCHS
) -> DataFrame:
    """Return one row per epoch and pixel with a valid ``built_surface``."""
    valid_pixels = pixels.filter(
        f"{is_in('epoch_year', epochs)} AND {has_built_data()}"
    )
    return valid_pixels.select("epoch_year", "px", "py", "built_surface").distinct()


def band_name(epoch: int) -> str:
    """Return the column name for an epoch in a stacked raster."""
    return f"built_surface_{epoch}"


def stack_epochs(pixels: DataFrame, epochs: Sequence[int] = EPOCHS) -> DataFrame:
    """Pivot the epochs into bands, with one row per pixel present in any of them. Masked values are null."""
    bands = (
        f"max(if(epoch_year = {epoch}, usable, NULL)) AS {band_name(epoch)}"
        for epoch in epochs
    )
    return (
        pixels.filter(is_in("epoch_year", epochs))
        .selectExpr("*", f"if({has_built_data()}, built_surface, NULL) AS usable")
        .groupBy("px", "py")
        .agg(*map(expr, bands))
    )


def unpivot_epochs(value_col: str, epochs: Sequence[int] = EPOCHS) -> str:
    """Build a SQL generator expression that unpivots the epoch bands into ``epoch_year`` and ``value_col``."""
    pairs = ", ".join(f"{epoch}, {band_name(epoch)}" for epoch in epochs)
    return f"stack({len(epochs)}, {pairs}) AS (epoch_year, {value_col})"
