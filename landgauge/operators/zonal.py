"""Zonal statistics: aggregate weighted pixels to one value per zone.

The input is a raster joined with a coverage, so each row has a ``weight``. Zones without input rows are omitted;
``join_zone_values`` gives them null values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.functions.bands import EPOCHS, URBAN_SHARE
from landgauge.functions.expressions import double
from landgauge.operators.built import band_name
from landgauge.operators.coverage import MIN_WEIGHT

# Prevents rounding error from excluding a zone whose built-up share is exactly at the urban threshold.
_SHARE_TOLERANCE = 1e-8


def weighted_mean(value: str, weight: str = "weight") -> str:
    """Build a weighted mean expression that ignores nulls and is null if all values are null."""
    return (
        f"try_divide(sum({weight} * {value}), sum(if({value} IS NULL, NULL, {weight})))"
    )


def zonal_mean(
    weighted_pixels: DataFrame, band: str, by: Sequence[str] = ("zone_key",)
) -> DataFrame:
    """Compute a band's weighted mean per zone, in a column named after the band."""
    return weighted_pixels.groupBy(*by).agg(expr(f"{weighted_mean(band)} AS {band}"))


def zonal_sum(
    weighted_pixels: DataFrame,
    band: str,
    output_col: str,
    by: Sequence[str] = ("zone_key",),
) -> DataFrame:
    """Compute a band's weighted sum, omitting zones whose weights cancel out (see ``compute_bitmap_weights``)."""
    return (
        weighted_pixels.groupBy(*by)
        .agg(
            expr(f"sum(weight * {band}) AS {output_col}"), expr("sum(weight) AS weight")
        )
        .filter(f"weight > {MIN_WEIGHT}")
        .drop("weight")
    )


def zonal_sums(weighted_pixels: DataFrame, bands: Iterable[str]) -> DataFrame:
    """Compute each band's weighted sum under the band's name; null, not 0, if it is masked throughout the zone."""
    return weighted_pixels.groupBy("zone_key").agg(
        *(expr(f"sum(weight * {band}) AS {band}") for band in bands)
    )


def first_urbanized_epoch(epochs: Sequence[int] = EPOCHS) -> str:
    """Build an expression for the first epoch in which a zone's built-up share reached the urban threshold.

    Evaluated over the ``zonal_sums`` of the epoch bands. The share is relative to the zone's total ``area_m2``,
    and later epochs do not affect the result.
    """
    threshold = double(URBAN_SHARE - _SHARE_TOLERANCE)
    branches = (
        f"WHEN {band_name(epoch)} >= {threshold} * area_m2 THEN {epoch}"
        for epoch in sorted(epochs)
    )
    return f"CASE {' '.join(branches)} END"


def join_zone_values(
    zones: DataFrame, *aggregates: DataFrame, key: str = "zone_key"
) -> DataFrame:
    """Left join per-zone aggregates to the zones by key, never by position. Unmatched zones get null.

    The aggregates are already partitioned by the join key, so all sort-merge joins run in a single stage.
    """
    for aggregate in aggregates:
        zones = zones.join(aggregate.hint("merge"), key, "left")
    return zones
