"""Data quality reports for the metrics: completeness, observation frequency, tile consistency and pixel purity."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from landgauge.execution import join_back, materialize
from landgauge.functions.bands import EPOCHS
from landgauge.functions.expressions import double
from landgauge.operators.built import CURRENT_EPOCH, band_name
from landgauge.operators.canopy import TREE_HEIGHT_M
from landgauge.operators.coverage import (
    MIN_WEIGHT,
    compact_coverage,
    join_series,
    pixel_coverage,
)
from landgauge.operators.raster import deduplicate_image_pixels
from landgauge.operators.zonal import join_zone_values, zonal_sum
from landgauge.plans.imagery import Imagery
from landgauge.plans.study import Study
from landgauge.sources.folders import releases_scratch


@releases_scratch
def zone_data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each zone observed by each raster, indicating how reliable its zeros and means are."""
    study = Study.open(spark, data_dir)
    thermal_pixel_m2 = study.archive.thermal_grid.pixel_area()
    built_pixel_m2 = study.archive.built_grid.pixel_area()
    thermal = zonal_sum(
        study.weigh_thermal(study.imagery.composite()), thermal_pixel_m2, "thermal_m2"
    )
    canopy = zonal_sum(study.weigh_canopy([-math.inf]), "pixel_m2", "canopy_m2")
    built = (
        study.weigh_built()
        .groupBy("zone_key")
        .agg(
            expr(
                f"sum(if({band_name(CURRENT_EPOCH)} IS NULL, 0D, weight * {built_pixel_m2})) AS built_m2"
            ),
            expr(
                " + ".join(f"least(count({band_name(epoch)}), 1)" for epoch in EPOCHS)
            ).alias("epochs"),
        )
    )
    return join_zone_values(study.zones, thermal, canopy, built).selectExpr(
        "zone_id",
        "coalesce(thermal_m2, 0D) / area_m2 AS thermal_share",
        "coalesce(canopy_m2, 0D) / area_m2 AS canopy_share",
        "coalesce(built_m2, 0D) / area_m2 AS built_data_share",
        "coalesce(epochs, 0) AS epochs_observed",
    )


@releases_scratch
def zone_pixel_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess whether each zone is large enough for the resolution of the thermal and built-surface grids.

    Boundary pixels also cover neighbouring areas. ``purity`` is the fraction of the area contributing to a zone's
    value that lies inside the zone, and ``effective_pixels`` is the effective sample size in equally weighted pixels.
    """
    study = Study.open(spark, data_dir)
    grid_coverages = (
        pixel_coverage(study.zones, grid, ["zone_id"]).withColumn(
            "grid_id", lit(grid.grid_id)
        )
        for grid in (study.archive.thermal_grid, study.archive.built_grid)
    )
    return (
        reduce(DataFrame.union, grid_coverages)
        .groupBy("zone_id", "grid_id")
        .agg(
            expr("count(*) AS pixel_count"),
            expr(f"count_if(weight >= 1D - {MIN_WEIGHT}) AS whole_pixels"),
            expr("sum(weight * weight) / sum(weight) AS purity"),
            expr("pow(sum(weight), 2) / sum(weight * weight) AS effective_pixels"),
        )
    )


@releases_scratch
def observation_gaps(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.5
) -> DataFrame:
    """Count the days on which at least ``min_share`` of each zone was clear, and find the longest gap between them."""
    study = Study.open(spark, data_dir)
    zone_day_keys = ["zone_key", "area_m2", "acquired_on"]
    coverage = compact_coverage(
        study.zones, study.archive.thermal_grid, ["zone_key", "area_m2"]
    )
    observations = study.imagery.dated_observations("acquired_on")
    weighted = join_series(
        coverage, observations, "acquired_on", ["count(*) AS scene_count"]
    )
    previous_date = "lag(acquired_on) OVER (PARTITION BY zone_key ORDER BY acquired_on)"
    gap_stats = (
        zonal_sum(
            weighted,
            study.archive.thermal_grid.pixel_area(),
            "clear_m2",
            by=zone_day_keys,
        )
        .filter(f"clear_m2 / area_m2 >= {double(min_share)} - 1e-8")
        .selectExpr("*", f"datediff(acquired_on, {previous_date}) AS wait")
        .groupBy("zone_key")
        .agg(
            expr("count(*) AS clear_days"),
            expr("min(acquired_on) AS first_day"),
            expr("max(acquired_on) AS last_day"),
            expr("max(wait) AS longest_gap_days"),
        )
    )
    return join_zone_values(study.zones, gap_stats).selectExpr(
        "zone_id",
        "coalesce(clear_days, 0) AS clear_days",
        "first_day",
        "last_day",
        "longest_gap_days",
    )


@releases_scratch
def tile_agreement(
    spark: SparkSession, data_dir: str, *, min_tree_height: float = TREE_HEIGHT_M
) -> DataFrame:
    """Compare each canopy tile with the other tiles where they overlap.

    The mosaic takes the maximum, so a single tile biased high inflates tree cover. ``bias_m`` and ``rms_m`` compare
    a tile with the mean of the others, and ``lone_tree_pixels`` counts pixels that only this tile classifies as trees.
    """
    imagery = Imagery.open(spark, data_dir)
    heights = materialize(deduplicate_image_pixels(imagery.heights(), ["height_m"]))
    is_tree = f"height_m >= {double(min_tree_height)}"
    overlaps = (
        heights.groupBy("px", "py")
        .agg(
            expr("count(*) AS tiles"),
            expr("sum(height_m) AS total_m"),
            expr(f"count_if({is_tree}) AS trees"),
        )
        .filter("tiles > 1")
    )
    tile_stats = (
        join_back(heights, overlaps, ["px", "py"])
        .selectExpr("*", "height_m - (total_m - height_m) / (tiles - 1) AS excess_m")
        .groupBy("image_id")
        .agg(
            expr("count(*) AS shared_pixels"),
            expr(f"count_if({is_tree} AND trees = 1) AS lone_tree_pixels"),
            expr("avg(excess_m) AS bias_m"),
            expr("sqrt(avg(excess_m * excess_m)) AS rms_m"),
        )
    )
    tiles = imagery.tiles().select("image_id")
    return join_zone_values(tiles, tile_stats, key="image_id").fillna(
        0, ["shared_pixels", "lone_tree_pixels"]
    )
