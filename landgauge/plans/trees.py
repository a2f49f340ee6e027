"""Jobs that build the canopy mosaic and compute tree metrics for zones and their residents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landgauge.functions.expressions import double
from landgauge.operators import canopy
from landgauge.operators.blocks import block_coverage, compute_pixel_weights
from landgauge.operators.canopy import TREE_HEIGHT_M
from landgauge.operators.components import label_patches
from landgauge.operators.ordering import with_running_total
from landgauge.operators.raster import PLOT, aggregate_per_pixel, by_plot, max_per_pixel
from landgauge.operators.zonal import join_zone_values, zonal_sum
from landgauge.plans.imagery import Imagery
from landgauge.plans.study import Study
from landgauge.sources.folders import releases_scratch
from landgauge.sources.metadata import with_grid, with_units
from landgauge.sources.store import OutputFolder

# Accuracy for percentile_approx: the relative rank error of height quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 400


@releases_scratch
def max_mosaic(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Mosaic all canopy tiles by per-pixel maximum and write the result with its grid metadata."""
    imagery = Imagery.open(spark, data_dir)
    grid = imagery.archive.canopy_grid
    per_tile = max_per_pixel(
        by_plot(imagery.heights()), ["height_m"], by=[PLOT, "image_id"]
    )
    mosaic = aggregate_per_pixel(
        per_tile, [PLOT], height_m=("max", "height_m"), tile_count=("count", "height_m")
    )
    annotated = with_grid(with_units(mosaic.drop(PLOT), height_m="m"), grid)
    return OutputFolder(spark, output_dir).publish("mosaic", annotated)


@releases_scratch
def canopy_pyramid(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: Sequence[int] = (4, 16, 64, 256),
    output_dir: str | None = None,
) -> DataFrame:
    """Write mosaic overviews for maps and coarse analysis, partitioned by level."""
    levels = canopy.build_overviews(Imagery.open(spark, data_dir).mosaic(), factors)
    annotated = with_units(levels, mean_height_m="m", max_height_m="m")
    return OutputFolder(spark, output_dir).publish(
        "canopy_pyramid", annotated, partition_by=["factor"]
    )


@releases_scratch
def canopy_patches(
    spark: SparkSession, data_dir: str, *, min_tree_height: float = TREE_HEIGHT_M
) -> DataFrame:
    """Summarize tree stands: 8-connected components of tree pixels, which may span tiles."""
    return (
        label_patches(
            Imagery.open(spark, data_dir).mosaic(min_tree_height), through_corners=True
        )
        .groupBy("anchor_px", "anchor_py")
        .agg(
            expr("count(*) AS pixel_count"),
            expr("sum(pixel_m2) AS area_m2"),
            expr("max(height_m) AS max_height_m"),
        )
    )


@releases_scratch
def tree_coverage_by_height(
    spark: SparkSession, data_dir: str, *, heights: Sequence[int] = (0, 2, 3, 5, 10, 20)
) -> DataFrame:
    """Compute each zone's tree area at several height thresholds in one pass.

    Each pixel is binned under the highest threshold it reaches; a cumulative sum gives the lower thresholds' totals.
    """
    study = Study.open(spark, data_dir)
    class_areas = zonal_sum(
        study.weigh_canopy(heights),
        "pixel_m2",
        "class_m2",
        by=["zone_key", "threshold"],
    )
    window_spec = "PARTITION BY zone_key ORDER BY threshold DESC"
    return (
        study.zones.selectExpr(
            "*", f"explode(array({', '.join(map(double, set(heights)))})) AS threshold"
        )
        .join(class_areas, ["zone_key", "threshold"], "left")
        .selectExpr(
            "zone_id",
            "int(threshold) AS min_tree_height",
            f"sum(coalesce(class_m2, 0D)) OVER ({window_spec}) AS tree_coverage_m2",
        )
    )


@releases_scratch
def tree_equity(
    spark: SparkSession, data_dir: str, *, min_tree_height: float = TREE_HEIGHT_M
) -> DataFrame:
    """Compute tree area per resident and its Gini coefficient for each location.

    Zones are ranked by tree area per resident, and each zone's tree area is weighted by the number of residents ranked
    lower minus the number ranked higher. This gives the sum over all pairs of residents without a self-join.
    """
    study = Study.with_census(spark, data_dir, inhabited_only=True)
    zones = study.with_trees(min_tree_height).selectExpr(
        "location_id",
        "zone_key",
        "residents",
        "tree_coverage_m2 AS trees",
        "tree_coverage_m2 / residents AS per_head",
    )
    gini = "try_divide(sum(trees * (2 * total_before + residents - group_total)), sum(trees) * sum(residents))"
    return (
        with_running_total(
            zones, ["location_id"], ["per_head", "zone_key"], "residents"
        )
        .groupBy("location_id")
        .agg(
            expr("sum(residents) AS residents"),
            expr("sum(trees) / sum(residents) AS tree_m2_per_resident"),
            expr(f"if({gini} < 1e-9, 0D, {gini}) AS gini"),
        )
    )


@releases_scratch
def approx_tree_heights(
    spark: SparkSession, data_dir: str, *, min_tree_height: float = TREE_HEIGHT_M
) -> DataFrame:
    """Estimate the median and 90th percentile height of each zone's tree pixels using quantile sketches."""
    study = Study.open(spark, data_dir)
    tree_pixels = study.imagery.mosaic(min_tree_height).drop("pixel_m2")
    return (
        compute_pixel_weights(
            block_coverage(study.zones, study.archive.canopy_grid), tree_pixels
        )
        .groupBy("zone_key")
        .agg(
            expr("count(*) AS tree_pixels"),
            expr(
                f"percentile_approx(height_m, array(0.5, 0.9), {_QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .join(study.zones, "zone_key")
        .selectExpr(
            "zone_id", "tree_pixels", "quantiles[0] AS p50_m", "quantiles[1] AS p90_m"
        )
    )


@releases_scratch
def approx_tree_coverage(
    spark: SparkSession, data_dir: str, *, min_tree_height: float = TREE_HEIGHT_M
) -> DataFrame:
    """Estimate tree area quickly by counting the pixels whose centres lie in each zone, using 64-bit bitmaps.

    The error is limited to tree pixels that a zone's boundary crosses.
    """
    study = Study.open(spark, data_dir)
    estimates = zonal_sum(
        study.weigh_canopy([min_tree_height], by_centres=True), "pixel_m2", "estimate"
    )
    return join_zone_values(study.zones, estimates).selectExpr(
        "zone_id", "coalesce(estimate, 0D) AS tree_estimate_m2"
    )
