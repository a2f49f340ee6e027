"""Surface temperature analysis: zonal statistics, trends, hot spots and population exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from landgauge.execution import join_back, materialize
from landgauge.functions.bands import is_urban
from landgauge.functions.expressions import double
from landgauge.functions.seasons import (
    SEASONS,
    SEASON_YEARS,
    Season,
    season_columns,
    season_year,
)
from landgauge.operators.adjacency import aggregate_neighbours, with_regions
from landgauge.operators.built import CURRENT_EPOCH
from landgauge.operators.ordering import with_running_total
from landgauge.operators.proximity import aggregate_within_radius
from landgauge.operators.raster import clip_to_boxes, sample
from landgauge.operators.zonal import join_zone_values, weighted_mean
from landgauge.plans.imagery import HOT_SEASON, Imagery
from landgauge.plans.study import Study
from landgauge.sources.folders import releases_scratch

# Default surface temperature threshold at or above which a zone is classified as very hot.
VERY_HOT_C = 38.0

# Slightly below 0.5, so that an exact 50/50 weight split selects the lower value despite rounding error.
_MEDIAN_SHARE = double(0.499999)


@releases_scratch
def zonal_temperature_stats(
    spark: SparkSession, data_dir: str, *, season: Season = HOT_SEASON
) -> DataFrame:
    """Compute each zone's min and max temperature and its weighted mean, standard deviation and median."""
    study = Study.open(spark, data_dir)
    pixels = study.weigh_thermal(study.imagery.composite(season)).selectExpr(
        "zone_key", "temperature_c AS t", "weight"
    )
    cumulative = with_running_total(pixels, ["zone_key"], ["t"], "weight")
    mean_expr = weighted_mean("t")
    stats = cumulative.groupBy("zone_key").agg(
        expr("count(*) AS pixel_count"),
        expr("min(t) AS min_c"),
        expr("max(t) AS max_c"),
        expr(f"{mean_expr} AS mean_c"),
        # Express the weighted variance as covariances, which Spark computes without catastrophic cancellation.
        expr(
            f"(covar_pop(weight * t, t) - {mean_expr} * covar_pop(weight, t)) / avg(weight) AS variance"
        ),
        expr(
            f"min(if(total_before + weight >= {_MEDIAN_SHARE} * group_total, t, NULL)) AS median_c"
        ),
    )
    return join_zone_values(study.zones, stats).selectExpr(
        "zone_id",
        "coalesce(pixel_count, 0) AS pixel_count",
        "min_c",
        "max_c",
        "mean_c",
        "if(min_c = max_c OR variance < 0D, 0D, sqrt(variance)) AS stddev_c",
        "median_c",
    )


@releases_scratch
def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's seasonal temperature with that season's mean in other years and its prior-year value."""
    study = Study.open(spark, data_dir)
    window_spec = "PARTITION BY zone_key, season"
    return (
        study.temperatures(SEASONS)
        .selectExpr("zone_key", *season_columns(), "temperature_c")
        .selectExpr(
            "*",
            f"try_divide(sum(temperature_c) OVER ({window_spec}) - temperature_c, count(*) OVER ({window_spec}) - 1) AS baseline_c",
            f"max(temperature_c) OVER ({window_spec} ORDER BY season_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
            " AS previous_year_c",
        )
        .join(study.zones, "zone_key")
        .selectExpr(
            "zone_id",
            "season_year",
            "season",
            "temperature_c",
            "baseline_c",
            "if(abs(temperature_c - baseline_c) < 1e-9, 0D, temperature_c - baseline_c) AS anomaly_c",
            "previous_year_c",
        )
    )


@releases_scratch
def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's warming rate as the median pairwise slope between years of the same season.

    This seasonal Theil-Sen estimator is unaffected by seasonality and robust to an outlier season. Each zone has
    at most 24 ``comparisons``; with no trend, the later season is ``warmer`` in about half of them.
    """
    study = Study.open(spark, data_dir)
    over_clause = "OVER (PARTITION BY zone_key ORDER BY season, season_year)"
    slope_exprs = (
        f"if(season = lag(season, {offset}) {over_clause}, (temperature_c - lag(temperature_c, {offset}) {over_clause})"
        f" / (season_year - lag(season_year, {offset}) {over_clause}), NULL)"
        for offset in range(1, len(SEASON_YEARS))
    )
    return (
        study.temperatures(SEASONS)
        .selectExpr("*", *season_columns())
        .selectExpr("zone_key", f"array({', '.join(slope_exprs)}) AS slopes")
        .selectExpr("zone_key", "explode(slopes) AS slope")
        .dropna()
        .groupBy("zone_key")
        .agg(
            expr("count(*) AS comparisons"),
            expr("count_if(slope > 1e-9) AS warmer"),
            expr("median(slope) AS trend_c_per_year"),
        )
        .join(study.zones, "zone_key")
        .select("zone_id", "comparisons", "warmer", "trend_c_per_year")
    )


@releases_scratch
def urban_heat_island(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = HOT_SEASON,
    epoch: int = CURRENT_EPOCH,
) -> DataFrame:
    """Compute the mean temperature difference between urban and rural pixels in each location's bounding box."""
    study = Study.open(spark, data_dir)
    grid = study.archive.thermal_grid
    imagery = study.imagery
    sampled_pixels = sample(
        imagery.composite(season), grid, imagery.built(epoch), study.archive.built_grid
    )
    urban_rural_stats = (
        clip_to_boxes(
            sampled_pixels.selectExpr(
                "px", "py", "temperature_c", f"{is_urban()} AS urban"
            ),
            study.boxes,
            grid,
        )
        .groupBy("location_id")
        .agg(
            expr("count_if(urban) AS urban_pixels"),
            expr("count_if(NOT urban) AS rural_pixels"),
            expr("avg(if(urban, temperature_c, NULL)) AS urban_c"),
            expr("avg(if(urban, NULL, temperature_c)) AS rural_c"),
        )
    )
    return (
        join_zone_values(
            study.boxes.select("location_id"), urban_rural_stats, key="location_id"
        )
        .fillna(0, ["urban_pixels", "rural_pixels"])
        .selectExpr("*", "urban_c - rural_c AS intensity_c")
    )


@releases_scratch
def temperature_hot_spots(
    spark: SparkSession, data_dir: str, *, season: Season = HOT_SEASON
) -> DataFrame:
    """Compute local Moran's I of temperature over the adjacent zones of each location.

    ``quadrant`` is HH or LL for a hot or cool cluster, and HL or LH for a spatial outlier.
    """
    study = Study.open(spark, data_dir)
    zones = materialize(
        study.zones.select(
            "zone_key", "zone_id", "location_id", "crs", "polygons"
        ).join(study.temperature(season), "zone_key")
    )
    location_stats = zones.groupBy("location_id").agg(
        expr("avg(temperature_c) AS mean_c"),
        expr(
            "if(stddev_pop(temperature_c) < 1e-6, NULL, stddev_pop(temperature_c)) AS deviation_c"
        ),
    )
    return (
        join_zone_values(
            join_back(zones, location_stats, ["location_id"]),
            aggregate_neighbours(zones, "temperature_c"),
        )
        .selectExpr(
            "zone_id",
            "coalesce(neighbour_count, 0) AS neighbour_count",
            "(temperature_c - mean_c) / deviation_c AS z_score",
            "(neighbour_sum / neighbour_count - mean_c) / deviation_c AS neighbour_z",
        )
        .selectExpr(
            "*",
            "z_score * neighbour_z AS local_moran",
            "if(neighbour_z IS NULL, NULL, if(z_score > 0, 'H', 'L') || if(neighbour_z > 0, 'H', 'L')) AS quadrant",
        )
    )


@releases_scratch
def heat_exposure(
    spark: SparkSession, data_dir: str, *, threshold_c: float = VERY_HOT_C
) -> DataFrame:
    """Compute the population-weighted temperature and the residents in hot zones, per location and summer."""
    study = Study.with_census(spark, data_dir, inhabited_only=True)
    summers = [Season(year, "summer") for year in SEASON_YEARS]
    return (
        study.zones.withColumn(
            "season_no", explode(lit([summer.number for summer in summers]))
        )
        .join(study.temperatures(summers), ["zone_key", "season_no"], "left")
        .groupBy("location_id", expr(f"{season_year()} AS season_year"))
        .agg(
            expr("sum(residents) AS residents"),
            expr("sum(if(temperature_c IS NULL, 0, residents)) AS measured_residents"),
            expr(
                f"sum(if(temperature_c >= {double(threshold_c)}, residents, 0)) AS exposed_residents"
            ),
            expr(
                f"{weighted_mean('temperature_c', 'residents')} AS resident_temperature_c"
            ),
        )
    )


@releases_scratch
def planting_priority(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = HOT_SEASON,
    tree_share_limit: float = 0.05,
    zones_per_location: int = 10,
) -> DataFrame:
    """Rank each location's hottest inhabited zones with a tree share below the limit, to prioritize planting."""
    study = Study.with_census(spark, data_dir, inhabited_only=True)
    rank_expr = "row_number() OVER (PARTITION BY location_id ORDER BY round(temperature_c, 6) DESC, zone_ord, zone_id)"
    return (
        study.with_trees()
        .filter(f"tree_share < {double(tree_share_limit)}")
        .join(study.temperature(season), "zone_key")
        .selectExpr(
            "location_id",
            f"{rank_expr} AS priority",
            "zone_id",
            "temperature_c",
            "tree_share",
            "residents",
        )
        .filter(col("priority") <= zones_per_location)
    )


@releases_scratch
def park_cooling(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = HOT_SEASON,
    inner_m: float = 100.0,
    outer_m: float = 300.0,
) -> DataFrame:
    """Compare the mean temperature within ``inner_m`` of each park with the surrounding ring out to ``outer_m``."""
    imagery = Imagery.open(spark, data_dir)
    is_inner = f"distance_m <= {double(inner_m)}"
    agg_exprs = [
        f"count_if({is_inner}) AS inner_pixels",
        f"count_if(NOT {is_inner}) AS outer_pixels",
        f"avg(if({is_inner}, temperature_c, NULL)) AS inner_c",
        f"avg(if({is_inner}, NULL, temperature_c)) AS outer_c",
    ]
    parks = imagery.archive.table("parks")
    grid = imagery.archive.thermal_grid
    return (
        aggregate_within_radius(
            parks, imagery.composite(season), grid, outer_m, agg_exprs
        )
        .fillna(0, ["inner_pixels", "outer_pixels"])
        .selectExpr(
            "park_id",
            "inner_pixels",
            "outer_pixels",
            "inner_c",
            "outer_c",
            "outer_c - inner_c AS cooling_c",
        )
    )


@releases_scratch
def hot_zone_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = HOT_SEASON,
    threshold_c: float = VERY_HOT_C,
) -> DataFrame:
    """Group adjacent hot zones into contiguous regions with resident totals, each identified by its first zone."""
    study = Study.with_census(spark, data_dir)
    hot_zones = study.temperature(season).filter(
        f"temperature_c >= {double(threshold_c)}"
    )
    return (
        with_regions(materialize(study.zones.join(hot_zones, "zone_key")))
        .groupBy("location_id", "region_key")
        .agg(
            expr("min(struct(zone_ord, zone_id)).zone_id AS first_zone_id"),
            expr("count(*) AS zone_count"),
            expr("sum(area_m2) AS area_m2"),
            expr("max(temperature_c) AS peak_c"),
            expr("sum(residents) AS residents"),
        )
        .select(
            "first_zone_id",
            "location_id",
            "zone_count",
            "area_m2",
            "peak_c",
            "residents",
        )
    )
