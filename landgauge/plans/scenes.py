"""Analyses of thermal scenes that do not depend on zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landgauge.errors import require_positive
from landgauge.functions.bands import (
    CLOUD_BITS,
    celsius,
    has_flag,
    has_thermal_data,
    is_clear,
    is_cloud_free,
)
from landgauge.functions.expressions import double, lookup
from landgauge.functions.seasons import SEASONS, Season, season_columns
from landgauge.operators import raster
from landgauge.operators.catalog import MISSIONS, SCENE_COLLECTIONS
from landgauge.operators.thermal import (
    all_observations,
    deduplicate_scene_pixels,
    mask_clouds,
    temporal_mean,
)
from landgauge.operators.tiles import with_neighbour_totals
from landgauge.operators.wavefront import grow_from_seeds
from landgauge.plans.imagery import HOT_SEASON, Imagery
from landgauge.sources.folders import releases_scratch

# The relative rank error of approximate quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


@releases_scratch
def align_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return analysis-ready scenes: aligned to the thermal grid, in Celsius, and null for cloudy or no-data pixels."""
    imagery = Imagery.open(spark, data_dir)
    pixels = mask_clouds(
        deduplicate_scene_pixels(imagery.archive.table("scene_pixels"))
    )
    return raster.align(
        pixels, imagery.scenes(), imagery.archive.thermal_grid
    ).selectExpr(
        "image_id",
        "px",
        "py",
        "source_px",
        "source_py",
        f"{is_cloud_free()} AS qa_clear",
        f"{celsius()} AS temperature_c",
    )


@releases_scratch
def scene_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scene's pixel counts for missing data and each cloud flag, and its mean clear-pixel temperature."""
    imagery = Imagery.open(spark, data_dir)
    count_conditions = {
        "pixel_count": "true",
        "no_data_pixels": f"NOT {has_thermal_data()}",
        **{
            f"{flag}_pixels": f"{has_thermal_data()} AND {has_flag(flag)}"
            for flag in CLOUD_BITS
        },
        "clear_pixels": is_clear(),
    }
    scene_stats = (
        deduplicate_scene_pixels(imagery.archive.table("scene_pixels"))
        .groupBy("image_id")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            expr(f"{celsius(f'avg(if({is_clear()}, st_b10, NULL))')} AS clear_mean_c"),
        )
    )
    scenes = imagery.scenes().select("image_id")
    return scenes.join(scene_stats, "image_id", "left").fillna(
        0, list(count_conditions)
    )


@releases_scratch
def downsample_mean(
    spark: SparkSession, data_dir: str, *, season: Season = HOT_SEASON
) -> DataFrame:
    """Downsample a season's temperature raster to the built-surface grid using an area-weighted mean."""
    imagery = Imagery.open(spark, data_dir)
    archive = imagery.archive
    return raster.downsample_mean(
        imagery.composite(season),
        "temperature_c",
        archive.thermal_grid,
        archive.built_grid,
    )


@releases_scratch
def median_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median temperature and the hottest day per year and pixel, across both missions.

    The median is robust to undetected clouds. A pixel has one observation per overpass, only a few dozen a year,
    so the values are simply collected into an array and sorted.
    """
    pixel_stats = (
        Imagery.open(spark, data_dir)
        .dated_observations("acquired_on")
        .transform(raster.by_plot)
        .groupBy(raster.PLOT, expr("year(acquired_on) AS acquired_year"), "px", "py")
        .agg(
            expr("count(*) AS clear_count"),
            expr("sort_array(collect_list(st_b10)) AS ranked"),
            expr(
                "max_by(acquired_on, st_b10 * 1000L - dayofyear(acquired_on)) AS hottest_on"
            ),
        )
    )
    return pixel_stats.selectExpr(
        "acquired_year",
        "px",
        "py",
        "clear_count",
        f"{celsius('ranked[(size(ranked) - 1) div 2] / 2 + ranked[size(ranked) div 2] / 2')} AS median_c",
        f"{celsius('element_at(ranked, -1)')} AS max_c",
        "hottest_on",
    )


@releases_scratch
def focal_heat_anomaly(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = HOT_SEASON,
    reach: int = 3,
    margin_c: float = 2.0,
) -> DataFrame:
    """Flag pixels that are at least ``margin_c`` hotter than the mean of their neighbours within ``reach`` pixels."""
    require_positive(reach=reach)
    composite = Imagery.open(spark, data_dir).composite(season).drop("clear_count")
    return (
        with_neighbour_totals(composite, "temperature_c", reach)
        .selectExpr(
            *composite.columns,
            "neighbour_count",
            "try_divide(neighbour_sum, neighbour_count) AS surround_c",
        )
        .selectExpr(
            "*", f"(temperature_c >= surround_c + {double(margin_c)}) IS TRUE AS is_hot"
        )
    )


@releases_scratch
def mission_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two missions' composites for each season, using only the pixels present in both."""
    imagery = Imagery.open(spark, data_dir)
    observations = imagery.observations(
        imagery.seasonal_scenes(SEASONS, MISSIONS), ["season_no", "mission"]
    )
    mission_aggs = {
        f"c{mission}": ("avg", f"if(mission = {mission}, st_b10, NULL)")
        for mission in MISSIONS
    }
    agreement = (
        raster.aggregate_per_pixel(
            raster.by_plot(observations), [raster.PLOT, "season_no"], **mission_aggs
        )
        .dropna()
        .withColumns({name: expr(celsius(name)) for name in mission_aggs})
        .groupBy("season_no")
        .agg(
            expr("count(*) AS pixel_count"),
            expr("avg(c8) AS mean_8_c"),
            expr("avg(c9) AS mean_9_c"),
            expr("sqrt(avg((c8 - c9) * (c8 - c9))) AS rms_difference_c"),
        )
    )
    all_seasons = spark.range(
        SEASONS[0].number, SEASONS[-1].number + 1, numPartitions=1
    ).toDF("season_no")
    return all_seasons.join(agreement, "season_no", "left").selectExpr(
        *season_columns(),
        "coalesce(pixel_count, 0) AS pixel_count",
        "mean_8_c",
        "mean_9_c",
        "rms_difference_c",
    )


@releases_scratch
def fill_composite_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the cloud gaps in each season's temperature raster, working inward from their edges.

    A gap is a pixel that was imaged during the season but has no clear observation. ``fill_round`` is its distance
    from the nearest observed pixel, which indicates how reliable the filled value is.
    """
    imagery = Imagery.open(spark, data_dir)
    pixels = imagery.archive.table("scene_pixels")
    scenes = imagery.seasonal_scenes(SEASONS)
    observations = all_observations(
        pixels, scenes, imagery.archive.thermal_grid, ["season_no"]
    )
    composites = temporal_mean(observations, ["season_no"])
    filled = grow_from_seeds(composites, "temperature_c", by=["season_no"])
    return filled.selectExpr(
        *season_columns(), "px", "py", "temperature_c", "step AS fill_round"
    )


@releases_scratch
def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p5, p50 and p95 of all clear observations per mission and month, using mergeable sketches."""
    return (
        Imagery.open(spark, data_dir)
        .dated_observations("mission", month_start="trunc(acquired_on, 'month')")
        .groupBy("mission", "month_start")
        .agg(
            expr("count(*) AS clear_count"),
            expr(
                f"percentile_approx(st_b10, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            f"{lookup('mission', SCENE_COLLECTIONS)} AS collection_name",
            "month_start",
            "clear_count",
            *(
                f"{celsius(f'quantiles[{i}]')} AS {name}"
                for i, name in enumerate(["p05_c", "p50_c", "p95_c"])
            ),
        )
    )


@releases_scratch
def approx_observed_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pixels with a clear observation per month, per year and overall.

    Only the monthly HyperLogLog sketches are built from pixels; longer periods merge those sketches.
    """
    periods = "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    return (
        Imagery.open(spark, data_dir)
        .dated_observations(month="trunc(acquired_on, 'month')")
        .groupBy("month")
        .agg(
            expr("count(*) AS seen"),
            expr(f"hll_sketch_agg(xxhash64(px, py), {_SKETCH_BITS}) AS sketch"),
        )
        .selectExpr("*", f"explode({periods}) AS period_name")
        .groupBy("period_name")
        .agg(
            expr("sum(seen) AS clear_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_pixels"),
        )
    )
