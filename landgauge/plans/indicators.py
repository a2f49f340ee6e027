"""Combined indicator tables per zone and per group of zones. Overlapping zones are each counted in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landgauge.metrics import COLUMN_OF_METRIC, METRICS
from landgauge.operators.zonal import weighted_mean
from landgauge.plans.study import Study
from landgauge.sources.archive import Archive
from landgauge.sources.folders import releases_scratch
from landgauge.sources.geojson import serialize_feature, json_string, parse_document
from landgauge.sources.metadata import with_units
from landgauge.sources.store import OutputFolder

_UNITS = {metric.column: metric.unit for metric in METRICS.values()} | {
    "area_m2": "m2",
    "tree_share": "ratio",
    "built_share": "ratio",
    "residents": "people",
}

# Zone properties used as rollup levels, from coarsest to finest.
HIERARCHY = ("layer", "region", "municipality")


@releases_scratch
def zone_indicators(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each zone's summer temperature, tree cover, built surface, urbanization year and residents, with units."""
    indicators = (
        Study.with_census(spark, data_dir)
        .indicators()
        .select(
            "zone_id",
            "location_id",
            "area_m2",
            "temperature_c",
            "tree_coverage_m2",
            "urbanized_area_m2",
            "tree_share",
            "built_share",
            "urbanization_year",
            "residents",
        )
    )
    return OutputFolder(spark, output_dir).publish(
        "zone_indicators", with_units(indicators, **_UNITS)
    )


@releases_scratch
def indicator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up indicators by municipality, region and layer; ``group_depth`` is the number of grouping levels.

    Layers cover the same area, so there is no grand total across layers.
    """
    archive = Archive(spark, data_dir)
    schema = f"struct<{', '.join(f'{level}: variant' for level in HIERARCHY)}>"
    return (
        Study(archive, archive.table("zones"))
        .indicators()
        .selectExpr("*", f"{parse_document('props_json', schema)} AS properties")
        .selectExpr(
            "*",
            *(
                f"{json_string(f'properties.{level}')} AS {level}"
                for level in HIERARCHY
            ),
        )
        .groupingSets(
            [HIERARCHY[: depth + 1] for depth in range(len(HIERARCHY))], *HIERARCHY
        )
        .agg(
            expr(f"{len(HIERARCHY)} - bit_count(grouping_id()) AS group_depth"),
            expr("count(*) AS zone_count"),
            expr("sum(area_m2) AS area_m2"),
            expr("sum(tree_coverage_m2) AS tree_coverage_m2"),
            expr("sum(urbanized_area_m2) AS urbanized_area_m2"),
            expr(f"{weighted_mean('temperature_c', 'area_m2')} AS temperature_c"),
        )
        .selectExpr("group_depth", "* EXCEPT (group_depth)")
    )


@releases_scratch
def urbanization_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate residents, tree cover and temperature by location and urbanization year."""
    return (
        Study.with_census(spark, data_dir)
        .indicators()
        .groupBy("location_id", "urbanization_year")
        .agg(
            expr("count(*) AS zone_count"),
            expr("sum(area_m2) AS area_m2"),
            expr("sum(residents) AS residents"),
            expr("sum(tree_coverage_m2) / sum(area_m2) AS tree_share"),
            expr(f"{weighted_mean('temperature_c', 'area_m2')} AS temperature_c"),
        )
    )


@releases_scratch
def indicators_to_geojson(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write zones and their indicators as newline-delimited GeoJSON features for mapping and GIS tools."""
    zones = Study.open(spark, data_dir).indicators()
    properties = [
        "location_id",
        "zone_ord",
        "area_m2",
        *COLUMN_OF_METRIC.values(),
        "tree_share",
        "built_share",
    ]
    features = zones.selectExpr(
        f"{serialize_feature('zone_id', 'polygons', 'crs', properties)} AS feature"
    )
    return OutputFolder(spark, output_dir).publish(
        "features", features, file_format="text"
    )
