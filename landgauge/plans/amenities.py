"""Supply, demand and accessibility of health, recreation and education services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgauge.execution import run_concurrently, materialize
from landgauge.functions.expressions import literal
from landgauge.functions.seasons import Season
from landgauge.functions.sphere import is_valid_lon_lat
from landgauge.operators.amenities import (
    CATEGORIES,
    MAX_RADIUS_M,
    classify,
    get_latest_establishments,
    demand,
    explode_categories,
    category_field,
    walk_minutes,
    estimate_workers,
)
from landgauge.operators.nearest import nearest_sites
from landgauge.operators.overlay import points_in_zones
from landgauge.operators.proximity import aggregate_within_radius, sum_within_radius
from landgauge.operators.zonal import join_zone_values
from landgauge.operators.zones import with_centroids
from landgauge.plans.imagery import HOT_SEASON, Imagery
from landgauge.plans.study import Study
from landgauge.sources.archive import Archive
from landgauge.sources.folders import releases_scratch

_SUPPLY_COLUMNS = ["amenity_count", "capacity"]


@releases_scratch
def workers_from_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each establishment's worker count from its latest staff bracket; null for an unknown bracket."""
    establishments = get_latest_establishments(
        Archive(spark, data_dir).table("establishments")
    )
    return establishments.selectExpr(
        "establishment_id", "staff_bracket", f"{estimate_workers()} AS num_workers"
    )


@releases_scratch
def classify_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify parks and establishments into catalog categories, using each establishment's latest activity code."""
    return _load_amenities(spark, data_dir).select(
        "category", "amenity_id", "activity_code"
    )


@releases_scratch
def amenity_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amenity's capacity in people per day; null if its staff size or area is unknown."""
    return _load_amenities(spark, data_dir).select("category", "amenity_id", "capacity")


@releases_scratch
def amenity_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amenity with its category's service radius, importance and walking time for that radius."""
    return _load_amenities(spark, data_dir).selectExpr(
        "category",
        "amenity_id",
        f"{category_field('radius_m')} AS radius_m",
        f"{category_field('importance')} AS importance",
        f"{walk_minutes(category_field('radius_m'))} AS walk_minutes",
    )


@releases_scratch
def amenity_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the residents who need each category per census block; null where a census count is suppressed."""
    stack_args = ", ".join(
        f"{literal(category.name)}, {demand(category)}" for category in CATEGORIES
    )
    census = Archive(spark, data_dir).table("population")
    return census.selectExpr(
        "zone_id", f"stack({len(CATEGORIES)}, {stack_args}) AS (category, demand)"
    )


@releases_scratch
def amenities_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amenities and sum their known capacity per zone and category, including those on the zone boundary."""
    zones, amenities = _load_zones_and_amenities(spark, data_dir)
    sum_exprs = [F.sum(name).alias(name) for name in _SUPPLY_COLUMNS]
    return (
        points_in_zones(zones, amenities)
        .join(
            amenities.groupBy("lon", "lat", "category").agg(*sum_exprs), ["lon", "lat"]
        )
        .groupBy("zone_key", "category")
        .agg(*sum_exprs)
        .join(zones, "zone_key")
        .select("zone_id", "category", *_SUPPLY_COLUMNS)
    )


@releases_scratch
def amenities_in_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and known capacity of amenities whose service radius covers each zone centroid, by category."""
    zones, amenities = _load_zones_and_amenities(spark, data_dir)
    centroids = materialize(with_centroids(zones).select("zone_key", "lon", "lat"))
    nearby_supply = sum_within_radius(
        centroids, amenities.drop("amenity_id"), _SUPPLY_COLUMNS, MAX_RADIUS_M
    )
    return (
        zones.selectExpr("zone_key", "zone_id", explode_categories())
        .join(nearby_supply, ["zone_key", "category"], "left")
        .select("zone_id", "category", *_SUPPLY_COLUMNS)
        .fillna(0, _SUPPLY_COLUMNS)
    )


@releases_scratch
def nearest_amenity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest amenity and walking time for each zone centroid and category, with no distance limit."""
    zones, amenities = _load_zones_and_amenities(spark, data_dir)
    centroids = with_centroids(zones).select("zone_id", "lon", "lat")
    nearest = nearest_sites(centroids, amenities, "amenity_id", by="category")
    return nearest.selectExpr("*", f"{walk_minutes('distance_m')} AS walk_minutes")


@releases_scratch
def amenity_access_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a two-step floating catchment area (2SFCA) score for each census zone.

    First, divide each amenity's capacity by the total demand of the zones in its catchment. Then, for each zone,
    sum those ratios, weighted by importance, over the amenities whose catchment includes it.
    """
    zones, amenities = _load_zones_and_amenities(spark, data_dir)
    # Several categories serve the same population, so deduplicate the demand expressions and sum each only once.
    column_by_expr = {
        expr: f"demand_{index}" for index, expr in enumerate(map(demand, CATEGORIES))
    }
    demand_exprs = (
        f"coalesce({expr}, 0) AS {name}" for expr, name in column_by_expr.items()
    )
    census = (
        Archive(spark, data_dir)
        .table("population")
        .selectExpr("zone_id", *demand_exprs)
    )
    blocks = materialize(
        with_centroids(zones)
        .select("zone_key", "zone_id", "lon", "lat")
        .join(census, "zone_id")
    )
    demand_cases = " ".join(
        f"WHEN {literal(category.name)} THEN {column_by_expr[demand(category)]}"
        for category in CATEGORIES
    )
    catchments = sum_within_radius(
        amenities.drop(*_SUPPLY_COLUMNS),
        blocks.drop("zone_key", "zone_id"),
        list(column_by_expr.values()),
        MAX_RADIUS_M,
    ).selectExpr(
        "category", "amenity_id", f"CASE category {demand_cases} END AS demand"
    )
    ratios = amenities.join(catchments, ["category", "amenity_id"], "left").selectExpr(
        "category",
        "radius_m",
        "lon",
        "lat",
        "if(demand > 0, capacity / demand, 0D) AS ratio",
    )
    scores = (
        sum_within_radius(
            blocks.select("zone_key", "lon", "lat"), ratios, ["ratio"], MAX_RADIUS_M
        )
        .groupBy("zone_key")
        .agg(
            F.expr(f"sum({category_field('importance')} * ratio) AS access_score"),
            F.expr("count(*) AS categories_reached"),
        )
    )
    return (
        join_zone_values(blocks, scores)
        .select("zone_id", "access_score", "categories_reached")
        .fillna(0)
    )


@releases_scratch
def amenity_heat(
    spark: SparkSession,
    data_dir: str,
    *,
    season: Season = HOT_SEASON,
    radius_m: float = 100.0,
) -> DataFrame:
    """Aggregate surface temperature around each amenity to identify the schools and clinics that most need shade."""
    imagery = Imagery.open(spark, data_dir)
    agg_exprs = [
        "count(*) AS pixels",
        "avg(temperature_c) AS mean_c",
        "max(temperature_c) AS max_c",
    ]
    composite = imagery.composite(season)
    grid = imagery.archive.thermal_grid
    return aggregate_within_radius(
        _load_amenities(spark, data_dir), composite, grid, radius_m, agg_exprs
    ).selectExpr(
        "category",
        "amenity_id",
        "coalesce(pixels, 0) AS pixel_count",
        "mean_c",
        "max_c",
    )


def _load_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    return classify(
        get_latest_establishments(archive.table("establishments")),
        archive.table("parks"),
    )


def _load_zones_and_amenities(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the valid zones and the amenities with valid coordinates, defaulting unknown capacity to 0."""
    geolocated_amenities = (
        _load_amenities(spark, data_dir)
        .filter(is_valid_lon_lat())
        .selectExpr(
            "category",
            "amenity_id",
            "lon",
            "lat",
            f"{category_field('radius_m')} AS radius_m",
            "1L AS amenity_count",
            "coalesce(capacity, 0D) AS capacity",
        )
    )
    return run_concurrently(
        spark,
        lambda: Study.open(spark, data_dir).zones,
        lambda: materialize(geolocated_amenities),
    )
