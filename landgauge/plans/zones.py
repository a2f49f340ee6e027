"""Geometry jobs for the stored zones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landgauge.functions.expressions import double
from landgauge.functions.projections import mollweide_stages, utm_epsg, utm_stages
from landgauge.operators.checks import require_no_violations
from landgauge.operators.coverage import pixel_coverage
from landgauge.operators.overlay import compute_overlap_areas
from landgauge.operators.warp import with_stages
from landgauge.operators.zones import (
    bounding_boxes,
    inspect_zones,
    invalid_zones,
    valid_zones,
    with_centroids,
    zone_vertices,
)
from landgauge.plans.study import Study
from landgauge.sources.archive import BUILT_GRID, THERMAL_GRID, Archive
from landgauge.sources.folders import releases_scratch
from landgauge.sources.store import OutputFolder


@releases_scratch
def check_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write and return the invalid zones with their rejection reasons. With ``strict``, raise if there are any."""
    rejected_zones = invalid_zones(_load_inspected_zones(spark, data_dir))
    violations = OutputFolder(spark, output_dir).publish(
        "invalid_zones", rejected_zones
    )
    if strict:
        require_no_violations(violations, "invalid zones")
    return violations


@releases_scratch
def reproject_zones(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reproject valid zones' vertices to degrees. Write zones with a missing or unknown CRS to ``unknown_crs``."""
    study = Study.open(spark, data_dir)
    unknown_crs_zones = study.inspected.filter("reason = 'bad_crs'").select(
        "zone_id", "location_id", "crs"
    )
    OutputFolder(spark, output_dir).publish("unknown_crs", unknown_crs_zones)
    return zone_vertices(study.zones, ["zone_id"])


@releases_scratch
def project_zones_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid zone's vertices to Mollweide and to the UTM CRS at its bounding box centre."""
    utm_epsg_expr = (
        f"{utm_epsg('(west + east) / 2D', '(south + north) / 2D')} AS utm_epsg"
    )
    vertices = zone_vertices(
        Study.open(spark, data_dir).zones.selectExpr("*", utm_epsg_expr),
        ["zone_id", "utm_epsg"],
    )
    return with_stages(
        vertices, utm_stages("lon", "lat", "utm_epsg") + mollweide_stages("lon", "lat")
    ).select(
        "zone_id",
        "polygon_no",
        "ring_no",
        "vertex_no",
        "utm_epsg",
        "easting",
        "northing",
        "mollweide_x",
        "mollweide_y",
    )


@releases_scratch
def zone_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground area and centroid of each valid zone, regardless of its CRS."""
    zones = with_centroids(valid_zones(_load_inspected_zones(spark, data_dir)))
    return zones.selectExpr(
        "zone_id", "area_m2", "lon AS centroid_lon", "lat AS centroid_lat"
    )


@releases_scratch
def total_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box, in degrees, of each location's valid zones."""
    return bounding_boxes(valid_zones(_load_inspected_zones(spark, data_dir)))


@releases_scratch
def zone_overlaps(
    spark: SparkSession, data_dir: str, *, min_overlap_m2: float = 0.01
) -> DataFrame:
    """Compute intersection areas between zones of different locations, for areal interpolation between layers."""
    zones = Study.open(spark, data_dir).zones
    zone_lookup = zones.selectExpr("zone_key", "struct(zone_id, area_m2) AS zone")
    return (
        compute_overlap_areas(zones, apart="location_id")
        .filter(f"overlap_m2 > {double(min_overlap_m2)}")
        .join(zone_lookup, "zone_key")
        .join(zone_lookup.toDF("other_key", "other"), "other_key")
        .selectExpr(
            "least(zone, other) AS a", "greatest(zone, other) AS b", "overlap_m2"
        )
        .selectExpr(
            "a.zone_id AS zone_a",
            "b.zone_id AS zone_b",
            "overlap_m2",
            "least(overlap_m2 / a.area_m2, 1D) AS share_a",
            "least(overlap_m2 / b.area_m2, 1D) AS share_b",
        )
    )


@releases_scratch
def zone_pixel_join(
    spark: SparkSession,
    data_dir: str,
    *,
    grid_ids: Sequence[str] = (THERMAL_GRID, BUILT_GRID),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the exact weight of every pixel that each zone covers to the ``coverage`` table, partitioned by grid.

    Downstream zonal statistics on these grids then need only an equi-join.
    """
    study = Study.open(spark, data_dir)
    coverage_per_grid = (
        pixel_coverage(
            study.zones, study.archive.grid(grid_id), ["zone_id"]
        ).withColumn("grid_id", lit(grid_id))
        for grid_id in grid_ids
    )
    coverage = reduce(DataFrame.union, coverage_per_grid).select(
        "zone_id", "grid_id", "px", "py", "weight"
    )
    return OutputFolder(spark, output_dir).publish(
        "coverage", coverage, partition_by=["grid_id"]
    )


def _load_inspected_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the stored zones without shuffling or materializing them, for jobs that scan them once."""
    return inspect_zones(Archive(spark, data_dir).table("zones"))
