"""The four metric jobs, which compute, validate and write a metric table from zones and raw pixels.

They process all stored zones or, given a ``location``, the features of that GeoJSON file. A run with a ``location``
is always strict: it returns one row per feature or raises.

Each job writes to its output directory:

- a table named after the metric: ``location_id``, ``zone_id``, ``zone_ord`` and the value with its unit, in
  zone order. The job also returns this table.
- ``invalid_zones``: the excluded zones, each with a reason.
- ``<metric>_failed_locations``, for the two metrics that need images: locations whose bounding box intersects no
  image. They produce no rows, and with ``strict`` they fail the job before any pixel is read.
- ``unusable_images``, for the same two metrics: images excluded because of their grid, each with a reason.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from landgauge.errors import NoImageryError, ParameterError
from landgauge.execution import run_concurrently, materialize
from landgauge.functions.seasons import Season
from landgauge.metrics import (
    METRICS,
    TEMPERATURE,
    TREE_COVERAGE,
    URBANIZATION_YEAR,
    URBANIZED_AREA,
    Metric,
)
from landgauge.operators.checks import require_no_violations, verify_results
from landgauge.operators.zonal import join_zone_values
from landgauge.operators.zones import invalid_zones
from landgauge.plans.study import Study
from landgauge.sources.folders import releases_scratch
from landgauge.sources.metadata import with_units
from landgauge.sources.store import OutputFolder

ZONE_ORDER = ("location_id", "zone_ord", "zone_id")


def temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int,
    season: str,
    location: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute each zone's cloud-free mean land-surface temperature for a season; null without clear pixels."""
    return run_metric(
        spark,
        data_dir,
        TEMPERATURE.name,
        {"year": year, "season": season},
        location,
        output_dir,
        strict,
    )


def tree_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    min_tree_height: int,
    location: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute each zone's ground area under canopy at least ``min_tree_height`` metres high; 0 without data."""
    parameters = {"min_tree_height": min_tree_height}
    return run_metric(
        spark, data_dir, TREE_COVERAGE.name, parameters, location, output_dir, strict
    )


def urbanized_area(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int,
    location: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each zone's built surface for an epoch; null without usable pixels."""
    return run_metric(
        spark, data_dir, URBANIZED_AREA.name, {"year": year}, location, output_dir
    )


def urbanization_year(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the first epoch in which each zone's built share reached 20%; null if it never did."""
    return run_metric(spark, data_dir, URBANIZATION_YEAR.name, {}, location, output_dir)


def winter_2024_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the temperature job for winter 2024."""
    return temperature(spark, data_dir, year=2024, season="winter")


def tree_coverage_from_3_m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tree coverage job with a minimum tree height of 3 m."""
    return tree_coverage(spark, data_dir, min_tree_height=3)


def urbanized_area_in_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the urbanized area job for the 2020 epoch."""
    return urbanized_area(spark, data_dir, year=2020)


@releases_scratch
def run_metric(
    spark: SparkSession,
    data_dir: str,
    name: str,
    parameters: Mapping[str, object],
    location: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the parameters and run the job for the named metric."""
    if name not in METRICS:
        raise ParameterError(
            f"The metric must be one of {list(METRICS)}, not {name!r}."
        )
    metric = METRICS[name]
    metric.check(parameters)
    study = (
        Study.open(spark, data_dir)
        if location is None
        else Study.of_location(spark, data_dir, location)
    )
    strict = strict or location is not None
    output = OutputFolder(spark, output_dir)
    images = _required_images(study, metric, parameters)
    columns = ["location_id", "zone_id", "zone_ord", metric.column]
    failed_locations, results, _ = run_with_check(
        spark,
        strict,
        lambda: (
            None
            if images is None
            else report_failed_locations(study, images, output, name, strict)
        ),
        lambda: materialize(_measure(study, metric, parameters).select(columns)),
        lambda: output.publish("invalid_zones", invalid_zones(study.inspected)),
    )
    zones = study.zones
    if failed_locations is not None:
        results, zones = (
            df.join(failed_locations, "location_id", "left_anti")
            for df in (results, zones)
        )
    verify_results(
        results,
        zones,
        ["zone_id"],
        metric.column,
        epochs=str(metric is URBANIZATION_YEAR),
    )
    published = output.publish(
        name, with_units(results, **{metric.column: metric.unit}).orderBy(*ZONE_ORDER)
    )
    return published.orderBy(*ZONE_ORDER)


def run_with_check(
    spark: SparkSession,
    strict: bool,
    check: Callable[[], Any],
    *tasks: Callable[[], Any],
) -> list:
    """Run a check and tasks concurrently and return their results. A strict check runs first, to fail fast."""
    return (
        [check(), *run_concurrently(spark, *tasks)]
        if strict
        else run_concurrently(spark, check, *tasks)
    )


def report_failed_locations(
    study: Study, images: DataFrame, output: OutputFolder, job_name: str, strict: bool
) -> DataFrame:
    """Write and return the locations whose bounding box intersects no image; also write ``unusable_images``."""

    def write_failed_locations() -> DataFrame:
        unmatched_locations = study.locations_without(images).selectExpr(
            "*", "'no_imagery' AS reason"
        )
        return output.publish(f"{job_name}_failed_locations", unmatched_locations)

    failed_locations, _ = run_concurrently(
        output.spark,
        write_failed_locations,
        lambda: output.publish("unusable_images", study.archive.unusable_images()),
    )
    if strict:
        require_no_violations(
            failed_locations, "locations that no image meets", NoImageryError
        )
    return failed_locations.select("location_id")


def _required_images(
    study: Study, metric: Metric, parameters: Mapping
) -> DataFrame | None:
    if metric is TEMPERATURE:
        return study.imagery.seasonal_scenes(
            [Season(parameters["year"], parameters["season"])]
        )
    return study.imagery.tiles() if metric is TREE_COVERAGE else None


def _measure(study: Study, metric: Metric, parameters: Mapping) -> DataFrame:
    if metric is TEMPERATURE:
        return join_zone_values(
            study.zones,
            study.temperature(Season(parameters["year"], parameters["season"])),
        )
    if metric is TREE_COVERAGE:
        return study.with_trees(parameters["min_tree_height"])
    if metric is URBANIZED_AREA:
        return join_zone_values(
            study.zones,
            study.built_areas([parameters["year"]]).toDF("zone_key", metric.column),
        )
    return study.with_urbanization_year()
