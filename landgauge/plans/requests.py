"""Jobs that process raw metric requests, from validation to writing the results.

All requests are processed as one batch, with a single pass over each raster: request parameters are attached
to the zone rows and used as join keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from landgauge.execution import run_concurrently, materialize
from landgauge.functions.bands import EPOCHS
from landgauge.functions.expressions import lookup, is_in
from landgauge.functions.seasons import SEASONS
from landgauge.metrics import (
    COLUMN_OF_METRIC,
    TEMPERATURE,
    TREE_COVERAGE,
    UNIT_OF_METRIC,
    URBANIZATION_YEAR,
    URBANIZED_AREA,
)
from landgauge.operators.blocks import (
    compute_bitmap_weights,
    block_coverage,
    compute_pixel_weights,
)
from landgauge.operators.built import band_name
from landgauge.operators.canopy import build_height_bitmaps
from landgauge.operators.catalog import TILE_COLLECTION, with_footprints
from landgauge.operators.checks import require_no_violations, verify_results
from landgauge.operators.coverage import compact_coverage, join_coverage
from landgauge.operators.requests import (
    IS_VALID,
    decide_outcomes,
    get_imagery_requirements,
    parse_requests,
    explode_request_features,
    requested_season,
    slice_name,
    validate_locations,
)
from landgauge.operators.zonal import (
    join_zone_values,
    first_urbanized_epoch,
    zonal_mean,
    zonal_sum,
    zonal_sums,
)
from landgauge.operators.zones import inspect_zones, prepare_zones
from landgauge.plans.imagery import Imagery
from landgauge.sources.archive import Archive
from landgauge.sources.folders import releases_scratch
from landgauge.sources.store import OutputFolder

# Each distinct tree height threshold in a batch needs a bitmap. Above this limit, per-pixel rows are more compact.
MAX_BITMAP_HEIGHTS = 32


class RequestBatch:
    """A batch of raw requests, parsed and validated once. An invalid request affects only its own outcome."""

    def __init__(self, archive: Archive, requests: DataFrame):
        self.archive = archive
        self.features = prepare_zones(
            explode_request_features(parse_requests(requests)).drop(
                "props_json", "property_count"
            )
        )
        self.validated = materialize(validate_locations(self.features))

    def outcomes(self) -> DataFrame:
        """Return one row per request with its header columns, ``image_count``, ``outcome`` and ``reason``."""
        imagery = Imagery(self.archive)
        scenes = imagery.seasonal_scenes(SEASONS).drop("mission", "acquired_on")
        images = scenes.unionByName(imagery.tiles().selectExpr("*", "0 AS season_no"))
        return decide_outcomes(self.validated, with_footprints(images))

    def answer(self) -> tuple[DataFrame, DataFrame]:
        """Return the outcomes of all requests and a verified ``metric_value`` per feature of each runnable request."""
        outcomes, metric_values = run_concurrently(
            self.archive.spark,
            lambda: materialize(self.outcomes()),
            lambda: materialize(self._measure()),
        )
        runnable = outcomes.filter("outcome = 'runnable'")
        results, zones = (
            df.join(runnable, "request_id", "left_semi")
            for df in (metric_values, self.features)
        )
        is_year_metric = f"metric = '{URBANIZATION_YEAR.name}'"
        verify_results(
            results,
            zones,
            ["request_id", "zone_id"],
            "metric_value",
            epochs=is_year_metric,
        )
        return outcomes, results

    def _measure(self) -> DataFrame:
        """The values of all valid requests. Those without imagery meet no pixels and are dropped afterwards."""
        valid_requests = self.validated.filter(IS_VALID)
        zones = self.features.join(valid_requests, "request_id", "left_semi")
        requirements = get_imagery_requirements(valid_requests)
        metric_dfs = run_concurrently(
            self.archive.spark,
            lambda: self._temperatures(
                zones, requirements.filter(f"collection_name != '{TILE_COLLECTION}'")
            ),
            lambda: self._tree_areas(zones, valid_requests),
            lambda: self._built_values(zones, valid_requests),
        )
        return join_zone_values(
            zones, reduce(DataFrame.union, metric_dfs).toDF("zone_key", "value")
        ).selectExpr(
            "request_id",
            "requester",
            "submitted_at",
            "metric",
            f"{slice_name()} AS slice_name",
            "zone_ord",
            "zone_id",
            f"if(metric = '{TREE_COVERAGE.name}', coalesce(value, 0D), value) AS metric_value",
        )

    def _temperatures(self, zones: DataFrame, requirements: DataFrame) -> DataFrame:
        """Compute mean temperature per zone, reading a season's scenes only around the locations that request it."""
        temperature_zones = zones.filter(f"metric = '{TEMPERATURE.name}'").selectExpr(
            "*", f"{requested_season()} AS season_no"
        )
        coverage, composites = run_concurrently(
            self.archive.spark,
            lambda: compact_coverage(
                temperature_zones, self.archive.thermal_grid, ["zone_key", "season_no"]
            ),
            lambda: Imagery(self.archive, requirements).composites(SEASONS),
        )
        return zonal_mean(
            join_coverage(coverage, composites, on=["season_no"]), "temperature_c"
        )

    def _tree_areas(self, zones: DataFrame, valid_requests: DataFrame) -> DataFrame:
        """Compute tree area per zone, reading only canopy pixels at or above the lowest requested height threshold."""
        tree_zones, tree_requests = (
            df.filter(f"metric = '{TREE_COVERAGE.name}'").selectExpr(
                "*", "double(min_tree_height) AS lowest"
            )
            for df in (zones, valid_requests)
        )
        thresholds_df = (
            tree_requests.select("lowest")
            .distinct()
            .orderBy("lowest")
            .limit(MAX_BITMAP_HEIGHTS + 1)
        )
        thresholds = [row.lowest for row in thresholds_df.collect()] or [0.0]
        imagery = Imagery(self.archive, tree_requests)
        grid = self.archive.canopy_grid
        blocks = block_coverage(tree_zones, grid, ["zone_key", "lowest"])
        if len(thresholds) <= MAX_BITMAP_HEIGHTS:
            bitmaps = build_height_bitmaps(imagery.heights(thresholds[0]), thresholds)
            weighted = compute_bitmap_weights(blocks, bitmaps, grid).filter(
                "threshold >= lowest"
            )
        else:
            weighted = compute_pixel_weights(
                blocks, imagery.mosaic(thresholds[0])
            ).filter("height_m >= lowest")
        return zonal_sum(weighted, "pixel_m2", "tree_coverage_m2")

    def _built_values(self, zones: DataFrame, valid_requests: DataFrame) -> DataFrame:
        """Compute urbanized area and urbanization year from a single join with the built-surface raster."""
        is_built_metric = is_in("metric", [URBANIZED_AREA.name, URBANIZATION_YEAR.name])
        stack = Imagery(
            self.archive, valid_requests.filter(is_built_metric)
        ).built_stack()
        weighted = join_coverage(
            compact_coverage(zones.filter(is_built_metric), self.archive.built_grid),
            stack,
        )
        year_cases = " ".join(
            f"WHEN '{epoch}' THEN {band_name(epoch)}" for epoch in EPOCHS
        )
        areas = zonal_sums(weighted, map(band_name, EPOCHS)).join(
            self.features, "zone_key"
        )
        return areas.selectExpr(
            "zone_key",
            f"CASE year {year_cases} ELSE double({first_urbanized_epoch()}) END",
        )


@releases_scratch
def run_metric_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate all requests and compute each request's metric for its features.

    Writes ``results`` as JSON Lines in feature order, with explicit nulls, and ``refused_requests`` with the
    reason for each rejection or failure. Rerunning the job overwrites both.
    """
    archive = Archive(spark, data_dir)
    outcomes, results = RequestBatch(archive, archive.table("metric_requests")).answer()
    output = OutputFolder(spark, output_dir)
    output_rows = results.selectExpr(
        "request_id",
        "zone_ord",
        "zone_id",
        "metric",
        f"{lookup('metric', COLUMN_OF_METRIC)} AS result_column",
        f"{lookup('metric', UNIT_OF_METRIC)} AS unit",
        "metric_value",
    ).orderBy("request_id", "zone_ord")
    failed_requests = outcomes.filter("reason IS NOT NULL").select(
        "request_id", "requester", "outcome", "reason"
    )
    published, _ = run_concurrently(
        spark,
        lambda: output.publish("results", output_rows, file_format="json"),
        lambda: output.publish("refused_requests", failed_requests),
    )
    return published.drop("result_column")


@releases_scratch
def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as rejected, empty, missing imagery or runnable, using only the image catalog."""
    archive = Archive(spark, data_dir)
    outcomes = RequestBatch(archive, archive.table("metric_requests")).outcomes()
    return outcomes.select("request_id", "requester", "outcome", "image_count")


@releases_scratch
def check_request_parameters(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate each request's metric and parameters. With ``strict``, raise if any ``verdict`` is not ``ok``."""
    statuses = _load_parsed_requests(spark, data_dir).selectExpr(
        "request_id", "metric", "parameter_verdict AS verdict"
    )
    return (
        _require_all_ok(statuses, "requests with bad parameters")
        if strict
        else statuses
    )


@releases_scratch
def check_request_locations(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate each request's GeoJSON location. With ``strict``, raise if any ``verdict`` is not ``ok``."""
    validated = validate_locations(
        inspect_zones(explode_request_features(_load_parsed_requests(spark, data_dir)))
    )
    statuses = validated.selectExpr(
        "request_id", "location_verdict AS verdict", "feature_count"
    )
    return (
        _require_all_ok(statuses, "requests with a bad location")
        if strict
        else statuses
    )


@releases_scratch
def zones_from_geojson(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Convert the features of all valid request locations to a zone table, preserving ids, order, CRS and properties.

    Writes the features to ``zones``, and invalid documents with their rejection reasons to ``refused_documents``.
    """
    features = materialize(
        inspect_zones(
            explode_request_features(
                _load_parsed_requests(spark, data_dir, exact_properties=True)
            )
        )
    )
    invalid_requests = (
        validate_locations(features)
        .selectExpr("request_id", "location_verdict AS reason")
        .filter("reason != 'ok'")
    )
    documents = (
        Archive(spark, data_dir)
        .table("metric_requests")
        .select("request_id", "request_json")
    )
    output = OutputFolder(spark, output_dir)
    rejected_documents = output.publish(
        "refused_documents", documents.distinct().join(invalid_requests, "request_id")
    )
    valid_features = features.filter("zone_ord IS NOT NULL").join(
        rejected_documents, "request_id", "left_anti"
    )
    zones = valid_features.select(
        "request_id",
        "zone_ord",
        "zone_id",
        "crs",
        "polygons",
        "props_json",
        "property_count",
    )
    return output.publish("zones", zones)


def _load_parsed_requests(
    spark: SparkSession, data_dir: str, exact_properties: bool = False
) -> DataFrame:
    return parse_requests(
        Archive(spark, data_dir).table("metric_requests"), exact_properties
    )


def _require_all_ok(statuses: DataFrame, error_message: str) -> DataFrame:
    statuses = materialize(statuses)
    require_no_violations(statuses.filter("verdict != 'ok'"), error_message)
    return statuses
