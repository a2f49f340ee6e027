"""Parsing and validation of metric requests: JSON documents that specify a metric, its parameters and a location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.functions.expressions import is_in
from landgauge.functions.seasons import season_number
from landgauge.metrics import METRICS, TEMPERATURE, TREE_COVERAGE, Metric, Parameter
from landgauge.operators.catalog import (
    MAIN_MISSION,
    SCENE_COLLECTIONS,
    TILE_COLLECTION,
    count_footprints,
)
from landgauge.operators.locations import validate_collections
from landgauge.operators.rectangles import BOUNDS
from landgauge.sources.geojson import (
    REQUEST_SCHEMA,
    explode_features,
    json_members,
    json_string,
    parse_document,
    with_exact_properties,
)

_PARAMETERS = {
    parameter.name: parameter
    for metric in METRICS.values()
    for parameter in metric.parameters
}

# Request-level columns available before location validation. Parameters are strings, with integers in decimal.
HEADER_COLUMNS = (
    "requester",
    "submitted_at",
    "metric",
    *_PARAMETERS,
    "parameter_verdict",
)

# Join key between a request and the images it needs. Tiles use season 0.
IMAGERY_KEY = ("collection_name", "season_no")

IS_VALID = "parameter_verdict = 'ok' AND location_verdict = 'ok' AND feature_count > 0"
_NEEDS_IMAGERY = (
    f"{IS_VALID} AND {is_in('metric', [TEMPERATURE.name, TREE_COVERAGE.name])}"
)


def parse_requests(requests: DataFrame, exact_properties: bool = False) -> DataFrame:
    """Return one row per distinct request with its ``HEADER_COLUMNS`` and parsed GeoJSON ``collection``.

    ``parameter_verdict`` is ``ok`` or the first applicable error: ``malformed_json``, ``unknown_metric``,
    ``bad_parameters``, ``missing_parameter``, ``extra_parameter``, ``bad_value``. With ``exact_properties``,
    high-precision and very large numbers in feature properties are preserved exactly.
    """
    metric_cases = " ".join(
        f"WHEN metric = '{name}' THEN {_parameter_verdict(metric)}"
        for name, metric in METRICS.items()
    )
    parsed = (
        requests.dropDuplicates(["request_id"])
        .selectExpr(
            "*", f"{parse_document('request_json', REQUEST_SCHEMA)} AS document"
        )
        .selectExpr(
            "*",
            f"{json_string('document.metric')} AS metric",
            f"{json_members('document.input.parameters')} AS given",
        )
        .selectExpr(
            "*",
            *(
                f"{_parameter_value(parameter)} AS {name}"
                for name, parameter in _PARAMETERS.items()
            ),
        )
        .selectExpr(
            "request_id",
            "request_json",
            *HEADER_COLUMNS[:-1],
            f"CASE WHEN document IS NULL THEN 'malformed_json' {metric_cases} ELSE 'unknown_metric' END"
            " AS parameter_verdict",
            "document.input.location.value AS collection",
        )
    )
    if exact_properties:
        parsed = with_exact_properties(parsed, "request_json", "collection")
    return parsed.drop("request_json")


def explode_request_features(parsed_requests: DataFrame) -> DataFrame:
    """Return one row per feature with its request's ``HEADER_COLUMNS``; see ``explode_features``."""
    return explode_features(parsed_requests, "collection", "request_id", HEADER_COLUMNS)


def validate_locations(inspected_features: DataFrame) -> DataFrame:
    """Aggregate feature checks into one row per request with its ``HEADER_COLUMNS``; see ``validate_collections``."""
    return validate_collections(
        inspected_features,
        ["request_id", *HEADER_COLUMNS],
        "parameter_verdict = 'malformed_json'",
    )


def get_imagery_requirements(validated_requests: DataFrame) -> DataFrame:
    """Return the ``request_id``, bounds and ``IMAGERY_KEY`` of valid requests whose metric requires imagery."""
    is_thermal = f"metric = '{TEMPERATURE.name}'"
    return validated_requests.filter(_NEEDS_IMAGERY).selectExpr(
        "request_id",
        *BOUNDS,
        f"if({is_thermal}, '{SCENE_COLLECTIONS[MAIN_MISSION]}', '{TILE_COLLECTION}') AS collection_name",
        f"if({is_thermal}, {requested_season()}, 0) AS season_no",
    )


def decide_outcomes(validated_requests: DataFrame, footprints: DataFrame) -> DataFrame:
    """Add ``image_count``, ``outcome`` and ``reason``. The reason is null for ``runnable`` and ``empty`` outcomes.

    ``footprints`` must include the ``IMAGERY_KEY`` columns.
    """
    image_counts = count_footprints(
        get_imagery_requirements(validated_requests),
        footprints,
        by=["request_id"],
        on=IMAGERY_KEY,
    )
    outcome_and_reason = """CASE
        WHEN parameter_verdict != 'ok' THEN array('rejected_parameters', parameter_verdict)
        WHEN location_verdict != 'ok' THEN array('rejected_location', location_verdict)
        WHEN feature_count = 0 THEN array('empty', NULL)
        WHEN image_count = 0 THEN array('no_imagery', 'no_image_meets_the_box')
        ELSE array('runnable', NULL)
    END"""
    return (
        validated_requests.join(image_counts, "request_id", "left")
        .withColumn(
            "image_count", expr(f"if({_NEEDS_IMAGERY}, coalesce(image_count, 0), NULL)")
        )
        .selectExpr(
            "*",
            f"{outcome_and_reason}[0] AS outcome",
            f"{outcome_and_reason}[1] AS reason",
        )
    )


def requested_season() -> str:
    """Return a SQL expression for the ``season_no`` of a valid temperature request."""
    return season_number("try_cast(year AS smallint)", "season")


def slice_name() -> str:
    """Return SQL that concatenates a valid request's parameters: ``2024-winter``, ``3``, ``2020``, or ``all`` if none."""
    return f"coalesce(nullif(concat_ws('-', {', '.join(_PARAMETERS)}), ''), 'all')"


def _parameter_value(parameter: Parameter) -> str:
    """Return SQL that extracts the parameter as a string, or null if it is missing or has the wrong JSON type."""
    value = f"given['{parameter.name}']"
    if parameter.is_text:
        return json_string(value)
    # A variant cannot distinguish an integer wider than 64 bits from a fractional number, so check the raw JSON.
    raw_value = f"get_json_object(request_json, '$.input.parameters.{parameter.name}')"
    return f"""CASE
        WHEN schema_of_variant({value}) = 'BIGINT' THEN CAST({value} AS string)
        WHEN schema_of_variant({value}) != 'STRING' THEN regexp_substr({raw_value}, '^-?[0-9]+$')
    END"""


def _parameter_verdict(metric: Metric) -> str:
    if not metric.parameters:
        return "if(document.input.parameters IS NULL, 'ok', 'bad_parameters')"
    all_present = " AND ".join(
        f"map_contains_key(given, '{parameter.name}')"
        for parameter in metric.parameters
    )
    all_valid = " AND ".join(
        (
            is_in(parameter.name, map(str, parameter.choices))
            if parameter.choices
            else f"{parameter.name} IS NOT NULL"
        )
        for parameter in metric.parameters
    )
    return f"""CASE
        WHEN document.input.parameters IS NULL THEN 'missing_parameter'
        WHEN given IS NULL THEN 'bad_parameters'
        WHEN NOT ({all_present}) THEN 'missing_parameter'
        WHEN size(given) > {len(metric.parameters)} THEN 'extra_parameter'
        WHEN NOT ({all_valid}) THEN 'bad_value'
        ELSE 'ok'
    END"""
