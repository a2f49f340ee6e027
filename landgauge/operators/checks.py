"""Data quality checks that validate result tables against their input zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from landgauge.errors import DataQualityError
from landgauge.functions.bands import EPOCHS
from landgauge.functions.expressions import is_in

_MAX_EXAMPLES = 5


def require_no_violations(
    violations: DataFrame,
    description: str,
    error_type: type[Exception] = DataQualityError,
) -> None:
    """Raise ``error_type`` with a few example rows if there are any violations."""
    if examples := violations.limit(_MAX_EXAMPLES).collect():
        raise error_type(
            f"Found {description}, such as {[row.asDict() for row in examples]}."
        )


def is_infinite(value: str) -> str:
    """Build a SQL predicate for positive or negative infinity. It never evaluates to null."""
    return f"(abs({value}) <=> double('inf'))"


def epoch_status(value: str) -> str:
    """Build a SQL expression that returns ``missing`` for null or NaN, ``ok`` for an exact epoch, else ``invalid``."""
    return (
        f"CASE WHEN {value} IS NULL OR isnan({value}) THEN 'missing' "
        f"WHEN {is_in(value, EPOCHS)} THEN 'ok' ELSE 'invalid' END"
    )


def find_id_violations(
    results: DataFrame, expected: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` per group, ``zone_id`` and ``problem`` (``missing``, ``extra`` or ``duplicate``)."""
    problems = """array_compact(array(
        if(row_count = 0, 'missing', NULL),
        if(NOT is_expected, 'extra', NULL),
        if(row_count > 1 AND zone_id IS NOT NULL, 'duplicate', NULL)
    ))"""
    mismatches = _reconcile_keys(results, expected, [*group_cols, "zone_id"]).filter(
        "row_count != 1 OR NOT is_expected"
    )
    return mismatches.selectExpr(
        *group_cols, "zone_id", f"explode({problems}) AS problem", "row_count"
    )


def verify_results(
    results: DataFrame,
    zones: DataFrame,
    key: Sequence[str],
    value_col: str,
    epochs: str = "false",
) -> None:
    """Raise ``DataQualityError`` unless there is exactly one row per zone and its value is null or a finite number.

    For rows that match the SQL predicate ``epochs``, the number must also be a valid epoch.
    """
    if not isinstance(results.schema[value_col].dataType, NumericType):
        raise DataQualityError(
            f"{value_col} must be a number, not {results.schema[value_col].dataType.simpleString()}."
        )
    is_invalid = f"{is_infinite(value_col)} OR ({epochs} AND {epoch_status(value_col)} = 'invalid')"
    key_stats = _reconcile_keys(results, zones, key, is_invalid)
    require_no_violations(
        key_stats.filter("row_count != 1 OR NOT is_expected OR has_bad_value"),
        "faulty result rows",
    )


def _reconcile_keys(
    results: DataFrame,
    expected: DataFrame,
    key: Sequence[str],
    is_invalid: str = "false",
) -> DataFrame:
    """Run a full outer comparison of keys as a single aggregation, which handles null and skewed keys."""
    return (
        results.selectExpr(*key, "false AS is_expected", f"{is_invalid} AS is_bad")
        .union(expected.selectExpr(*key, "true", "false"))
        .groupBy(*key)
        .agg(
            expr("count_if(NOT is_expected) AS row_count"),
            expr("any(is_expected) AS is_expected"),
            expr("any(is_bad) AS has_bad_value"),
        )
    )
