"""Validation and cleanup of per-zone values returned by an external service.

A *run* is the result table for one location, metric and run number. It should contain every zone of its
location, valid or not, exactly once. With ``strict``, a check raises on any violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from landgauge.execution import run_concurrently, materialize
from landgauge.functions.expressions import lookup
from landgauge.metrics import COLUMN_OF_METRIC, URBANIZATION_YEAR
from landgauge.operators.checks import (
    epoch_status,
    find_id_violations,
    is_infinite,
    require_no_violations,
)
from landgauge.operators.ordering import with_position
from landgauge.sources.archive import Archive
from landgauge.sources.folders import releases_scratch
from landgauge.sources.store import OutputFolder

RUN_KEY = ["location_id", "metric", "run_no"]


@releases_scratch
def check_result_ids(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return each run's missing, unexpected and duplicate zone ids, relative to the zones of its location."""
    archive = Archive(spark, data_dir)
    reductions = archive.table("reductions")
    expected = archive.table("zones").join(
        reductions.select(RUN_KEY).distinct(), "location_id"
    )
    violations = find_id_violations(reductions, expected, RUN_KEY)
    if strict:
        require_no_violations(violations, "runs with wrong zone ids")
    return violations


@releases_scratch
def check_epochs(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return urbanization years as integers or null. Values that are not a valid epoch are flagged, never rounded."""
    years = (
        Archive(spark, data_dir)
        .table("reductions")
        .filter(col("metric") == URBANIZATION_YEAR.name)
        .selectExpr("*", f"{epoch_status('result_value')} AS verdict")
        .selectExpr(
            "location_id",
            "run_no",
            "row_pos",
            "zone_id",
            "verdict",
            "if(verdict = 'ok', int(result_value), NULL) AS urbanization_year",
        )
    )
    if strict:
        require_no_violations(
            years.filter("verdict = 'invalid'"), "urbanization years that are no epoch"
        )
    return years


@releases_scratch
def check_result_values(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check that each run has its metric's column name, its location's zones in order, and no infinite values."""
    archive = Archive(spark, data_dir)
    reductions, zones = run_concurrently(
        spark,
        lambda: with_position(
            archive.table("reductions"), RUN_KEY, ["row_pos"], "position"
        ),
        lambda: _load_numbered_zones(archive),
    )
    has_expected_column = f"result_column = {lookup('metric', COLUMN_OF_METRIC)}"
    runs = (
        reductions.join(zones, ["location_id", "zone_id"], "left")
        .groupBy(RUN_KEY)
        .agg(
            expr(f"count_if(({has_expected_column}) IS NOT TRUE) AS wrong_column_rows"),
            expr(f"count_if({is_infinite('result_value')}) AS infinite_rows"),
            expr(
                "every(position <=> out_pos) AND count(*) <=> max(zone_count) AS in_order"
            ),
        )
        .selectExpr(
            "*", "wrong_column_rows = 0 AND infinite_rows = 0 AND in_order AS passed"
        )
    )
    if strict:
        require_no_violations(
            runs.filter("NOT passed"), "runs with a wrong column, order or value"
        )
    return runs


@releases_scratch
def align_to_zones(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join returned values to their zones by id and restore the input order.

    Writes valid runs to ``aligned_values``, converting NaN to null. If a run has mismatched zone ids or an
    infinite value, all of its rows are written to ``refused_runs``.
    """
    archive = Archive(spark, data_dir)
    reductions = archive.table("reductions")
    joined = reductions.join(
        _load_numbered_zones(archive), ["location_id", "zone_id"], "left"
    )
    reason_expr = f"""CASE
        WHEN count(DISTINCT out_pos) != count(*) OR count(*) != max(zone_count) THEN 'wrong_ids'
        WHEN any({is_infinite("result_value")}) THEN 'infinite_value'
    END"""
    invalid_runs = materialize(
        joined.groupBy(RUN_KEY)
        .agg(expr(f"{reason_expr} AS reason"))
        .filter("reason IS NOT NULL")
    )
    valid_rows = joined.join(invalid_runs, RUN_KEY, "left_anti").selectExpr(
        *RUN_KEY, "zone_id", "out_pos", "nanvl(result_value, NULL) AS metric_value"
    )
    output = OutputFolder(spark, output_dir)
    aligned, _ = run_concurrently(
        spark,
        lambda: output.publish(
            "aligned_values", valid_rows.orderBy(*RUN_KEY, "out_pos")
        ),
        lambda: output.publish("refused_runs", reductions.join(invalid_runs, RUN_KEY)),
    )
    return aligned


def _load_numbered_zones(archive: Archive) -> DataFrame:
    zones = archive.table("zones").select("location_id", "zone_id", "zone_ord")
    numbered = with_position(zones, ["location_id"], ["zone_ord", "zone_id"], "out_pos")
    return numbered.withColumnRenamed("group_size", "zone_count")
