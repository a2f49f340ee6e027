"""Streaming job for metric requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landgauge.execution import materialize
from landgauge.plans.requests import RequestBatch
from landgauge.sources.archive import Archive
from landgauge.sources.folders import releases_scratch
from landgauge.sources.schemas import SCHEMAS
from landgauge.sources.store import OutputFolder
from landgauge.streaming.runner import run_stream


@releases_scratch
def stream_metric_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Answer each request exactly once, even with duplicate or late deliveries.

    ``answers`` contains one row per feature with status ``ok``, or else a single row with ``zone_ord`` -1 and the
    request's outcome. ``unanswerable_requests`` stores rejected and failed requests along with their documents.
    """
    archive = Archive(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    answers_table = output.table(
        "answers",
        "request_id bigint, zone_ord bigint, zone_id string, status string, metric_value double",
    )
    dead_letter_table = output.table(
        "unanswerable_requests",
        f"{SCHEMAS['metric_requests']}, outcome string, reason string",
    )

    def process_batch(batch: DataFrame) -> None:
        answered = answers_table.read_near(batch, ["request_id"]).filter(
            "zone_ord <= 0"
        )
        requests = materialize(
            batch.dropDuplicates(["request_id"]).join(
                answered, "request_id", "left_anti"
            )
        )
        outcomes, results = RequestBatch(archive, requests).answer()
        errors = outcomes.filter("reason IS NOT NULL").select(
            "request_id", "outcome", "reason"
        )
        dead_letter_table.append(
            requests.join(errors, "request_id").join(
                dead_letter_table.read(), "request_id", "left_anti"
            )
        )
        # This commit comes last because it marks the requests as answered.
        answers_table.append(
            results.selectExpr(
                "request_id", "zone_ord", "zone_id", "'ok' AS status", "metric_value"
            ).union(
                outcomes.filter("outcome != 'runnable'").selectExpr(
                    "request_id", "-1", "NULL", "outcome", "NULL"
                )
            )
        )
        dead_letter_table.compact()
        answers_table.compact()

    run_stream(
        "metric_requests",
        archive.stream("metric_requests", files_per_batch),
        output,
        process_batch,
        poll_seconds,
    )
    return answers_table.read()
