"""Runner for streaming queries that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from landgauge.sources.folders import scratch_scope
from landgauge.sources.store import OutputFolder


def run_stream(
    name: str,
    stream: DataFrame,
    output: OutputFolder,
    merge: Callable[[DataFrame], object],
    poll_seconds: int | None,
) -> None:
    """Pass each micro-batch to ``merge``, which must be idempotent because a batch may be replayed on restart."""

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(output.spark):
            merge(batch)

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output.path}/checkpoints/{name}")
        .foreachBatch(merge_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
