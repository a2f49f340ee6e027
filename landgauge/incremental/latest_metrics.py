"""Each requester's latest value per metric, parameter set and feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.incremental.journal import apply_pending_commits
from landgauge.sources.store import Commit, OutputFolder

_KEY_COLUMNS = ["requester", "metric", "slice_name", "zone_id"]
_VERSION_COLUMNS = ["submitted_at", "request_id", "metric_value"]
_SCHEMA = (
    "requester string, metric string, slice_name string, zone_id string, "
    "submitted_at timestamp_ltz, request_id bigint, metric_value double"
)


class LatestMetrics:
    """Stores each request's results once and tracks the most recently submitted request's value for each key."""

    def __init__(self, output: OutputFolder):
        self.versions = output.table("metric_versions", _SCHEMA)
        self.latest = output.table(
            "latest_metrics", f"{_SCHEMA}, version_count bigint", keys=_KEY_COLUMNS
        )

    def unmerged(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``request_id`` has no stored results yet."""
        merged_request_ids = (
            self.versions.read_near(df, ["request_id"]).select("request_id").distinct()
        )
        return df.join(merged_request_ids, "request_id", "left_anti")

    def merge(self, results: DataFrame) -> None:
        """Merge the complete results of each request, skipping requests that were already merged."""
        self.versions.append(
            self.unmerged(results).select(*_KEY_COLUMNS, *_VERSION_COLUMNS)
        )
        apply_pending_commits(self.versions, self.latest, self._revised)
        self.versions.compact()
        self.latest.compact()

    def _revised(self, commit: Commit, _prior_commits: Sequence[Commit]) -> DataFrame:
        version_struct = f"struct({', '.join(_VERSION_COLUMNS)})"
        updates = (
            self.versions.read([commit])
            .groupBy(_KEY_COLUMNS)
            .agg(expr(f"max({version_struct}) AS arriving"), expr("count(*) AS added"))
        )
        return (
            self.latest.look_up(updates)
            .selectExpr("*", f"greatest(arriving, {version_struct}) AS winner")
            .selectExpr(
                *_KEY_COLUMNS,
                "winner.*",
                "coalesce(version_count, 0) + added AS version_count",
            )
        )
