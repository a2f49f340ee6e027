"""Heat spells, maintained incrementally from a table of daily zone temperatures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from landgauge.execution import repartition_by_size
from landgauge.functions.expressions import double
from landgauge.incremental.journal import apply_pending_commits
from landgauge.sources.store import Commit, OutputFolder, StoredTable

_KEY_COLUMNS = ["zone_id", "first_day"]


def find_hot_spells(days: DataFrame, threshold_c: float, min_days: int) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive observed days on which a zone reached the threshold.

    Days without an observation don't break a run. This is a gaps-and-islands query: hot days are grouped by the
    running count of cool days, which is constant within a run.
    """
    is_hot = f"temperature_c >= {double(threshold_c)}"
    return (
        days.selectExpr(
            "*",
            f"count_if(NOT {is_hot}) OVER (PARTITION BY zone_id ORDER BY acquired_on) AS cool_days",
        )
        .filter(is_hot)
        .groupBy("zone_id", "cool_days")
        .agg(
            expr("min(acquired_on) AS first_day"),
            expr("max(acquired_on) AS last_day"),
            expr("count(*) AS day_count"),
            expr("max(temperature_c) AS peak_c"),
        )
        .filter(col("day_count") >= min_days)
        .drop("cool_days")
    )


class HotSpellTable:
    """Heat spells per zone. Late data can extend, split or invalidate a spell (soft-deleted as ``withdrawn``)."""

    def __init__(
        self, output: OutputFolder, days: StoredTable, threshold_c: float, min_days: int
    ):
        self.days = days
        self.threshold_c = threshold_c
        self.min_days = min_days
        schema = "zone_id string, first_day date, last_day date, day_count bigint, peak_c double, withdrawn boolean"
        self.table = output.table("heat_spells", schema, keys=_KEY_COLUMNS)

    def read(self) -> DataFrame:
        """Return the spells that have not been withdrawn."""
        return self.table.read().filter("NOT withdrawn").drop("withdrawn")

    def catch_up(self) -> None:
        """Recompute the spells of zones whose daily temperatures have changed."""
        apply_pending_commits(self.days, self.table, self._corrections)
        self.table.compact()

    def _corrections(
        self, commit: Commit, prior_commits: Sequence[Commit]
    ) -> DataFrame:
        changed_zones = self.days.read([commit]).select("zone_id").distinct()
        days = self.days.read_near(changed_zones, ["zone_id"], [*prior_commits, commit])
        existing = self.table.read_near(changed_zones, ["zone_id"]).join(
            changed_zones, "zone_id", "left_semi"
        )
        details_struct = "struct(last_day, day_count, peak_c)"
        # Filter out unchanged zones after aggregating; semi-joining the much larger daily table needs a second sort.
        spells = find_hot_spells(
            repartition_by_size(days, "zone_id"), self.threshold_c, self.min_days
        )
        current = spells.join(changed_zones, "zone_id", "left_semi").selectExpr(
            *_KEY_COLUMNS, f"{details_struct} AS now"
        )
        previous = existing.filter("NOT withdrawn").selectExpr(
            *_KEY_COLUMNS, f"{details_struct} AS before"
        )
        changed_spells = current.join(previous, _KEY_COLUMNS, "full").filter(
            "now IS DISTINCT FROM before"
        )
        return changed_spells.selectExpr(
            *_KEY_COLUMNS, "now.*", "now IS NULL AS withdrawn"
        )
