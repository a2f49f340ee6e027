"""Incremental updates of seasonal or daily zone temperatures. Observations may arrive in any order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.execution import (
    repartition_by_range,
    materialize_pixels,
    hint_sort_merge_join,
)
from landgauge.functions.bands import celsius
from landgauge.functions.grid import Grid, area_partition_columns, tile_indices
from landgauge.functions.seasons import season_year
from landgauge.incremental.journal import apply_pending_commits, find_totals_commit
from landgauge.operators.coverage import compact_coverage, join_series
from landgauge.operators.pruning import prune_zones
from landgauge.sources.store import Commit, OutputFolder, StoredTable

# Observations are partitioned by year and by squares this many pixels wide, so a batch reads only those it overlaps.
_AREA_PIXELS = 2**13
_AGGREGATE_COLUMN_TYPES = {
    "pixel_count": "bigint",
    "clear_count": "bigint",
    "weight": "double",
    "weighted_sum": "double",
}

# An observation row carries period and location columns, so it takes about twice the memory of an input pixel.
_ROW_EXPANSION_FACTOR = 2


class _Period(NamedTuple):
    """An aggregation period: its key column and the expression that derives the ``year`` partition from it."""

    name: str
    column: str
    data_type: str
    year: str


class TemperatureLedger:
    """Stores deduplicated clear observations and maintains temperature aggregates per zone and period.

    A zone's temperature is a weighted mean of pixel means, so a new observation changes it by the pixel's
    weight times the change in the pixel's mean. A batch therefore processes only its own pixels, regardless of
    the size of the zones that contain them.

    Create instances with ``by_season`` or ``by_day``. Zone coverage is not persisted; each batch computes it for
    nearby zones.
    """

    def __init__(
        self, output: OutputFolder, zones: DataFrame, grid: Grid, period: _Period
    ):
        self.zones = zones
        self.grid = grid
        self.period = period.column
        self.year = period.year
        self.key = ["zone_id", period.column]
        self.vicinity = [period.column, *tile_indices(32)]
        period_ddl = f"{period.column} {period.data_type}"
        self.observations = output.table(
            f"{period.name}_observations",
            f"image_id bigint, {period_ddl}, px bigint, py bigint, st_b10 int, is_late boolean, "
            "year int, area_x bigint, area_y bigint",
            partition_by=["year", "area_x", "area_y"],
            holds_pixels=True,
            pixel_growth=_ROW_EXPANSION_FACTOR,
        )
        aggregates_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _AGGREGATE_COLUMN_TYPES.items()
        )
        schema = f"zone_id string, {period_ddl}, {aggregates_ddl}, temperature_c double"
        self.temperatures = output.table(
            f"{period.name}_temperatures", schema, keys=self.key
        )
        self.timely_temperatures = output.table(
            f"timely_{period.name}_temperatures", schema, keys=self.key
        )

    @classmethod
    def by_season(
        cls, output: OutputFolder, zones: DataFrame, grid: Grid
    ) -> TemperatureLedger:
        """Create an aggregator for ``seasonal_temperatures``, grouped by ``season_no``."""
        return cls(
            output, zones, grid, _Period("seasonal", "season_no", "int", season_year())
        )

    @classmethod
    def by_day(
        cls, output: OutputFolder, zones: DataFrame, grid: Grid
    ) -> TemperatureLedger:
        """Create an aggregator for ``daily_temperatures``, grouped by the UTC date ``acquired_on``."""
        return cls(
            output,
            zones,
            grid,
            _Period("daily", "acquired_on", "date", "year(acquired_on)"),
        )

    def merge(self, observations: DataFrame, is_late: bool = False) -> None:
        """Merge a deduplicated batch of clear observations, skipping those already stored."""
        flagged = observations.selectExpr(
            "image_id", self.period, "px", "py", "st_b10", f"{is_late} AS is_late"
        )
        with_partition_columns = flagged.selectExpr(
            "*", f"{self.year} AS year", *area_partition_columns(_AREA_PIXELS)
        )
        incoming = materialize_pixels(with_partition_columns, _ROW_EXPANSION_FACTOR)
        existing = self.observations.read_near(incoming, ["image_id", *self.vicinity])
        new_observations = incoming.join(
            hint_sort_merge_join(existing), ["image_id", "px", "py"], "left_anti"
        )
        self.observations.append(
            repartition_by_range(
                new_observations,
                incoming,
                *self.observations.partition_by,
                "image_id",
                "py",
            )
        )
        apply_pending_commits(
            self.observations,
            self.temperatures,
            partial(self._revised_totals, self.temperatures, "true"),
        )

    def catch_up_timely(self) -> None:
        """Update ``timely_temperatures``, which holds the same aggregates but excludes late observations."""
        apply_pending_commits(
            self.observations, self.timely_temperatures, self._revised_timely_totals
        )

    def coverage_near(self, pixels: DataFrame) -> DataFrame:
        """Return the coverage of zones near the given stored pixels, keyed by ``zone_id``."""
        return compact_coverage(
            prune_zones(self.zones, pixels, self.grid), self.grid, ["zone_id"]
        )

    def compact(self) -> None:
        """Compact the tables to limit the commit count. Call only after all downstream tables have caught up."""
        self.observations.compact()
        self.temperatures.compact()

    def _revised_timely_totals(
        self, commit: Commit, prior_commits: Sequence[Commit]
    ) -> DataFrame:
        """Return updates to the timely totals, reusing those of ``temperatures`` until late data is merged."""
        totals_commit = find_totals_commit(commit, self.temperatures)
        if (
            totals_commit
            and self.observations.read([*prior_commits, commit])
            .filter("is_late")
            .isEmpty()
        ):
            return self.temperatures.read([totals_commit])
        return self._revised_totals(
            self.timely_temperatures, "is_late IS NOT TRUE", commit, prior_commits
        )

    def _revised_totals(
        self,
        totals: StoredTable,
        predicate: str,
        commit: Commit,
        prior_commits: Sequence[Commit],
    ) -> DataFrame:
        pixel_key = [self.period, "px", "py"]
        new_observations = self.observations.read([commit]).filter(predicate)
        nearby = self.observations.read_near(
            new_observations, self.vicinity, prior_commits
        ).filter(predicate)
        observations = new_observations.selectExpr(
            *pixel_key, "st_b10", "int(NULL) AS old_value"
        ).union(nearby.selectExpr(*pixel_key, "st_b10", "st_b10"))
        # Daily aggregation has nearly one group per observation, so these expressions share two counts and two sums.
        pixel_aggregates = [
            "count(old_value) = 0 AS is_new",
            "count(*) - count(old_value) AS added",
            "sum(st_b10) / count(*) - coalesce(try_divide(sum(old_value), count(old_value)), 0D) AS shift",
        ]
        # A pixel's existing and new observations share a group, so pixels with no new ones are dropped after grouping.
        deltas = (
            join_series(
                self.coverage_near(new_observations),
                observations,
                self.period,
                pixel_aggregates,
            )
            .filter("added > 0")
            .groupBy(self.key)
            .agg(
                expr("count_if(is_new) AS more_pixel_count"),
                expr("sum(added) AS more_clear_count"),
                expr("sum(if(is_new, weight, 0D)) AS more_weight"),
                expr("sum(weight * shift) AS more_weighted_sum"),
            )
        )
        return (
            totals.look_up(deltas)
            .selectExpr(
                *self.key,
                *(
                    f"coalesce({name}, 0) + more_{name} AS {name}"
                    for name in _AGGREGATE_COLUMN_TYPES
                ),
            )
            .selectExpr("*", f"{celsius('weighted_sum / weight')} AS temperature_c")
        )
