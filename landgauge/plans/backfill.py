"""Backfill the metric store with every metric for all zones.

A *slice* is one metric with one set of parameters, such as the temperature for ``2024-winter``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from landgauge.errors import ParameterError
from landgauge.execution import run_concurrently, join_back, materialize
from landgauge.functions.bands import EPOCHS
from landgauge.functions.seasons import SEASONS, Season, season_label
from landgauge.metrics import (
    COLUMN_OF_METRIC,
    TEMPERATURE,
    TREE_COVERAGE,
    URBANIZATION_YEAR,
    URBANIZED_AREA,
)
from landgauge.operators.built import unpivot_epochs
from landgauge.operators.canopy import TREE_HEIGHT_M
from landgauge.operators.catalog import count_footprints, with_footprints
from landgauge.operators.zones import invalid_zones
from landgauge.plans.study import Study
from landgauge.sources.folders import list_names, releases_scratch
from landgauge.sources.store import Commit, OutputFolder, StoredTable

SLICES = {
    TEMPERATURE.name: [season.label for season in SEASONS],
    TREE_COVERAGE.name: [str(TREE_HEIGHT_M)],
    URBANIZED_AREA.name: [str(epoch) for epoch in EPOCHS],
    URBANIZATION_YEAR.name: ["all"],
}


class MetricStore:
    """Metric storage under ``metric_store``, with one table per metric and one partition per slice.

    A commit may contain several slices. Its success marker records them all as complete, and each slice is read
    from the latest successful commit that contains it.
    """

    def __init__(self, output: OutputFolder):
        self.output = output

    def finished(self, metric: str) -> dict[str, Commit]:
        """Map each of the metric's committed slice names to the latest commit containing it."""
        return {
            partition_dir.removeprefix("slice_name="): commit
            for commit in self._table(metric).commits()
            for partition_dir in list_names(self.output.spark, commit.path)
            if partition_dir.startswith("slice_name=")
        }

    def read(self, metric: str) -> DataFrame:
        """Read the metric's committed slices. Filtering on ``slice_name`` prunes the other partitions."""
        table = self._table(metric)
        commit_by_slice = self.finished(metric)
        df = table.read([])
        for commit in set(commit_by_slice.values()):
            current_slices = [
                name
                for name, latest_commit in commit_by_slice.items()
                if latest_commit == commit
            ]
            df = df.unionByName(
                table.read([commit]).filter(col("slice_name").isin(current_slices))
            )
        return df.select(
            "zone_id",
            lit(metric).alias("metric"),
            "slice_name",
            "status",
            "metric_value",
        )

    def write(self, metric: str, df: DataFrame) -> None:
        """Atomically add or replace the slices present in ``df``."""
        self._table(metric).append(df.hint("rebalance", "slice_name"), "backfill")

    def _table(self, metric: str) -> StoredTable:
        schema = "zone_id string, status string, metric_value double, slice_name string"
        return self.output.table(
            f"metric_store/{metric}", schema, partition_by=["slice_name"]
        )


@releases_scratch
def backfill_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    redo: Sequence[str] = (),
) -> DataFrame:
    """Compute the missing slices and return the full contents of the store.

    Rerun the job to resume an interrupted backfill. ``redo`` lists committed slices to recompute, such as
    ``temperature/2024-winter``. A metric's slices share one pass over its raster; temperatures are committed by year.
    """
    if unknown := set(redo) - {
        f"{metric}/{name}"
        for metric, slice_names in SLICES.items()
        for name in slice_names
    }:
        raise ParameterError(f"There are no slices {sorted(unknown)}.")
    output = OutputFolder(spark, output_dir)
    store = MetricStore(output)
    pending_slices = {}
    for metric, slice_names in SLICES.items():
        committed = store.finished(metric)
        if to_compute := [
            name
            for name in slice_names
            if name not in committed or f"{metric}/{name}" in redo
        ]:
            pending_slices[metric] = to_compute
    if pending_slices:
        study = Study.open(spark, data_dir)

        def backfill_metric(metric: str) -> None:
            df = materialize(_compute_slice_rows(study, metric, pending_slices[metric]))
            for batch in _group_slices_by_commit(metric, pending_slices[metric]):
                store.write(metric, df.filter(col("slice_name").isin(batch)))

        quarantine = partial(
            output.publish, "invalid_zones", invalid_zones(study.inspected)
        )
        run_concurrently(
            spark,
            quarantine,
            *(partial(backfill_metric, metric) for metric in pending_slices),
        )
    return reduce(DataFrame.union, map(store.read, SLICES))


def _group_slices_by_commit(metric: str, slice_names: list[str]) -> list[list[str]]:
    """Group slices into commit batches: one per year for temperature, and a single batch for any other metric."""
    if metric != TEMPERATURE.name:
        return [slice_names]
    return [
        list(seasons)
        for _, seasons in groupby(
            slice_names, lambda name: Season.from_label(name).year
        )
    ]


def _compute_slice_rows(study: Study, metric: str, slice_names: list[str]) -> DataFrame:
    values, images, slice_name_expr = _values_and_images(study, metric, slice_names)
    df = study.zones.select(
        "zone_key",
        "zone_id",
        "location_id",
        explode(lit(slice_names)).alias("slice_name"),
    )
    column = COLUMN_OF_METRIC[metric]
    values = values.selectExpr(
        "zone_key", f"{slice_name_expr} AS slice_name", f"double({column}) AS value"
    )
    df = df.join(values, ["zone_key", "slice_name"], "left")
    has_imagery = "true"
    if images is not None:
        join_keys = ["location_id", "slice_name"]
        footprints = with_footprints(images).selectExpr(
            "*", f"{slice_name_expr} AS slice_name"
        )
        df = join_back(
            df, count_footprints(study.boxes, footprints, join_keys), join_keys, "left"
        )
        has_imagery = "image_count > 0"
    return df.selectExpr(
        "zone_id",
        "slice_name",
        f"if({has_imagery}, 'ok', 'no_imagery') AS status",
        f"if({has_imagery}, value, NULL) AS metric_value",
    )


def _values_and_images(
    study: Study, metric: str, slice_names: list[str]
) -> tuple[DataFrame, DataFrame | None, str]:
    """Return the metric's values, the images it requires (if any), and a slice name expression valid for both."""
    if metric == TEMPERATURE.name:
        seasons = [season for season in SEASONS if season.label in slice_names]
        return (
            study.temperatures(seasons),
            study.imagery.seasonal_scenes(seasons),
            season_label(),
        )
    if metric == TREE_COVERAGE.name:
        return study.with_trees(), study.imagery.tiles(), f"'{slice_names[0]}'"
    if metric == URBANIZED_AREA.name:
        epochs = [int(name) for name in slice_names]
        areas = study.built_areas(epochs).selectExpr(
            "zone_key", unpivot_epochs(URBANIZED_AREA.column, epochs)
        )
        return areas, None, "string(epoch_year)"
    return study.with_urbanization_year(), None, f"'{slice_names[0]}'"
