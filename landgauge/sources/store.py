"""Output tables with atomic commits: readers never see partial writes, and jobs can safely be rerun.

A table is a folder of *commits*, each written as regular Spark output in its own subfolder::

    metric/commit=000001.full.run/part-....parquet
    metric/commit=000002.delta.batch-7/part-....parquet

A commit becomes visible once Spark has written its ``_SUCCESS`` marker. The current snapshot is the latest
``full`` commit plus the ``delta`` commits after it. Nothing is overwritten or deleted, so an interrupted job
leaves the previous snapshot intact. A table supports only one writer at a time.

Compaction writes a ``fold-<n>`` commit, which supersedes the commits from number n onward in its own partitions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import broadcast, col, expr, isnull
from pyspark.sql.types import StructType

from landgauge.execution import (
    MAX_BROADCAST_ROWS,
    materialize,
    scan_in_small_tasks,
    estimate_size_in_bytes,
)
from landgauge.functions.expressions import is_in
from landgauge.sources.folders import (
    exists,
    list_names,
    list_partitions,
    create_scratch_folder,
    escape_globs,
)

# A partition that spans more than this many commits is compacted.
MAX_LIVE_COMMITS = 32

# Below this size, a full table scan is faster than determining which partitions and rows a batch needs.
MIN_NARROWED_BYTES = 8 * 2**20

_COMMIT_FOLDER_PATTERN = re.compile(
    r"commit=(?P<number>\d+)\.(?P<kind>full|delta|fold)(?:-(?P<since>\d+))?\.(?P<label>.+)"
)


class Commit(NamedTuple):
    """A single table write. It supersedes the commits from ``since`` onward and applies to its live ``partitions``."""

    path: str
    number: int
    kind: str
    label: str
    since: int
    partitions: tuple[str, ...] = ("",)


@dataclass(frozen=True)
class StoredTable:
    """A table on shared storage. With ``keys``, a later row replaces an earlier one that has the same key."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    holds_pixels: bool = False
    pixel_growth: int = 1
    _partition_lists: dict[str, list[str]] = field(
        default_factory=dict, compare=False, repr=False
    )

    def commits(self) -> list[Commit]:
        """Return the completed commits in the current snapshot, oldest first."""
        completed = []
        for commit in filter(self._is_finished, reversed(self._attempts())):
            completed.append(commit)
            if commit.kind == "full":
                break
        if all(commit.kind != "fold" for commit in completed):
            return completed[::-1]
        live_commits, superseded_since = [], {}
        for commit in completed:
            live_partitions = [
                name
                for name in self._partitions(commit)
                if commit.number < superseded_since.get(name, math.inf)
            ]
            for name in self._partitions(commit):
                superseded_since[name] = min(
                    commit.since, superseded_since.get(name, math.inf)
                )
            if live_partitions:
                live_commits.append(commit._replace(partitions=tuple(live_partitions)))
        return live_commits[::-1]

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given commits."""
        commits = self.commits() if commits is None else commits
        return self._latest(self._scan(commits), commits)

    def read_near(
        self,
        df: DataFrame,
        match_exprs: Sequence[str] = (),
        commits: Sequence[Commit] | None = None,
    ) -> DataFrame:
        """Like ``read``, but may prune rows that cannot match ``df`` to reduce the shuffle for small batches.

        Rows that share a partition and the values of ``match_exprs`` with a row of ``df`` are always retained.
        In a keyed table, both must be determined by the keys.
        """
        commits = self.commits() if commits is None else commits
        stored = self._scan(commits)
        return self._latest(
            self._narrow(stored, df, match_exprs) if _is_large(stored) else stored,
            commits,
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the table on its keys. The added columns are null for unmatched rows."""
        commits = self.commits()
        stored = self._scan(commits)
        if _is_large(stored):
            df = materialize(df)
            stored = self._narrow(stored, df, self.keys)
        return df.join(self._latest(stored, commits), list(self.keys), "left")

    def replace(self, df: DataFrame, label: str = "run") -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(df, "full", label)

    def append(self, df: DataFrame, label: str = "run") -> DataFrame:
        """Append ``df``, or upsert it if the table has keys, and return the written rows."""
        return self._write(df, "delta", label)

    def compact(self) -> None:
        """Compact the latest commit's partitions that span too many commits, reusing that commit's label.

        An earlier compaction is skipped while it supersedes more commits than have been written after it. Each row
        is therefore rewritten a logarithmic number of times, and only when a batch writes to its partition.
        """
        commits = self.commits()
        if len(commits) <= MAX_LIVE_COMMITS:
            return
        live_partitions = {
            commit: set(self._live_partitions(commit)) for commit in commits
        }
        latest = commits[-1]
        fragmented = {
            name
            for name in live_partitions[latest]
            if sum(name in names for names in live_partitions.values())
            > MAX_LIVE_COMMITS
        }
        to_compact, since = [], latest.number
        for commit in (
            commit
            for commit in reversed(commits)
            if live_partitions[commit] & fragmented
        ):
            skip_rewrite = (
                commit.number < since
                and commit.number - commit.since > latest.number - commit.number
            )
            if skip_rewrite or commit.kind == "full":
                break
            to_compact.append(
                commit._replace(partitions=tuple(live_partitions[commit] & fragmented))
            )
            since = min(since, commit.since)
        if len(to_compact) > 1:
            self._write(
                self.read(to_compact).hint("rebalance", *self.partition_by),
                f"fold-{since}",
                latest.label,
            )

    def _attempts(self) -> list[Commit]:
        commits = []
        for match in filter(
            None,
            map(_COMMIT_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.path)),
        ):
            number = int(match["number"])
            since = int(match["since"] or match["number"])
            commits.append(
                Commit(
                    f"{self.path}/{match[0]}",
                    number,
                    match["kind"],
                    match["label"],
                    since,
                )
            )
        return commits

    def _is_finished(self, commit: Commit) -> bool:
        return commit.path in self._partition_lists or exists(
            self.spark, f"{commit.path}/_SUCCESS"
        )

    def _partitions(self, commit: Commit) -> list[str]:
        """Return all partition folders of a completed commit. Commits are immutable, so the listing is cached."""
        if commit.path not in self._partition_lists:
            self._partition_lists[commit.path] = list_partitions(
                self.spark, commit.path
            )
        return self._partition_lists[commit.path]

    def _live_partitions(self, commit: Commit) -> Sequence[str]:
        return (
            self._partitions(commit)
            if commit.partitions == ("",)
            else commit.partitions
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read all rows of the commits, with a ``commit`` column identifying each row's commit folder."""
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"No finished commit in {self.path}.")
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = [
            escape_globs(f"{commit.path}/{name}")
            for commit in commits
            for name in commit.partitions
        ]

        def load(reader: DataFrameReader) -> DataFrame:
            return reader.load(paths, self.file_format, self.schema, basePath=self.path)

        return (
            scan_in_small_tasks(self.spark, load, self.pixel_growth)
            if self.holds_pixels
            else load(self.spark.read)
        )

    def _narrow(
        self, stored: DataFrame, df: DataFrame, match_exprs: Sequence[str]
    ) -> DataFrame:
        match_hash = f"xxhash64({', '.join(['0', *match_exprs])}) AS vicinity"
        partition_hash = f"xxhash64({', '.join(['0', *(f'string({name})' for name in self.partition_by)])})"
        lookup_keys = materialize(
            df.selectExpr(*self.partition_by, match_hash).distinct()
        )
        # This collects only one row per affected partition, comparable in size to a listing of the table.
        partitions = (
            lookup_keys.groupBy(*self.partition_by)
            .count()
            .withColumn("folder", expr(partition_hash))
            .collect()
        )
        for name in self.partition_by:
            stored = stored.filter(
                col(name).isin(list({row[name] for row in partitions})) | isnull(name)
            )
        stored = stored.filter(
            is_in(partition_hash, (row.folder for row in partitions))
        )
        if (
            match_exprs
            and sum(row["count"] for row in partitions) <= MAX_BROADCAST_ROWS
        ):
            stored = stored.selectExpr("*", match_hash).join(
                broadcast(lookup_keys), "vicinity", "left_semi"
            )
        return stored.drop("vicinity")

    def _latest(self, stored: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        if self.keys and len(commits) > 1 and "commit" in stored.columns:
            recency_rank = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY `commit` DESC)"
            stored = (
                stored.withColumn("age", expr(recency_rank))
                .filter("age = 1")
                .drop("age")
            )
        return stored.drop("commit")

    def _write(self, df: DataFrame, kind: str, label: str) -> DataFrame:
        number = max((attempt.number for attempt in self._attempts()), default=0) + 1
        path = f"{self.path}/commit={number:08d}.{kind}.{label}"
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "ignoreNullFields": "false",
        }
        df.write.save(
            path, self.file_format, "errorifexists", list(self.partition_by), **options
        )
        return self.spark.read.load(path, self.file_format, df.schema).select(
            *df.columns
        )


def _is_large(stored: DataFrame) -> bool:
    return (
        "commit" in stored.columns
        and estimate_size_in_bytes(stored) >= MIN_NARROWED_BYTES
    )


class OutputFolder:
    """The root folder for a job's tables. Without a path, it uses a scratch folder that lasts for the session."""

    def __init__(self, spark: SparkSession, path: str | None):
        self.spark = spark
        self.path = (
            create_scratch_folder(spark) if path is None else str(path).rstrip("/")
        )

    def table(
        self, name: str, schema: StructType | str | None = None, **table_options
    ) -> StoredTable:
        """Return the named table. ``table_options`` are passed through to ``StoredTable``."""
        return StoredTable(self.spark, f"{self.path}/{name}", schema, **table_options)

    def publish(self, name: str, df: DataFrame, **table_options) -> DataFrame:
        """Replace the named table's contents with ``df`` and return the written rows."""
        return self.table(name, df.schema, **table_options).replace(df)
