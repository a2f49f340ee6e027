"""Spark execution helpers for materialization, partitioning, join hints and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from landgauge.sources.folders import runs_locally, create_scratch_folder

# With about a dozen numeric columns, this many rows take tens of megabytes as a hash table.
MAX_BROADCAST_ROWS = 400_000

# Target input size per task. A pixel takes about 2 bytes in Parquet but about 100 in a hash table.
INPUT_BYTES_PER_TASK = 4 * 2**20

# A pixel that is only buffered for a shuffle needs about half as much memory.
SCAN_BYTES_PER_TASK = 8 * 2**20

# Spark reports a value above this threshold when a source's size is unknown.
_UNKNOWN_SIZE_BYTES = 2**55


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared checkpoint directory and read it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives Catalyst accurate size
    statistics for choosing a join strategy.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_pixels(df: DataFrame, growth: int = 1) -> DataFrame:
    """Like ``materialize``, but read the result back with ``scan_in_small_tasks``."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return scan_in_small_tasks(
        df.sparkSession, lambda reader: reader.schema(df.schema).parquet(path), growth
    )


def scan_in_small_tasks(
    spark: SparkSession, load: Callable[[DataFrameReader], DataFrame], growth: int = 1
) -> DataFrame:
    """The pixels that ``load`` opens, read in tasks of about ``SCAN_BYTES_PER_TASK`` at most, or of one row group.

    A task that shuffles into more than 200 partitions holds all its rows in memory, and Spark's usual share of the
    files has some sixty million. Files are cut by the settings of the session that opened them, so a large table is
    opened by a copy of the session, and the caller's settings stay as they are. Rows that take ``growth`` times the
    memory of a delivered pixel are read in tasks that much smaller.
    """
    df = load(spark.read)
    sql_conf = spark._jsparkSession.sessionState().conf()
    task_bytes = SCAN_BYTES_PER_TASK // growth
    max_partition_bytes = sql_conf.filesMaxPartitionBytes()
    open_cost = sql_conf.filesOpenCostInBytes()
    if min(max_partition_bytes, estimate_size_in_bytes(df)) <= task_bytes:
        return df
    cloned_session = spark._jsparkSession.cloneSession()
    reader = spark.read
    cloned_session.conf().set("spark.sql.files.maxPartitionBytes", str(task_bytes))
    cloned_session.conf().set(
        "spark.sql.files.openCostInBytes",
        str(open_cost * task_bytes // max_partition_bytes),
    )
    reader._jreader = cloned_session.read()
    # A union uses the session of its left side, so the result stays in the caller's session.
    return df.limit(0).union(load(reader))


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the file size of a freshly loaded table. Uses Spark's existing file listing, so it needs no I/O."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source files. A table that is read twice is counted once."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = {int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())}
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def get_min_partition_count(spark: SparkSession) -> int:
    """Return the partition count needed to use all cores, including those an autoscaling cluster may add."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if runs_locally(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the keys into a fixed number of partitions.

    Use for small rows that are expensive downstream, such as polygons about to be rasterized: adaptive query
    execution (AQE) sizes partitions by bytes and would coalesce them into very few tasks.
    """
    return df.repartition(get_min_partition_count(df.sparkSession), *keys)


def estimate_partition_count(*dfs: DataFrame, growth: int = 1) -> int:
    """Return a count that bounds partition size at a row fan-out of ``growth``; at least ``get_min_partition_count``."""
    return max(
        get_min_partition_count(dfs[0].sparkSession),
        growth * sum(map(input_bytes, dfs)) // INPUT_BYTES_PER_TASK,
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``spread``, but scale the partition count with the input size."""
    return df.repartition(estimate_partition_count(df), *keys)


def repartition_by_range(
    df: DataFrame, source_df: DataFrame, *sort_columns: str
) -> DataFrame:
    """Range-partition by ``source_df`` size so each output file sorts in memory. Small inputs get one partition."""
    return df.repartitionByRange(
        2 * input_bytes(source_df) // INPUT_BYTES_PER_TASK + 1, *sort_columns
    )


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame whose size Catalyst would greatly underestimate.

    Catalyst estimates exploded rows at their size before the explode, and pixels at their size on disk.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join for up to ``MAX_BROADCAST_ROWS`` rows, and a sort-merge join otherwise.

    If ``row_count`` is omitted, the DataFrame is materialized before counting to avoid computing it twice.
    """
    if row_count is None:
        df = materialize(df)
        row_count = df.count()
    return (
        df.hint("broadcast")
        if row_count <= MAX_BROADCAST_ROWS
        else hint_sort_merge_join(df)
    )


def join_back(
    rows: DataFrame, aggregates: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join aggregates computed per ``key`` back to their rows, allowing AQE to handle skewed keys.

    A plain join would reuse the aggregation's shuffle, but AQE only splits a skewed partition when each
    side of the join has its own shuffle. Adding a redundant hash to the join key forces both shuffles.
    """
    rows, aggregates = (
        side.selectExpr("*", f"hash({', '.join(key)}) AS key_hash")
        for side in (rows, aggregates)
    )
    return (
        hint_sort_merge_join(rows)
        .join(aggregates, ["key_hash", *key], how)
        .drop("key_hash")
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
