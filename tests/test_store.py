"""Tests for stored tables and scratch folder management."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from landgauge.execution import run_concurrently, materialize
from landgauge.sources import folders
from landgauge.sources.store import OutputFolder
from tests.support.compare import collect_sorted_rows

SCHEMA = "name string, amount int, part int"


@pytest.fixture
def table(spark, output_dir):
    return OutputFolder(spark, output_dir).table(
        "amounts", SCHEMA, keys=["part", "name"], partition_by=["part"]
    )


def test_append_upserts_rows_by_key(spark, table, monkeypatch):
    assert table.read().collect() == []
    table.append(spark.createDataFrame([("a", 1, 1), ("b", 2, None)], SCHEMA))
    table.append(spark.createDataFrame([], SCHEMA))
    table.append(spark.createDataFrame([("a", None, 1), ("c", 3, 2)], SCHEMA), "third")
    expected = [("a", None, 1), ("b", 2, None), ("c", 3, 2)]
    assert collect_sorted_rows(table.read()) == expected

    monkeypatch.setattr("landgauge.sources.store.MAX_LIVE_COMMITS", 1)
    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert [
        (commit.kind, commit.label)
        for commit in table.commits()
        if "part=1" in commit.partitions
    ] == [("fold", "third")]

    table.replace(spark.createDataFrame([("z", 9, 1)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("z", 9, 1)]


def test_compaction_skips_other_partitions_and_compacted_history(
    spark, table, monkeypatch
):
    monkeypatch.setattr("landgauge.sources.store.MAX_LIVE_COMMITS", 3)
    table.append(spark.sql("SELECT 'elsewhere' AS name, 0 AS amount, 2 AS part"))
    for i in range(12):
        table.append(
            spark.sql(f"SELECT 'row {i % 10}' AS name, {i} AS amount, 1 AS part")
        )
        table.compact()

    assert collect_sorted_rows(table.read(), "amount") == [
        (0,),
        *((i,) for i in range(2, 12)),
    ]
    compacted_files = list(Path(table.path).glob("*fold*/*/*.parquet"))
    assert {path.parent.name for path in compacted_files} == {"part=1"}
    assert (
        len(table.commits()) <= 5
        and sum(pq.read_metadata(path).num_rows for path in compacted_files) <= 20
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.createDataFrame([("a", 1, 1)], SCHEMA))
    failing_df = spark.range(3, numPartitions=3).selectExpr(
        "'b' AS name", "int(1 / (id - 2)) AS amount", "1 AS part"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1, 1)]

    table.append(spark.createDataFrame([("c", 3, 1)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1, 1), ("c", 3, 1)]


def test_read_near_filters_by_batch_partitions_and_expressions(
    spark, table, large_stores
):
    table.append(
        spark.createDataFrame([("a", 1, 1), ("b", 2, 2), ("cc", 3, 2)], SCHEMA)
    )
    batch_df = spark.createDataFrame([("x", 0, 2)], SCHEMA)
    assert collect_sorted_rows(table.read_near(batch_df)) == [("b", 2, 2), ("cc", 3, 2)]
    assert collect_sorted_rows(table.read_near(batch_df, ["length(name)"])) == [
        ("b", 2, 2)
    ]


def test_look_up_returns_latest_rows_and_filters_before_shuffle(
    spark, table, large_stores
):
    table.append(spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], SCHEMA))
    table.append(spark.createDataFrame([("a", 5, 1)], SCHEMA))

    result_df = table.look_up(
        spark.createDataFrame([(1, "a"), (1, "z")], "part int, name string")
    )

    assert collect_sorted_rows(result_df) == [(1, "a", 5), (1, "z", None)]
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("LeftSemi")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(folders.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        Path(checkpoint_dir.removeprefix("file:")).as_posix() in path for path in files
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_folder():
        return Path(folders.create_scratch_folder(spark).removeprefix("file:"))

    unscoped_folder = create_folder()
    with folders.scratch_scope(spark):
        scoped_folders = [create_folder(), *run_concurrently(spark, create_folder)]
        assert all(folder.exists() for folder in scoped_folders)
    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_job_retains_only_scratch_folders_referenced_by_result(spark):
    scratch_files = []

    def materialize_and_track(df):
        scratch_files.append(
            Path(
                (materialized_df := materialize(df))
                .inputFiles()[0]
                .removeprefix("file:")
            )
        )
        return materialized_df

    @folders.releases_scratch
    def job(spark, fails=False):
        result_df = materialize_and_track(materialize_and_track(spark.range(3)))
        return result_df.select("missing" if fails else "id")

    assert job(spark).count() == 3
    with pytest.raises(PySparkException):
        job(spark=spark, fails=True)
    assert [path.exists() for path in scratch_files] == [False, True, False, False]


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR):
        folders.create_scratch_folder(spark)
