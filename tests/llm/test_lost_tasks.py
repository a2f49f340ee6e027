"""Tests that stateful and file-writing operators produce the same results when tasks fail midway and are retried."""

import random
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from landgauge.llm import warc
from landgauge.llm.queries import pack_for_training
from tests.llm.support import bag, documents, prose


@pytest.fixture
def losing_tasks(setting, tmp_path):
    """Provide a DataFrame transform that fails each task's first attempt after it has emitted all of its rows."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    (marker_dir := tmp_path / "losses").mkdir()

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (marker_dir / uuid.uuid4().hex).touch()
            raise OSError("staged loss")

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert any(marker_dir.iterdir())


def test_packing_is_deterministic_across_task_retries(spark, losing_tasks):
    rng = random.Random(1)
    corpus_df = documents(
        spark, [prose(rng, rng.randint(0, 1500)) for _ in range(60)]
    ).coalesce(2)

    assert bag(pack_for_training(losing_tasks(corpus_df))) == bag(
        pack_for_training(corpus_df)
    )


def test_task_retry_does_not_duplicate_warc_records(spark, losing_tasks, output_dir):
    records_df = spark.range(0, 400, 1, 2).selectExpr(
        "'resource' AS record_type",
        "concat('<urn:made-up:', id, '>') AS record_id",
        "'2020-01-01T00:00:00Z' AS date",
        "binary(repeat(sha1(string(id)), 1000)) AS payload",
    )

    warc.write_records(losing_tasks(records_df), output_dir, file_bytes=20_000)

    stored_df = warc.read_records(spark, output_dir, "record_id string")
    assert bag(stored_df) == Counter((f"<urn:made-up:{i}>",) for i in range(400))
    assert any(Path(output_dir).glob(".*.warc.gz"))
