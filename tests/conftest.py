"""Shared fixtures: the Spark session, the sample tables, and directories for generated test tables."""

import os

import pytest

from landgauge.session import build_session
from landgauge.sources.folders import CHECKPOINT_DIR
from tests.support.town import build_town
from tests.support.world import ArchiveBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset to expose time zone dependencies. Failed tasks are retried once."""
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample tables."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir():
    """Return the path to sample tables small enough to brute-force all zone pairs in Python."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def town_dir(spark, tmp_path_factory):
    return build_town(ArchiveBuilder(tmp_path_factory.mktemp("town")))


@pytest.fixture(scope="module", params=["town_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the synthetic town dataset of edge cases and the sample tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def world(spark, tmp_path):
    """Return a builder with empty input tables for the test to populate."""
    return ArchiveBuilder(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def large_stores(monkeypatch):
    """Force stored tables to use the pruned read path normally reserved for large tables."""
    monkeypatch.setattr("landgauge.sources.store.MIN_NARROWED_BYTES", 0)


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
