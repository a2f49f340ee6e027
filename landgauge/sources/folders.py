"""Directory utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import inspect
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from itertools import count
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_scope")
_Arguments = ParamSpec("_Arguments")


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder accessible to all executors. It is deleted when the application exits."""
    path = f"{_shared_folder(spark).rstrip('/')}/landgauge-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """On exit, delete the scratch folders created in the block. Remove a path from the yielded list to retain it."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_folders.set(scratch_paths)
    try:
        yield scratch_paths
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def releases_scratch(
    function: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to delete its scratch folders on return, except those that its result reads from.

    The function's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(function)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        first_arg = inspect.signature(function).bind(*args, **kwargs).args[0]
        spark = (
            first_arg.sparkSession if isinstance(first_arg, DataFrame) else first_arg
        )
        outer_scope = _scoped_scratch_folders.get([])
        with scratch_scope(spark) as scratch_paths:
            result = function(*args, **kwargs)
            input_files = spark._jvm.org.apache.hadoop.util.StringUtils.arrayToString(
                result._jdf.inputFiles()
            )
            for path in [
                path for path in scratch_paths if path.rpartition("/")[2] in input_files
            ]:
                scratch_paths.remove(path)
                outer_scope.append(path)
        return result

    return wrapper


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return the partition paths of Spark output, such as ``year=2024/area=3``, or ``[""]`` if there are none."""
    partitions = [""]
    for depth in count(1):
        file_system, pattern = _resolve_hadoop_path(
            spark, escape_globs(path) + "/*=*" * depth
        )
        matched_paths = [
            status.getPath().toString()
            for status in file_system.globStatus(pattern) or ()
        ]
        if not matched_paths:
            break
        partitions = ["/".join(folder.split("/")[-depth:]) for folder in matched_paths]
    return partitions


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for libraries that don't know Spark's default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_globs(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_locally(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
