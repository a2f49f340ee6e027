"""Helpers for reading corpus tables and locating public tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from landgauge.errors import ParameterError

TOKENIZER_DIR = "TOKENIZER_DIR"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_file(file_name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file on the submitting machine.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    directory = tokenizer_dir or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise ParameterError(
            f"Pass tokenizer_dir or set {TOKENIZER_DIR} to the folder that holds {file_name}."
        )
    return Path(directory) / file_name
