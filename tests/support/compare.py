"""Order-independent result comparison, with a tolerance for floating-point columns."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landgauge.crosscheck import crosscheck_sql
from landgauge.sources.schemas import SCHEMAS
from landgauge.sources.store import OutputFolder


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(crosscheck_sql(query_name)))


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that a job's result matches its reference query, and return the row count."""
    return assert_same_rows(df.toArrow(), run_reference_sql(query_name, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> int:
    """Assert that column names, types and rows match, ignoring row order, and return the row count."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if name in exact_columns:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            mismatches = [
                (value, expected_value)
                for value, expected_value in pairs
                if value != expected_value
            ]
            assert (
                not mismatches
            ), f"{name}: {len(mismatches)} values differ, such as {mismatches[:3]}"
        else:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"{name}: nulls differ"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-7,
                1e-7,
                err_msg=name,
            )
    return len(actual)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only the given columns."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(df: DataFrame, key: str | list[str], value_col: str) -> dict:
    """Collect ``value_col`` into a dict keyed by one column or a tuple of columns. Keys must be unique."""
    rows = df.collect()
    mapping = {
        row[key] if isinstance(key, str) else tuple(row[col] for col in key): row[
            value_col
        ]
        for row in rows
    }
    assert len(mapping) == len(rows), f"{key} isn't unique"
    return mapping


def read_output_table(spark, output_dir: str, table_name: str) -> DataFrame:
    """Read a job's output table without specifying its schema."""
    return OutputFolder(spark, output_dir).table(table_name).read()
