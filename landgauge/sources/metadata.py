"""Units and grids as column metadata, which Parquet stores along with the schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landgauge.functions.grid import Grid


def with_units(rows: DataFrame, **units: str) -> DataFrame:
    """Add ``unit`` metadata to each named column."""
    return _with_column_metadata(
        rows, {column: {"unit": unit} for column, unit in units.items()}
    )


def with_grid(
    raster: DataFrame, grid: Grid, index_columns: tuple[str, str] = ("px", "py")
) -> DataFrame:
    """Add ``grid`` metadata to the pixel index columns."""
    return _with_column_metadata(
        raster, {column: {"grid": grid.describe()} for column in index_columns}
    )


def get_grid(raster: DataFrame) -> Grid:
    """Return the grid stored in a raster's column metadata."""
    for field in raster.schema:
        if "grid" in field.metadata:
            return Grid(**field.metadata["grid"])
    raise ValueError("No column of the raster records a grid.")


def _with_column_metadata(rows: DataFrame, metadata: Mapping[str, dict]) -> DataFrame:
    return rows.select(
        *(
            (
                col(field.name).alias(
                    field.name, metadata=field.metadata | metadata[field.name]
                )
                if field.name in metadata
                else field.name
            )
            for field in rows.schema
        )
    )
