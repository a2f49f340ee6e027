"""Neighbourhood computations on rasters, processed in tiles of bounded size.

A join per neighbour would shuffle each pixel many times. Instead, pixels are shuffled once into square
tiles, with border pixels replicated to adjacent tiles as a halo, and each tile is processed with NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landgauge.execution import repartition_by_size
from landgauge.functions.expressions import floor_div

TILE_SIZE = 256
SIDE_OFFSETS = ((1, 0), (0, 1), (-1, 0), (0, -1))

Kernel = Callable[[pa.Table], Mapping[str, np.ndarray]]


def map_tiles(
    pixels: DataFrame,
    kernel: Kernel,
    added_schema: str,
    halo: int,
    by: Sequence[str] = (),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Apply ``kernel`` to each tile, padded by ``halo`` pixels on every side.

    The input must have one row per pixel and layer, with layers identified by the ``by`` columns. The kernel
    receives rows sorted by ``py`` and ``px`` and returns the columns declared in ``added_schema``, with NaN for
    null. A pixel is returned once from its own tile, flagged ``at_home``, and once per tile whose halo contains it.
    """

    def explode_tiles_expr(index: str) -> str:
        return f"explode(sequence({floor_div(f'{index} - {halo}', tile_size)}, {floor_div(f'{index} + {halo}', tile_size)}))"

    def apply_kernel(tile: pa.Table) -> pa.Table:
        tile = tile.drop_columns(["tile_x", "tile_y"]).sort_by(
            [("py", "ascending"), ("px", "ascending")]
        )
        for name, values in kernel(tile).items():
            tile = tile.append_column(name, pa.array(values, from_pandas=True))
        return tile

    tiled_pixels = (
        pixels.selectExpr("*", f"{explode_tiles_expr('px')} AS tile_x")
        .selectExpr("*", f"{explode_tiles_expr('py')} AS tile_y")
        .selectExpr(
            "*",
            f"tile_x = {floor_div('px', tile_size)} AND tile_y = {floor_div('py', tile_size)} AS at_home",
        )
    )
    group_keys = [*by, "tile_x", "tile_y"]
    input_schema = ", ".join(f"{name} {data_type}" for name, data_type in pixels.dtypes)
    return (
        repartition_by_size(tiled_pixels, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(apply_kernel, f"{input_schema}, at_home boolean, {added_schema}")
    )


def neighbour_rows(tile: pa.Table, offsets: Sequence[tuple[int, int]]) -> np.ndarray:
    """Return the neighbour's row index, or -1, for each row of a sorted tile and each offset of at most one pixel."""
    x, y = (_compress_indices(tile[axis].to_numpy()) for axis in ("px", "py"))
    stride = x.max() + 2
    keys = y * stride + x
    neighbour_keys = keys + np.array([[dy * stride + dx] for dx, dy in offsets])
    positions = np.minimum(np.searchsorted(keys, neighbour_keys), len(keys) - 1)
    return np.where(keys[positions] == neighbour_keys, positions, -1).T


def _compress_indices(indices: np.ndarray) -> np.ndarray:
    """Renumber pixel indices from 0, shrinking gaps without changing which indices are adjacent."""
    distinct, inverse = np.unique(indices, return_inverse=True)
    return np.cumsum(np.minimum(np.diff(distinct, prepend=distinct[0]), 2))[inverse]


def with_neighbour_totals(
    pixels: DataFrame, band: str, reach: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``neighbour_count`` and the band's ``neighbour_sum`` within ``reach`` pixels, excluding the centre pixel."""

    def sum_neighbours(tile: pa.Table) -> dict[str, np.ndarray]:
        x, y = (
            tile[axis].to_numpy() - tile[axis].to_numpy().min() for axis in ("px", "py")
        )
        centre_values = np.stack([np.ones(len(tile)), tile[band].to_numpy()])
        height, width = y.max() + 1, x.max() + 1
        dense = np.zeros((2, height + 2 * reach, width + 2 * reach))
        dense[:, y + reach, x + reach] = centre_values
        horizontal_sums = sum(
            dense[:, :, shift : shift + width] for shift in range(2 * reach + 1)
        )
        count, total = (
            sum(horizontal_sums[:, y + shift, x] for shift in range(2 * reach + 1))
            - centre_values
        )
        return {"neighbour_count": count.astype(np.int64), "neighbour_sum": total}

    added_schema = "neighbour_count bigint, neighbour_sum double"
    return (
        map_tiles(pixels, sum_neighbours, added_schema, reach, by)
        .where("at_home")
        .drop("at_home")
    )
