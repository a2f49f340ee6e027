"""Breadth-first region growing from the seed pixels of a raster."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landgauge.execution import materialize
from landgauge.operators.tiles import SIDE_OFFSETS, TILE_SIZE, map_tiles, neighbour_rows

# Switch to a global tile size once at most this many pixels remain to be processed.
MAX_PIXELS_PER_TASK = 1_000_000
_GLOBAL_EXTENT = 2**40


def grow_from_seeds(
    pixels: DataFrame,
    band: str,
    by: Sequence[str] = (),
    tile_size: int = TILE_SIZE,
    max_pixels_per_task: int = MAX_PIXELS_PER_TASK,
) -> DataFrame:
    """Fill a band's nulls by 4-connected breadth-first search from its non-null pixels, with no distance limit.

    Adds ``step``, the shortest path length through the raster's pixels to the nearest seed. Each filled pixel gets
    the mean of its neighbours visited in earlier steps. Both columns stay null where no seed is reachable.

    A halo of n pixels lets a tile advance n steps independently, so each pass over the data covers many
    steps. Only the frontier and unvisited pixels are carried into the next pass.
    """
    pixel_keys = [*by, "px", "py"]
    pending = pixels.selectExpr(
        *pixel_keys, f"{band} AS value", f"if({band} IS NULL, NULL, 0) AS step"
    )
    completed = []
    current_step = 0
    current_tile_size = tile_size
    stride = max(tile_size // 8, 1)
    while True:
        advance = partial(_advance_wavefront, reached=current_step, stride=stride)
        tiles = map_tiles(
            pending,
            advance,
            "next_value double, next_step double",
            stride,
            by,
            current_tile_size,
        )
        updated = materialize(
            tiles.filter("at_home").selectExpr(
                *pixel_keys, "next_value AS value", "int(next_step) AS step"
            )
        )
        current_step += stride
        unvisited_count, frontier_count = updated.selectExpr(
            "count_if(step IS NULL)", f"count_if(step = {current_step})"
        ).first()
        if not (unvisited_count and frontier_count):
            return reduce(DataFrame.union, completed, updated).withColumnRenamed(
                "value", band
            )
        completed.append(updated.filter(f"step < {current_step}"))
        pending = updated.filter(f"step IS NULL OR step = {current_step}")
        current_tile_size, stride = (
            (_GLOBAL_EXTENT, unvisited_count)
            if unvisited_count + frontier_count <= max_pixels_per_task
            else (4 * tile_size, tile_size)
        )


def _advance_wavefront(
    tile: pa.Table, reached: int, stride: int
) -> dict[str, np.ndarray]:
    neighbours = neighbour_rows(tile, SIDE_OFFSETS)
    # Append a sentinel for missing neighbours (row -1). It has no value and is never treated as unvisited.
    values = np.append(tile["value"].to_numpy(), np.nan)
    steps = np.append(tile["step"].to_numpy(), -1.0)
    frontier = np.flatnonzero(steps == reached)
    for step in range(reached + 1, reached + stride + 1):
        candidates = neighbours[frontier].ravel()
        frontier = np.unique(candidates[np.isnan(steps[candidates])])
        if not len(frontier):
            break
        values[frontier] = np.nanmean(values[neighbours[frontier]], axis=1)
        steps[frontier] = step
    return {"next_value": values[:-1], "next_step": steps[:-1]}
