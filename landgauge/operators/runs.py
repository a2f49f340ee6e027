"""Run-length encoding for the interior of tall zones, and the join between a coverage and a sparse raster.

A compact coverage has one row per cell on a zone's boundary or in a short interior span. A longer vertical span is
stored as one *run* per stripe, from ``y`` to ``run_end``. Its size therefore scales with the perimeter rather than
the area, so even a continent-sized zone is cheap where there is no imagery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from landgauge.execution import hint_sort_merge_join, estimate_partition_count
from landgauge.functions.crs import LON_LAT
from landgauge.functions.expressions import floor_div
from landgauge.functions.grid import Grid
from landgauge.operators.rectangles import Box

RUN_END = "run_end"

# Estimated join fan-out per cell, since zones come in a few overlapping layers.
_ZONES_PER_CELL = 4

# A cell is compared with every run in its column and stripe, so each zone has at most 16 candidates for one match.
MAX_LISTED_CELLS, STRIPE_CELLS = 256, 4096


class Runs(NamedTuple):
    """Encoding settings: spans longer than ``max_listed`` cells become runs, all satisfying the ``within`` predicate."""

    max_listed: int
    within: str

    @classmethod
    def plan(
        cls, zones: DataFrame, grid: Grid, x: str, y: str, max_listed: int | None = None
    ) -> Runs | None:
        """Return the settings for valid zones on a grid indexed by ``x`` and ``y``, or None if no zone is tall enough."""
        max_listed = MAX_LISTED_CELLS if max_listed is None else max_listed
        tall_zone_bounds = Box.around(
            zones.filter(
                f"{grid.v('south', LON_LAT)} - {grid.v('north', LON_LAT)} > {max_listed}"
            )
        )
        return tall_zone_bounds and cls(
            max_listed, tall_zone_bounds.is_near(grid, x, y)
        )


def join_cells(
    coverage: DataFrame,
    raster: DataFrame,
    x: str,
    y: str,
    tile_size: int,
    on: Sequence[str] = (),
    how: str = "inner",
    in_place: bool = False,
    merge: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join coverage rows to raster rows in the same cell ``(x, y)`` or, for a run, in any of its cells.

    Single cells are shuffled in tiles of ``tile_size`` cells per side, then matched by a predicate that Catalyst
    does not treat as a join key. This keeps neighbours co-located for partial aggregation before the next shuffle.
    Only raster rows in the area that has runs are shuffled a second time, keyed by stripe.

    Use ``in_place`` when downstream work reuses the join's partitioning. Partitions are then sized by the input and
    never split, and rows keep the ``get_shuffle_keys`` columns, so grouping within them needs no further shuffle.
    ``merge`` can aggregate the raster's rows in the same way before the join.
    """
    join_keys, bucket_id = [
        "square",
        *on,
    ], f"shiftleft({floor_div(x, tile_size)}, 32) ^ {floor_div(y, tile_size)}"
    same_cell = f"(({x} ^ raster_{x}) | ({y} ^ raster_{y})) = 0"
    if RUN_END in coverage.columns:
        in_run_bounds = coverage.schema[RUN_END].metadata["within"]
        coverage = coverage.selectExpr("*", f"{RUN_END} IS NOT NULL AS in_run")
        raster = raster.selectExpr(
            "*",
            f"explode(if({in_run_bounds}, array(false, true), array(false))) AS in_run",
        )
        join_keys, bucket_id = (
            [*join_keys, "in_run"],
            f"if(in_run, shiftleft({x}, 32) ^ {floor_div(y, STRIPE_CELLS)}, {bucket_id})",
        )
        same_cell = f"({x} ^ raster_{x}) = 0 AND raster_{y} >= {y} AND raster_{y} <= coalesce({RUN_END}, {y})"
    raster_aliases = {name: f"raster_{name}" for name in (*join_keys, x, y)}
    same_key = " AND ".join(f"{name} = raster_{name}" for name in join_keys)
    coverage, raster = (
        df.selectExpr("*", f"{bucket_id} AS square") for df in (coverage, raster)
    )
    if in_place:
        num_partitions = estimate_partition_count(
            coverage, raster, growth=_ZONES_PER_CELL
        )
        coverage, raster = (
            df.repartition(num_partitions, *join_keys) for df in (coverage, raster)
        )
    join_condition = expr(f"{same_key} AND {same_cell}")
    joined = hint_sort_merge_join(coverage).join(
        merge(raster).withColumnsRenamed(raster_aliases), join_condition, how
    )
    joined = joined.withColumn(y, coalesce(f"raster_{y}", y)).drop(
        RUN_END, *raster_aliases.values()
    )
    return joined if in_place else joined.drop(*get_shuffle_keys(joined))


def get_shuffle_keys(joined: DataFrame) -> list[str]:
    """Return the shuffle key columns added by ``join_cells``. They are constant for a given zone and cell."""
    return [name for name in ("square", "in_run") if name in joined.columns]
