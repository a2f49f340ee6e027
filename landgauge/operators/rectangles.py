"""Spatial equi-joins for rectangles of any size, given by the columns ``west``, ``south``, ``east``, ``north``.

Rows are joined on the cells of a hierarchical grid whose levels (lattices) are each 16 times coarser than the last.
A rectangle is assigned to the finest level on which it spans at most 16 cells, and a pair is joined on the level of
the larger rectangle. This avoids skew from small rectangles sharing a coarse cell, and avoids exploding a huge
rectangle into millions of cells.

Rectangles are evaluated twice, first to collect the levels in use, so they should be cheap to compute.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landgauge.execution import broadcast_if_small, hint_sort_merge_join
from landgauge.functions.crs import LON_LAT
from landgauge.functions.expressions import double, is_finite
from landgauge.functions.grid import Grid

BOUNDS = ("west", "south", "east", "north")
MIN_CELL_DEGREES = 1 / 256
_LEVEL_SCALE_FACTOR = 16
_CELL_KEY = ("cell", "cell_x", "cell_y")


class Box(NamedTuple):
    """A bounding box in degrees."""

    west: float
    south: float
    east: float
    north: float

    @classmethod
    def around(cls, rectangles: DataFrame) -> Box | None:
        """Return the bounding box of all rows, or None if there are no rows."""
        bounds = rectangles.selectExpr(
            "min(west)", "min(south)", "max(east)", "max(north)"
        ).first()
        return None if None in list(bounds) else cls(*bounds)

    def is_near(self, grid: Grid, x: str = "px", y: str = "py") -> str:
        """Return a predicate for ``(x, y)`` within one pixel of the box, using constant ranges for Parquet pushdown."""
        west, south, east, north = map(double, self)
        return (
            f"({x} >= floor({grid.u(west, LON_LAT)} - 1D) AND {x} <= floor({grid.u(east, LON_LAT)} + 1D) AND "
            f"{y} >= floor({grid.v(north, LON_LAT)} - 1D) AND {y} <= floor({grid.v(south, LON_LAT)} + 1D))"
        )


def join_rectangles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = (),
    apart: str | None = None,
    finest: float = MIN_CELL_DEGREES,
) -> DataFrame:
    """Join rows whose rectangles overlap or touch and whose ``on`` columns match.

    The right side's bounds are renamed to ``other_west`` and so on. If ``apart`` names a column, its value must be
    lower on the left than on the right, and rows with equal values are never compared. ``finest`` is the
    smallest cell size.
    """
    left = _with_lattice(left, finest)
    right = _with_lattice(right, finest)
    levels_by_side = left.selectExpr("lattice", "true AS by_left").union(
        right.selectExpr("lattice", "false")
    )
    distinct_levels = levels_by_side.distinct().collect()
    left_cell_sizes = {row.lattice for row in distinct_levels if row.by_left}
    right_cell_sizes = {row.lattice for row in distinct_levels if not row.by_left}

    join_keys = [*_CELL_KEY, "on_left_lattice", *on]
    left_cells = _explode_cells(
        left, right_cell_sizes, "cell > lattice"
    ).withColumnRenamed("at_home", "on_left_lattice")
    right_cells = (
        _explode_cells(right, left_cell_sizes, "cell >= lattice")
        .filter(f"NOT at_home OR cell > {double(min(left_cell_sizes, default=0))}")
        .withColumn("on_left_lattice", ~col("at_home"))
        .drop("at_home")
        .withColumnsRenamed(
            {name: f"other_{name}" for name in (*BOUNDS, apart) if name}
        )
    )
    if apart:
        right_groups = right_cells.select(*join_keys, f"other_{apart}").distinct()
        left_cells = (
            hint_sort_merge_join(left_cells)
            .join(right_groups, join_keys)
            .filter(f"{apart} < other_{apart}")
        )
        join_keys.append(f"other_{apart}")
    intersects = "west <= other_east AND other_west <= east AND south <= other_north AND other_south <= north"
    in_first_shared_cell = "cell_x = floor(greatest(west, other_west) / cell) AND cell_y = floor(greatest(south, other_south) / cell)"
    pairs = (
        hint_sort_merge_join(left_cells)
        .join(right_cells, join_keys)
        .filter(f"{intersects} AND {in_first_shared_cell}")
    )
    return pairs.drop(*_CELL_KEY, "on_left_lattice")


def join_points(
    rectangles: DataFrame,
    points: DataFrame,
    x: str,
    y: str,
    finest: float = MIN_CELL_DEGREES,
) -> DataFrame:
    """Join rectangles to the points inside them or on their boundary. ``finest`` is the smallest cell size."""
    cells = _explode_cells(_with_lattice(rectangles, finest)).drop("at_home")
    cell_counts = dict(cells.groupBy("cell").count().collect())
    cell_sizes = ", ".join(map(double, cell_counts or [finest]))
    return (
        points.selectExpr("*", f"explode(array({cell_sizes})) AS cell")
        .selectExpr("*", f"floor({x} / cell) AS cell_x", f"floor({y} / cell) AS cell_y")
        .join(broadcast_if_small(cells, sum(cell_counts.values())), list(_CELL_KEY))
        .filter(f"{x} >= west AND {x} <= east AND {y} >= south AND {y} <= north")
        .drop(*_CELL_KEY)
    )


def _with_lattice(rectangles: DataFrame, finest: float) -> DataFrame:
    span_in_cells = f"greatest(east - west, north - south) / {double(finest)}"
    level = f"ceil(log({_LEVEL_SCALE_FACTOR}, greatest({span_in_cells}, 2D))) - 1"
    valid_rectangles = rectangles.filter(
        f"west <= east AND south <= north AND {is_finite(span_in_cells)}"
    )
    return valid_rectangles.selectExpr(
        "*", f"{double(finest)} * pow({_LEVEL_SCALE_FACTOR}, {level}) AS lattice"
    )


def _explode_cells(
    rectangles: DataFrame,
    other_cell_sizes: Iterable[float] = (),
    level_filter: str = "false",
) -> DataFrame:
    """Explode rectangles into cells on their own level (``at_home``) and at ``other_cell_sizes`` passing ``level_filter``."""
    level_structs = ", ".join(
        [
            "struct(lattice, true)",
            *(f"struct({double(size)} AS lattice, false)" for size in other_cell_sizes),
        ]
    )
    return (
        rectangles.selectExpr("*", f"inline(array({level_structs})) AS (cell, at_home)")
        .filter(f"at_home OR {level_filter}")
        .selectExpr(
            "*", "explode(sequence(floor(west / cell), floor(east / cell))) AS cell_x"
        )
        .selectExpr(
            "*", "explode(sequence(floor(south / cell), floor(north / cell))) AS cell_y"
        )
        .drop("lattice")
    )
