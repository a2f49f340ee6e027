"""Splitting of zone boundaries by grid cell, the first step in computing exact pixel weights.

By Green's theorem, the area of a cell inside a polygon is a signed sum, over the polygon's edges, of the cell's
area south of each edge: edges on a zone's north side run east and are positive, and those on its south side run
west and are negative. Only boundary cells therefore need any geometry, and a running sum down each grid column
fills in the cells between them.

The ``keep`` columns of the zones are passed through and must uniquely identify the zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landgauge.execution import repartition_by_size
from landgauge.functions.crs import convert_x, convert_y
from landgauge.functions.expressions import clamp, double, floor_div
from landgauge.functions.grid import Grid
from landgauge.operators.runs import RUN_END, STRIPE_CELLS, Runs
from landgauge.operators.zones import zone_edges


def split_edges_by_cell(zones: DataFrame, grid: Grid, keep: Sequence[str]) -> DataFrame:
    """Split every edge of the valid zones at the cell boundaries of the grid.

    Each segment lies in cell ``(cx, cy)`` and runs from ``(x1, y1)`` to ``(x2, y2)`` in that cell's unit square,
    with y increasing southwards.
    """
    # Use coordinates relative to the zone's first cell, so doubles are precise enough for even the smallest weights.
    anchored = zones.selectExpr(
        *keep,
        "crs",
        "polygons",
        f"floor({grid.u('polygons[0][0][0].x', 'crs')}) AS cx",
        f"floor({grid.v('polygons[0][0][0].y', 'crs')}) AS cy",
    )
    cell_size = double(grid.cell_size)
    x = f"({convert_x('vertex.x', 'crs', grid.crs)} - {grid.x('cx', grid.crs)}) / {cell_size}"
    y = f"({grid.y('cy', grid.crs)} - {convert_y('vertex.y', 'crs', grid.crs)}) / {cell_size}"
    edges = zone_edges(anchored, x, y, [*keep, "cx", "cy"])
    column_segments = _split_segments(edges, "x", "y", keep)
    return _split_segments(column_segments, "y", "x", keep)


def sweep_columns(
    segments: DataFrame, keep: Sequence[str], deduction: str, runs: Runs | None = None
) -> DataFrame:
    """Sweep each grid column from north to south, adding ``level``, ``closes_cell`` and ``step`` to the segments.

    ``level`` is the signed width of all segments in and north of the cell, minus the ``deduction`` of those in it.
    ``closes_cell`` is true for one segment per cell. Each segment is emitted with ``step`` 0, and the closing one is
    repeated with steps 1, 2, ... for the cells south of it that lie fully inside the zone. With ``runs``, a long run
    of interior cells is encoded as one row per stripe, with the step of its first cell and the ``RUN_END``.

    Segments are repartitioned by zone and grid column, so even a single huge zone is distributed across the cluster.
    """
    window = f"PARTITION BY {', '.join(keep)}, cx ORDER BY cy"
    swept = repartition_by_size(segments, *keep, "cx").selectExpr(
        "*",
        f"sum(x2 - x1) OVER ({window} RANGE UNBOUNDED PRECEDING) AS width",
        f"sum({deduction}) OVER ({window} RANGE CURRENT ROW) AS deducted",
        f"lead(cy) OVER ({window}) AS next_cy",
    )
    base_cols = [
        *segments.columns,
        "width - deducted AS level",
        "next_cy IS DISTINCT FROM cy AS closes_cell",
    ]
    interior_count = "if(width > 0.5D AND next_cy > cy, next_cy - cy - 1, 0L)"
    if runs is None:
        return swept.selectExpr(
            *base_cols, f"explode(sequence(0L, {interior_count})) AS step"
        )
    is_long = f"{interior_count} > {runs.max_listed}"
    first_stripe = floor_div("cy + 1", STRIPE_CELLS)
    stripe_count = f"{floor_div('next_cy - 1', STRIPE_CELLS)} - {first_stripe} + 1"
    stripe_start = f"({first_stripe} + nth - 1) * {STRIPE_CELLS}"
    return (
        swept.selectExpr(
            "*",
            f"explode(sequence(0L, if({is_long}, {stripe_count}, {interior_count}))) AS nth",
        )
        .selectExpr(
            *base_cols,
            f"if({is_long} AND nth > 0, greatest({stripe_start} - cy, 1), nth) AS step",
            f"if({is_long} AND nth > 0, least({stripe_start} + {STRIPE_CELLS}, next_cy) - 1, NULL) AS {RUN_END}",
        )
        .withMetadata(RUN_END, {"within": runs.within})
    )


def _split_segments(
    segments: DataFrame, axis: str, other_axis: str, keep: Sequence[str]
) -> DataFrame:
    """Split segments at every integer coordinate of ``axis`` and make that coordinate relative to the cell origin."""
    first_cell = f"floor(least({axis}1, {axis}2))"
    last_cell = f"greatest({first_cell}, ceil(greatest({axis}1, {axis}2)) - 1)"
    endpoint_cols = []
    for end in (1, 2):
        clamped = clamp(f"{axis}{end}", "double(cell)", "cell + 1D")
        offset = f"({clamped} - {axis}{end}) / ({axis}2 - {axis}1) * ({other_axis}2 - {other_axis}1)"
        endpoint_cols.append(f"{clamped} - cell AS {axis}{end}")
        endpoint_cols.append(
            f"{other_axis}{end} + if({axis}1 = {axis}2, 0D, {offset}) AS {other_axis}{end}"
        )
    per_cell = segments.selectExpr(
        "*", f"explode(sequence({first_cell}, {last_cell})) AS cell"
    )
    return per_cell.selectExpr(
        *keep, f"c{axis} + cell AS c{axis}", f"c{other_axis}", *endpoint_cols
    )
