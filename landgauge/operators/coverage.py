"""Exact pixel coverage: the fraction of each pixel that lies in each zone, called its *weight*.

Every boundary pixel gets its own row, which suits resolutions of tens of metres. For finer grids, see ``blocks``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.functions.expressions import double
from landgauge.functions.grid import Grid
from landgauge.operators.outline import split_edges_by_cell, sweep_columns
from landgauge.operators.runs import RUN_END, Runs, join_cells, get_shuffle_keys

# A zone covers a pixel only if the weight exceeds this threshold; smaller weights are rounding noise along a boundary.
MIN_WEIGHT = double(1e-9)


def pixel_coverage(
    zones: DataFrame, grid: Grid, keep: Sequence[str] = ("zone_key",)
) -> DataFrame:
    """Return ``px``, ``py`` and ``weight`` for every pixel a valid zone covers, whether or not a raster stores it.

    The ``keep`` columns of the zones are passed through and must uniquely identify the zone.
    """
    return swept_coverage(zones, grid, keep, None)


def compact_coverage(
    zones: DataFrame,
    grid: Grid,
    keep: Sequence[str] = ("zone_key",),
    max_listed: int | None = None,
) -> DataFrame:
    """Like ``pixel_coverage``, but run-length encode the interior of tall zones; see ``runs``."""
    return swept_coverage(
        zones, grid, keep, Runs.plan(zones, grid, "px", "py", max_listed)
    )


def join_coverage(
    coverage: DataFrame,
    pixels: DataFrame,
    on: Sequence[str] = (),
    how: str = "inner",
    in_place: bool = False,
) -> DataFrame:
    """Join a coverage with a raster on the same grid, by pixel and by any additional join keys in ``on``.

    An outer join needs one row per covered pixel, so use ``pixel_coverage``. For ``in_place``, see ``join_cells``.
    """
    return join_cells(coverage, pixels, "px", "py", 2, on, how, in_place)


def join_series(
    coverage: DataFrame, observations: DataFrame, period: str, aggregates: Sequence[str]
) -> DataFrame:
    """Like ``join_coverage``, but first compute the ``aggregates`` of the observations per period and pixel.

    The aggregation and the join share one shuffle. Tiles are larger here because partial sums per zone and period
    barely reduce the row count unless much of a zone lands in the same task.
    """

    def aggregate_per_pixel(df: DataFrame) -> DataFrame:
        return df.groupBy(*get_shuffle_keys(df), period, "px", "py").agg(
            *map(expr, aggregates)
        )

    joined = join_cells(
        coverage, observations, "px", "py", 4, in_place=True, merge=aggregate_per_pixel
    )
    return joined.drop(*get_shuffle_keys(joined))


def swept_coverage(
    zones: DataFrame, grid: Grid, keep: Sequence[str], runs: Runs | None
) -> DataFrame:
    """Compute coverage with a column sweep, run-length encoded if ``runs`` is given, otherwise one row per pixel."""
    area_north_of_segment = "(x2 - x1) * (y1 + y2) * 0.5D"
    passthrough_cols = [*keep, RUN_END] if runs else keep
    return (
        sweep_columns(
            split_edges_by_cell(zones, grid, keep), keep, area_north_of_segment, runs
        )
        .filter("closes_cell")
        .selectExpr(
            *passthrough_cols,
            "cx AS px",
            "cy + step AS py",
            "if(step = 0, least(level, 1D), 1D) AS weight",
        )
        .filter(f"weight > {MIN_WEIGHT}")
    )
