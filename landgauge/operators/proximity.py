"""Exact aggregates within a great-circle distance of rows with ``lon`` and ``lat``."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.execution import (
    broadcast_if_small,
    join_back,
    materialize,
    hint_sort_merge_join,
    spread,
)
from landgauge.functions.crs import LON_LAT
from landgauge.functions.expressions import double, evaluate_once
from landgauge.functions.grid import Grid
from landgauge.functions.sphere import (
    EARTH_RADIUS_M,
    chord_to_arc,
    cartesian_columns,
    chord_distance,
    arc_to_chord,
    bounding_sphere_aggregates,
    is_valid_lon_lat,
)

_CELLS_PER_RADIUS = 3

# A cube with more sources than this is treated as a dense cluster. Its side is one twentieth of the search radius.
DENSITY_THRESHOLD = 64
_CUBES_PER_RADIUS = 20


def aggregate_within_radius(
    points: DataFrame,
    pixels: DataFrame,
    grid: Grid,
    radius_m: float,
    aggregates: Sequence[str],
) -> DataFrame:
    """Add ``aggregates`` over the pixels whose centres lie within the radius of each point with valid coordinates.

    The aggregates may reference the raster's bands and the pixel's ``distance_m``, and are null if no pixel is in
    range. They are computed once per distinct coordinate pair.
    """
    valid_points = points.filter(is_valid_lon_lat())
    circles = (
        valid_points.select("lon", "lat")
        .distinct()
        .selectExpr(
            "*",
            "lon AS place_lon",
            "lat AS place_lat",
            f"{double(radius_m)} AS radius_m",
            *cartesian_columns(),
        )
    )
    centres = pixels.selectExpr(
        "*",
        f"{grid.x('px + 0.5D', LON_LAT)} AS lon",
        f"{evaluate_once(grid.y('py + 0.5D', LON_LAT))} AS lat",
    ).selectExpr("*", *cartesian_columns("centre_"))
    distance = chord_distance("centre_", "")
    spatial_grid = _SpatialGrid(radius_m)
    aggregated = (
        spatial_grid.points(centres)
        .join(broadcast_if_small(spatial_grid.circles(circles)), list(spatial_grid.KEY))
        .filter(f"{distance} <= reach")
        .selectExpr("*", f"{chord_to_arc(distance)} AS distance_m")
        .groupBy(expr("place_lon AS lon"), expr("place_lat AS lat"))
        .agg(*map(expr, aggregates))
    )
    return join_back(valid_points, aggregated, ["lon", "lat"], "left")


def sum_within_radius(
    targets: DataFrame,
    sources: DataFrame,
    sum_cols: Sequence[str],
    max_radius_m: float,
    density_threshold: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Sum the ``sum_cols`` of the sources that are at most ``radius_m`` from each target.

    ``radius_m`` is a column of one of the two inputs and must not exceed ``max_radius_m``. The result is grouped by
    all other columns of both inputs except the coordinates. Targets with no source in range are omitted.

    The inputs are joined on spatial grid cells. A dense cluster of sources is pre-aggregated into one bounding sphere
    and expanded only for targets whose search circle partially overlaps that sphere. The cost of a hotspot therefore
    grows with the sum of its target and source counts rather than their product.
    """
    source_keys = [
        name for name in sources.columns if name not in ("lon", "lat", *sum_cols)
    ]
    group_cols = [
        name for name in (*targets.columns, *source_keys) if name not in ("lon", "lat")
    ]
    cube_size_m = max_radius_m / _CUBES_PER_RADIUS
    cube_keys = [*source_keys, "cube_x", "cube_y", "cube_z"]
    sums = [expr(f"sum({name}) AS {name}") for name in sum_cols]

    source_points = materialize(
        sources.groupBy(*source_keys, "lon", "lat")
        .agg(*sums)
        .selectExpr("*", *cartesian_columns())
        .selectExpr(
            "*",
            *(
                f"floor({axis} / {double(cube_size_m)}) AS cube_{axis}"
                for axis in "xyz"
            ),
        )
    )
    clusters = (
        source_points.groupBy(*cube_keys)
        .agg(
            *sums, *map(expr, bounding_sphere_aggregates()), expr("count(*) AS members")
        )
        .filter(f"members > {density_threshold}")
        .selectExpr(
            "*", "degrees(atan2(y, x)) AS lon", "degrees(atan2(z, hypot(x, y))) AS lat"
        )
        .drop("members")
    )
    has_clusters = not clusters.isEmpty()
    spheres = source_points.selectExpr("*", "0D AS ball_m")
    if has_clusters:
        spheres = materialize(
            spheres.join(clusters, cube_keys, "left_anti").unionByName(clusters)
        )

    target_points = spread(targets, *targets.columns).selectExpr(
        "*", *cartesian_columns("target_")
    )
    spatial_grid = _SpatialGrid(max_radius_m)
    target_cells, sphere_cells = (
        (
            spatial_grid.circles(df, cube_size_m)
            if "radius_m" in df.columns
            else spatial_grid.points(df)
        )
        for df in (target_points, spheres)
    )
    candidates = target_cells.join(
        broadcast_if_small(sphere_cells), list(spatial_grid.KEY)
    )

    distance = chord_distance("target_", "")
    is_inside = f"{distance} + ball_m <= reach"
    matches = candidates.filter(is_inside).select(*group_cols, *sum_cols)
    if has_clusters:
        partial_overlaps = candidates.filter(
            f"{distance} - ball_m <= reach AND NOT {is_inside}"
        ).drop("x", "y", "z", *sum_cols)
        members = (
            hint_sort_merge_join(partial_overlaps)
            .join(source_points, cube_keys)
            .filter(f"{distance} <= reach")
        )
        matches = matches.union(members.select(*group_cols, *sum_cols))
    return matches.groupBy(*group_cols).agg(*sums)


class _SpatialGrid:
    """A spatial index of equal-height latitude bands, each split into as many cells as fit its circumference.

    Both methods replace ``lon`` and ``lat`` with the ``KEY`` columns. Joining on them yields each candidate
    point-circle pair once.
    """

    KEY = ("cell_row", "cell_column")

    def __init__(self, max_radius_m: float):
        self.height = double(
            math.degrees(max_radius_m / _CELLS_PER_RADIUS / EARTH_RADIUS_M)
        )
        circumference = f"360D * cos(radians((cell_row + 0.5D) * {self.height}))"
        self.row_cells = (
            f"greatest(floor({circumference} / {self.height}), 1) AS row_cells"
        )

    def points(self, df: DataFrame) -> DataFrame:
        """Assign each row to the cell that contains it."""
        return (
            df.selectExpr("*", f"{self._row('lat')} AS cell_row")
            .selectExpr("*", self.row_cells)
            .selectExpr(
                "* EXCEPT (lon, lat, row_cells)",
                f"pmod({self._column('lon')}, row_cells) AS cell_column",
            )
        )

    def circles(self, df: DataFrame, margin_m: float = 0.01) -> DataFrame:
        """Explode each row into all cells within its ``radius_m`` plus the margin.

        Also adds ``reach``, which is ``radius_m`` converted to a chord length.
        """
        delta_lat = (
            f"degrees((radius_m + {double(margin_m)}) / {double(EARTH_RADIUS_M)})"
        )
        delta_lon = "if(abs(lat) + tall < 90D, degrees(asin(least(sin(radians(tall)) / cos(radians(lat)), 1D))), 180D)"
        first = self._column("lon - wide")
        last = self._column("lon + wide")
        return (
            df.selectExpr("*", f"{delta_lat} AS tall")
            .selectExpr(
                "*", f"{delta_lon} AS wide", f"{arc_to_chord('radius_m')} AS reach"
            )
            .selectExpr(
                "*",
                f"explode(sequence({self._row('lat - tall')}, {self._row('lat + tall')})) AS cell_row",
            )
            .selectExpr("*", self.row_cells)
            .selectExpr(
                "*",
                f"explode(sequence({first}, least({last}, {first} + row_cells - 1))) AS unwrapped",
            )
            .selectExpr(
                *df.columns,
                "reach",
                "cell_row",
                "pmod(unwrapped, row_cells) AS cell_column",
            )
            .drop("lon", "lat")
        )

    def _row(self, lat: str) -> str:
        return f"floor(({lat}) / {self.height})"

    def _column(self, lon: str) -> str:
        return f"floor(({lon}) / 360D * row_cells)"
