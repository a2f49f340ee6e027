"""Exact nearest-neighbour search on the sphere, without a search radius.

Points and sites are each indexed in a hierarchy of cubes with bounding spheres. The search runs top-down and, for
each point cube, prunes the site cubes that cannot contain the nearest site of any of its points.
As a result, even an isolated point is compared with only a few sites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from landgauge.execution import run_concurrently, materialize, spread
from landgauge.functions.expressions import double
from landgauge.functions.sphere import (
    chord_to_arc,
    cartesian_columns,
    chord_distance,
    bounding_sphere_aggregates,
)

# Cube size per index level, from continent scale down to 6 cm. Levels are used only until no cube holds more
# than a few sites. The size shrinks more slowly at levels with many cubes.
_CUBE_SIDES_M = tuple(2.0**power for power in (22, 19, *range(16, -5, -2)))
_SITES_PER_LEAF = 8


def nearest_sites(
    points: DataFrame, sites: DataFrame, site_id_col: str, by: str
) -> DataFrame:
    """Return the nearest site and its ``distance_m`` for each point and each site category in column ``by``.

    Both inputs need ``lon`` and ``lat``; the remaining columns of ``points`` are its key. Ties go to the lowest id.
    """
    spark = points.sparkSession
    point_keys = points.drop("lon", "lat").columns
    distinct_sites = sites.groupBy(by, "lon", "lat").agg(
        F.min(site_id_col).alias(site_id_col)
    )
    points_xyz, sites_xyz = run_concurrently(
        spark,
        lambda: materialize(points.selectExpr(*point_keys, *cartesian_columns())),
        lambda: materialize(
            distinct_sites.selectExpr(by, site_id_col, *cartesian_columns())
        ),
    )
    dense_cubes = _build_cube_index(sites_xyz, len(_CUBE_SIDES_M) - 1, [by]).filter(
        f"members > {_SITES_PER_LEAF}"
    )
    depth = dense_cubes.selectExpr("coalesce(max(level), 0) + 1").first()[0]
    point_cubes, site_cubes = run_concurrently(
        spark,
        lambda: materialize(_build_cube_index(points_xyz, depth)),
        lambda: materialize(_build_cube_index(sites_xyz, depth, [by])),
    )

    distance = chord_distance("point_", "site_")
    pairs = (
        site_cubes.filter("level = 1")
        .selectExpr(by, "parent AS point_parent", "parent AS site_parent")
        .distinct()
    )
    for level in range(1, depth + 1):
        pairs = (
            _expand_cube_pairs(
                pairs,
                point_cubes.filter(f"level = {level}"),
                site_cubes.filter(f"level = {level}"),
                by,
            )
            .selectExpr(
                by,
                "point_cube",
                "site_cube",
                f"{distance} AS gap",
                "point_ball_m + site_ball_m AS play",
            )
            .selectExpr(
                "*",
                f"min(gap + play) OVER (PARTITION BY {by}, point_cube) AS surely_found_within",
            )
            .filter("gap - play <= surely_found_within")
            .selectExpr(by, "point_cube AS point_parent", "site_cube AS site_parent")
        )
    leaves = [
        df.selectExpr("*", f"{_cube_id(depth)} AS parent")
        for df in (points_xyz, sites_xyz)
    ]
    return (
        _expand_cube_pairs(spread(pairs, by, "point_parent"), *leaves, by)
        .groupBy(*point_keys, by)
        .agg(expr(f"min(struct({distance} AS chord, {site_id_col})) AS nearest"))
        .selectExpr(
            *point_keys,
            by,
            f"nearest.{site_id_col}",
            f"{chord_to_arc('nearest.chord')} AS distance_m",
        )
    )


def _cube_id(level: int) -> str:
    """Return a SQL expression for the id of the enclosing cube at ``level``, where level 0 is the whole globe.

    The id is a hash, which is safe because collisions only add extra candidates.
    """
    if level == 0:
        return "0L"
    return f"xxhash64({', '.join(f'floor({axis} / {double(_CUBE_SIDES_M[level - 1])})' for axis in 'xyz')})"


def _build_cube_index(df: DataFrame, depth: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-empty cubes of levels 1 to ``depth``, with ``parent``, bounding sphere and ``members`` count."""
    hierarchy = ", ".join(
        f"struct({level}, {_cube_id(level - 1)}, {_cube_id(level)})"
        for level in range(1, depth + 1)
    )
    return (
        df.selectExpr("*", f"inline(array({hierarchy})) AS (level, parent, cube)")
        .groupBy(*by, "level", "parent", "cube")
        .agg(*map(expr, bounding_sphere_aggregates()), expr("count(*) AS members"))
    )


def _expand_cube_pairs(
    pairs: DataFrame, points: DataFrame, sites: DataFrame, by: str
) -> DataFrame:
    """Expand each pair of cubes into all pairs of their children."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        renames = {
            name: prefix + name for name in ("parent", "cube", "x", "y", "z", "ball_m")
        }
        return df.drop("level", "members").withColumnsRenamed(renames)

    return pairs.join(prefix_columns(sites, "site_"), [by, "site_parent"]).join(
        prefix_columns(points, "point_"), "point_parent"
    )
