"""Raster reprojection and zone coverage for UTM and Mollweide, whose axes cannot be transformed independently."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from landgauge.execution import estimate_partition_count
from landgauge.functions.crs import EQUAL_AREA, LON_LAT
from landgauge.functions.expressions import (
    explode_range,
    double,
    literal,
    evaluate_once,
)
from landgauge.functions.geometry import reproject
from landgauge.functions.grid import Grid, tile_id_expr
from landgauge.functions.projections import (
    MOLLWEIDE,
    Stages,
    central_meridian,
    degrees_to_native,
    family_of,
    project_stages,
    unproject_stages,
)
from landgauge.operators.coverage import swept_coverage
from landgauge.operators.pruning import prefilter_by_id_bitmap
from landgauge.operators.runs import Runs

# Patch width in pixels, small enough that reprojection is approximately linear within a patch.
_PATCH_SIZE = 16

# Control points that are projected exactly, as fractions of the patch width and height.
_ANCHORS = {
    "centre": (0.5, 0.5),
    "west": (0.0, 0.5),
    "east": (1.0, 0.5),
    "north": (0.5, 0.0),
    "south": (0.5, 1.0),
    "corner": (1.0, 1.0),
}

# Error bound of the linear map: a multiple of the curvature between anchors, plus a rounding tolerance in pixels.
_BEND_FACTOR, _NOISE = double(4), double(1e-6)

# Transverse Mercator is unusable this many degrees or more from its central meridian.
_MAX_OFF_MERIDIAN = 60


class Plane(NamedTuple):
    """A grid defined by SQL expressions, so it can vary per row within one CRS family."""

    family: str
    crs: str = "crs"
    x0: str = "x0"
    y0: str = "y0"
    cell_size: str = "cell_size"

    @classmethod
    def of(cls, grid: Grid) -> Plane:
        """Create a plane that uses the same grid for every row."""
        return cls(
            family_of(grid.crs),
            *map(literal, (grid.crs, grid.x0, grid.y0, grid.cell_size)),
        )


def warp(
    pixels: DataFrame,
    source: Plane,
    target: Plane,
    images: DataFrame | None = None,
    where: str = "true",
) -> DataFrame:
    """Resample to another grid by nearest neighbour: each target pixel takes the source pixel containing its centre.

    Both planes and the source pixel filter ``where`` may reference columns of ``images``. If ``images`` is
    given, pixels from other images are dropped.

    Each source pixel is exploded into the candidate target centres near its projected position. The patch's linear
    map resolves containment for nearly all candidates. Those too close to the pixel boundary fall back to an exact
    inverse projection.
    """
    patch_keys = ["patch"] if images is None else ["image_id", "patch"]
    candidates = pixels.selectExpr("*", f"{tile_id_expr(_PATCH_SIZE)} AS patch")
    num_partitions = estimate_partition_count(pixels)
    patches = candidates.groupBy(patch_keys).agg(
        *(F.expr(f"min({index}) AS first_{index}") for index in ("px", "py")),
        *(
            F.expr(f"max({index}) - min({index}) + 1D AS span_{index}")
            for index in ("px", "py")
        ),
    )
    if images is not None:
        candidates = prefilter_by_id_bitmap(candidates, images, "image_id")
        patches = patches.join(images, "image_id")
    candidates = (
        candidates.repartition(num_partitions, *patch_keys)
        .join(
            _with_linear_maps(
                patches.repartition(num_partitions, *patch_keys), source, target
            ).hint("shuffle_hash"),
            patch_keys,
        )
        .filter(where)
        .withColumnsRenamed({"px": "source_px", "py": "source_py"})
        .selectExpr(
            "*",
            *(
                f"source_{i} - first_{i} + 0.5D - span_{i} * 0.5D AS off_{i}"
                for i in ("px", "py")
            ),
        )
        .selectExpr(
            "*",
            *(
                f"centre_{a} + {a}_per_px * off_px + {a}_per_py * off_py AS own_{a}"
                for a in "uv"
            ),
        )
    )
    for axis, index in (("u", "px"), ("v", "py")):
        first = f"ceil(own_{axis} - reach_{axis} - 0.5D)"
        last = f"floor(own_{axis} + reach_{axis} - 0.5D)"
        ranges = candidates.withColumns(
            {index: F.expr(first), "centres": F.expr(f"{last} - {first} + 1")}
        )
        candidates = ranges.withColumn(
            "nth", F.expr(explode_range("centres"))
        ).withColumn(index, F.expr(f"{index} + nth"))
    u = "(px + 0.5D - own_u)"
    v = "(py + 0.5D - own_v)"
    signed_distance = f"greatest(abs({u} * v_per_py - {v} * u_per_py), abs({v} * u_per_px - {u} * v_per_px)) * shrink - 0.5D"
    # Expressions short-circuit on null, so the exact projection only runs for ambiguous centres.
    flagged = candidates.withColumn("outward", F.expr(signed_distance)).withColumns(
        {
            f"doubted_{index}": F.expr(
                f"if(abs(outward) <= doubt, {index} + 0.5D, NULL)"
            )
            for index in ("px", "py")
        }
    )
    back_projected = with_stages(
        flagged,
        _transform_coordinates("doubted_px", "doubted_py", target, source, "back"),
    )
    contains_centre = evaluate_once(
        "if(doubted_px IS NULL, outward < 0D, floor(back_u) = source_px AND floor(back_v) = source_py)"
    )
    return (
        back_projected.selectExpr(*pixels.columns, f"{contains_centre} AS hit")
        .filter("hit")
        .drop("hit")
    )


def native_coverage(
    zones: DataFrame, grid: Grid, keep: Sequence[str] = ("zone_key",)
) -> DataFrame:
    """Compute the ``compact_coverage`` of valid zones on a UTM or Mollweide grid, with edges straight in that CRS."""
    if grid.crs != MOLLWEIDE:
        meridian = central_meridian(literal(grid.crs))
        zones = zones.filter(
            f"greatest(abs(west - {meridian}), abs(east - {meridian})) < {_MAX_OFF_MERIDIAN}"
        )
    # No further reprojection happens once vertices and grid share a CRS, so both can be labelled with any planar CRS.
    planar_grid = replace(grid, crs=EQUAL_AREA)
    vertices = degrees_to_native(
        reproject("polygons", "crs", LON_LAT), literal(grid.crs)
    )
    projected_zones = zones.selectExpr(
        *keep, f"{evaluate_once(vertices)} AS polygons"
    ).withColumn("crs", lit(EQUAL_AREA))
    runs = Runs.plan(zones, planar_grid, "px", "py")
    return swept_coverage(
        projected_zones, planar_grid, keep, runs and runs._replace(within="true")
    )


def with_stages(df: DataFrame, stages: Stages) -> DataFrame:
    """Add the columns of each stage in order."""
    for stage in stages:
        df = df.withColumns({name: F.expr(expr) for name, expr in stage.items()})
    return df


def _with_linear_maps(patches: DataFrame, source: Plane, target: Plane) -> DataFrame:
    """Add each patch's centre on the target plane and its Jacobian (target displacement per source pixel).

    A projected pixel lies within ``reach`` of its centre. ``doubt`` bounds the inverse map's error in source pixels.
    """
    anchors = ", ".join(
        f"struct('{name}', {double(x)}, {double(y)})"
        for name, (x, y) in _ANCHORS.items()
    )
    points = patches.selectExpr(
        "*", f"inline(array({anchors})) AS (anchor, across, down)"
    )
    stages = _transform_coordinates(
        "(first_px + across * span_px)",
        "(first_py + down * span_py)",
        source,
        target,
        "anchor",
    )
    pivot_exprs = (
        f"max(if(anchor = '{name}', anchor_{a}, NULL)) AS {name}_{a}"
        for name in _ANCHORS
        for a in "uv"
    )

    def error_bound_expr(a: str) -> str:
        curvature = f"abs(east_{a} + west_{a} - 2D * centre_{a}) + abs(south_{a} + north_{a} - 2D * centre_{a})"
        return f"{_BEND_FACTOR} * (0.5D * ({curvature}) + abs(corner_{a} - east_{a} - south_{a} + centre_{a})) + {_NOISE}"

    linear_map = [
        {
            **{f"{a}_per_px": f"(east_{a} - west_{a}) / span_px" for a in "uv"},
            **{f"{a}_per_py": f"(south_{a} - north_{a}) / span_py" for a in "uv"},
            **{f"slack_{a}": error_bound_expr(a) for a in "uv"},
        },
        {
            **{f"size_{a}": f"abs({a}_per_px) + abs({a}_per_py)" for a in "uv"},
            "shrink": "try_divide(1D, abs(u_per_px * v_per_py - u_per_py * v_per_px))",
        },
        {
            **{f"reach_{a}": f"0.5D * size_{a} + slack_{a}" for a in "uv"},
            "doubt": "(slack_u * size_v + slack_v * size_u) * shrink",
        },
    ]
    return with_stages(
        with_stages(points, stages)
        .groupBy(patches.columns)
        .agg(*map(F.expr, pivot_exprs)),
        linear_map,
    )


def _transform_coordinates(
    u: str, v: str, source: Plane, target: Plane, prefix: str
) -> Stages:
    """Build the stages that map source pixel coordinates to ``<prefix>_u`` and ``<prefix>_v`` on the target plane."""
    x = f"({source.x0} + {u} * {source.cell_size})"
    y = f"({source.y0} - {v} * {source.cell_size})"
    return [
        *unproject_stages(source.family, x, y, source.crs),
        *project_stages(target.family, "lon", "lat", target.crs),
        {
            f"{prefix}_u": f"(map_x - {target.x0}) / {target.cell_size}",
            f"{prefix}_v": f"({target.y0} - map_y) / {target.cell_size}",
        },
    ]
