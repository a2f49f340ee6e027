"""Exact point-in-polygon and polygon intersection overlays for zones, in the equal-area projection.

Candidates are selected by envelope. Points are then tested against the edges in their narrow north-south strip, and
zone pairs against each other's sides in the same square block, so no row has to carry a whole polygon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.execution import materialize, spread
from landgauge.functions.crs import EQUAL_AREA, LON_LAT, convert_x, convert_y
from landgauge.functions.expressions import double
from landgauge.functions.grid import Grid
from landgauge.operators.blocks import BLOCK_SIZE, block_coverage
from landgauge.operators.rectangles import BOUNDS, join_points, join_rectangles
from landgauge.operators.runs import RUN_END
from landgauge.operators.zones import zone_edges

_STRIP_SIZE_M = double(64)
_METRE_GRID = Grid("metres", EQUAL_AREA, 0.0, 0.0, 1.0)

# Envelopes are padded by this many degrees so that reprojection error cannot drop a point on a boundary.
_ENVELOPE_SLACK = double(1e-11)


def points_in_zones(zones: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``zone_key``, ``lon`` and ``lat`` for each valid zone and distinct point inside it or on its boundary."""
    envelopes = zones.selectExpr(
        "zone_key",
        *(
            f"{side} {sign} {_ENVELOPE_SLACK} AS {side}"
            for side, sign in zip(BOUNDS, "--++", strict=True)
        ),
    )
    distinct_points = spread(points.select("lon", "lat").distinct(), "lat", "lon")
    candidates = join_points(envelopes, distinct_points, "lon", "lat").selectExpr(
        "zone_key",
        "lon",
        "lat",
        f"{_equal_area_x('lon')} AS x",
        f"{_equal_area_y('lat')} AS y",
        f"floor({_equal_area_x('lon')} / {_STRIP_SIZE_M}) AS strip",
    )
    return (
        candidates.join(materialize(_edges_by_strip(zones)), ["zone_key", "strip"])
        .filter("x >= x1 AND x <= x2")
        .selectExpr("*", "(x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS height_above")
        .groupBy("zone_key", "lon", "lat")
        .agg(
            expr("count_if(x < x2 AND height_above > 0D) % 2 = 1 AS inside"),
            expr(
                "any(height_above = 0D AND y >= least(y1, y2) AND y <= greatest(y1, y2)) AS on_border"
            ),
        )
        .filter("inside OR on_border")
        .select("zone_key", "lon", "lat")
    )


def compute_overlap_areas(zones: DataFrame, apart: str) -> DataFrame:
    """Return ``zone_key``, ``other_key`` and ``overlap_m2`` for pairs of valid zones that differ in column ``apart``.

    Each pair appears at most once. Non-overlapping pairs may appear with a near-zero area due to rounding.
    Within a block, a zone is the signed sum of the areas south of its sides, so an intersection is the signed sum of
    the areas that lie south of one side from each zone.
    """
    envelopes = zones.select("zone_key", apart, *BOUNDS)
    first_cx = f"floor({_equal_area_x(f'greatest(west, other_west) - {_ENVELOPE_SLACK}')} / {BLOCK_SIZE})"
    last_cx = f"floor({_equal_area_x(f'least(east, other_east) + {_ENVELOPE_SLACK}')} / {BLOCK_SIZE})"
    candidates = join_rectangles(
        envelopes, envelopes.withColumnRenamed("zone_key", "other_key"), apart=apart
    )
    block_columns = candidates.selectExpr(
        "zone_key",
        "other_key",
        f"floor(-{_equal_area_y('other_north')} / {BLOCK_SIZE}) - 1 AS top",
        f"floor(-{_equal_area_y('other_south')} / {BLOCK_SIZE}) + 1 AS bottom",
        f"explode(sequence({first_cx}, {last_cx})) AS cx",
    )
    blocks = materialize(block_coverage(zones, _METRE_GRID))
    last_block = f"coalesce({RUN_END}, cy)" if RUN_END in blocks.columns else "cy"
    sides = blocks.selectExpr("*", f"{last_block} AS last_cy").drop(RUN_END)
    # Single blocks join on their grid row. Runs are few, so they join with all of the other zone's grid column.
    row_key = "array(0L, cy)"
    left_run_key = "array(1L)"
    right_run_key = "array(2L)"
    left_keys = (
        f"if(last_cy > cy, array({left_run_key}), array({row_key}, {right_run_key}))"
    )
    right_keys = f"array({left_run_key}, if(last_cy > cy, {right_run_key}, {row_key}))"
    left_keys, right_keys = (
        f"explode({keys})" if RUN_END in blocks.columns else "cy"
        for keys in (left_keys, right_keys)
    )
    join_keys = ["other_key", "cx", "meeting"]
    left = spread(block_columns, "zone_key", "other_key", "cx").join(
        sides, ["zone_key", "cx"]
    )
    right = sides.selectExpr(
        "zone_key AS other_key",
        "cx",
        *(f"{name} AS other_{name}" for name in sides.drop("zone_key", "cx").columns),
        f"{right_keys} AS meeting",
    )
    endpoint_y_cols = (
        f"{prefix}side_y + {prefix}side_slope * (x_{end} - {prefix}side_west) AS {prefix}y_{end}"
        for prefix in ("", "other_")
        for end in ("from", "to")
    )
    # The southernmost of two lines is their mean plus half their distance. If they cross, the gap forms two triangles.
    mean_distance = """if(
        gap_from * gap_to >= 0D,
        abs(gap_from + gap_to),
        (gap_from * gap_from + gap_to * gap_to) / abs(gap_from - gap_to)
    ) / 2D"""
    mean_height = f"{BLOCK_SIZE} - (y_from + y_to + other_y_from + other_y_to) / 4D - {mean_distance} / 2D"
    return (
        spread(
            left.filter("last_cy >= top AND cy <= bottom").selectExpr(
                "*", f"{left_keys} AS meeting"
            ),
            *join_keys,
        )
        .join(right, join_keys)
        .selectExpr(
            "*",
            "least(last_cy, other_last_cy) - greatest(cy, other_cy) + 1 AS blocks",
            "greatest(side_west, other_side_west) AS x_from",
            "least(side_east, other_side_east) AS x_to",
        )
        .filter("blocks > 0 AND x_from < x_to")
        .selectExpr("*", *endpoint_y_cols)
        .selectExpr(
            "*", "y_from - other_y_from AS gap_from", "y_to - other_y_to AS gap_to"
        )
        .groupBy("zone_key", "other_key")
        .agg(
            expr(
                f"sum(side_sign * other_side_sign * blocks * (x_to - x_from) * ({mean_height})) AS overlap_m2"
            )
        )
    )


def _edges_by_strip(zones: DataFrame) -> DataFrame:
    """Return one row per edge and strip it intersects, with each edge oriented west to east."""
    edges = zone_edges(
        zones,
        convert_x("vertex.x", "crs", EQUAL_AREA),
        convert_y("vertex.y", "crs", EQUAL_AREA),
    )
    return edges.selectExpr(
        "zone_key",
        "least(x1, x2) AS x1",
        "greatest(x1, x2) AS x2",
        "if(x1 < x2, y1, y2) AS y1",
        "if(x1 < x2, y2, y1) AS y2",
    ).selectExpr(
        "*",
        f"explode(sequence(floor(x1 / {_STRIP_SIZE_M}), floor(x2 / {_STRIP_SIZE_M}))) AS strip",
    )


def _equal_area_x(lon: str) -> str:
    return convert_x(lon, LON_LAT, EQUAL_AREA)


def _equal_area_y(lat: str) -> str:
    return convert_y(lat, LON_LAT, EQUAL_AREA)
