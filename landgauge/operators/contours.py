"""Distributed contour tracing: converts pixel patches to polygon rings without collecting a patch in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.execution import join_back, materialize
from landgauge.operators.ordering import with_position

PATCH_KEY = ("anchor_px", "anchor_py")

# Headings in clockwise order, and a bit flag for the pixel ahead and to the left of a vertex in each heading.
_NORTH, _EAST, _SOUTH, _WEST = range(4)
_NORTH_WEST, _NORTH_EAST, _SOUTH_EAST, _SOUTH_WEST = (
    1 << heading for heading in range(4)
)


def trace_rings(patches: DataFrame) -> DataFrame:
    """Trace the boundary rings of each patch of labelled pixels.

    Returns one row per ``PATCH_KEY``, ``ring_no`` and ``vertex_no``, located at pixel corner ``(vx, vy)``.
    Each ring is oriented with its patch on the left and has no collinear vertices. It starts at its first vertex in
    row-major order and is closed by repeating that vertex. Rings are numbered by start vertex, so the exterior ring
    is ring 0.
    """
    ranked = _rank_cycles(_link_corners(patches))
    lengths = ranked.groupBy(*PATCH_KEY, "least").agg(expr("count(*) AS length"))
    rings = with_position(lengths, PATCH_KEY, ["least"], "ring_no").select(
        "least", "length", "ring_no"
    )
    return join_back(ranked, rings, ["least"]).selectExpr(
        *PATCH_KEY,
        "int(ring_no) AS ring_no",
        "explode(if(steps = 0, array(0, int(length)), array(int(length - steps)))) AS vertex_no",
        "corner.vx",
        "corner.vy",
    )


def _border_turns(pixel_mask: int) -> list[tuple[int, int]]:
    """Return the (incoming, outgoing) headings of each turn at a vertex, given the bitmask of its adjacent pixels.

    Where a patch touches itself diagonally, both boundaries turn right, each around its own region, so that no ring
    self-intersects.
    """

    def is_boundary(inside: int, outside: int) -> bool:
        return (pixel_mask >> inside % 4 & 1) > (pixel_mask >> outside % 4 & 1)

    def has_outgoing(heading: int) -> bool:
        return is_boundary(heading, heading + 1)

    incoming = [
        heading
        for heading in range(4)
        if is_boundary(heading - 1, heading + 2) and not has_outgoing(heading)
    ]
    return [
        (heading, (heading + (1 if has_outgoing(heading + 1) else -1)) % 4)
        for heading in incoming
    ]


def _link_corners(patches: DataFrame) -> DataFrame:
    """Link each ``corner`` to its successor in the ring, ``ahead``.

    Relies on the starts and ends of straight segments alternating along each grid line.
    """
    pixel_corners = f"""inline(array(
        struct(px AS vx, py AS vy, {_SOUTH_EAST} AS pixel),
        struct(px + 1 AS vx, py AS vy, {_SOUTH_WEST} AS pixel),
        struct(px AS vx, py + 1 AS vy, {_NORTH_EAST} AS pixel),
        struct(px + 1 AS vx, py + 1 AS vy, {_NORTH_WEST} AS pixel)
    ))"""
    turn_cases = " ".join(
        f"WHEN {pixel_mask} THEN array({', '.join(f'struct{turn}' for turn in turns)})"
        for pixel_mask in range(16)
        if (turns := _border_turns(pixel_mask))
    )
    order = f"CASE heading WHEN {_NORTH} THEN -vy WHEN {_EAST} THEN vx WHEN {_SOUTH} THEN vy WHEN {_WEST} THEN -vx END"
    window = f"PARTITION BY {', '.join(PATCH_KEY)}, heading, if(heading IN ({_NORTH}, {_SOUTH}), vx, vy) ORDER BY {order}"
    return (
        patches.selectExpr(*PATCH_KEY, pixel_corners)
        .groupBy(*PATCH_KEY, "vx", "vy")
        .agg(expr("bit_or(pixel) AS pixels"))
        .selectExpr("*", f"inline(CASE pixels {turn_cases} END) AS (arriving, leaving)")
        .selectExpr(
            "*",
            "struct(vy, vx, leaving) AS corner",
            "explode(array(arriving, leaving)) AS heading",
        )
        .selectExpr("*", f"lead(corner) OVER ({window}) AS ahead")
        .filter("heading = leaving")
        .select(*PATCH_KEY, "corner", "ahead")
    )


def _rank_cycles(corners: DataFrame) -> DataFrame:
    """Add the minimum corner of each corner's cycle, ``least``, and the distance to it, ``steps``.

    Uses pointer jumping, which doubles the stride in every iteration.
    """
    ranked = materialize(corners.selectExpr("*", "corner AS least", "0L AS steps"))
    stride = 1
    while True:
        successors = ranked.selectExpr(
            "corner AS ahead",
            "ahead AS further",
            "least AS next_least",
            "steps AS next_steps",
        )
        ranked = materialize(
            ranked.join(successors, "ahead").selectExpr(
                *PATCH_KEY,
                "corner",
                "further AS ahead",
                "least(least, next_least) AS least",
                f"if(next_least < least, next_steps + {stride}, steps) AS steps",
            )
        )
        if ranked.filter(f"steps >= {stride}").isEmpty():
            return ranked
        stride *= 2
