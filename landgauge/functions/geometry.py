"""Measurement and validation of polygons stored as nested arrays: polygon, ring, ``struct<x, y>``.

The first ring of a polygon is its shell and the remaining rings are holes. Either winding order is accepted.
"""

from __future__ import annotations

from landgauge.functions.crs import KNOWN_CRS, X_LIMIT, Y_LIMIT, convert_x, convert_y
from landgauge.functions.expressions import double, is_in

POLYGONS_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def map_vertices(polygons: str, x: str, y: str) -> str:
    """Transform every vertex of the polygons; ``x`` and ``y`` are expressions over ``vertex``."""
    vertex_expr = f"named_struct('x', {x}, 'y', {y})"
    return f"transform({polygons}, part -> transform(part, ring -> transform(ring, vertex -> {vertex_expr})))"


def reproject(polygons: str, source: str, target: str) -> str:
    """Reproject polygons to the target CRS. Edges are not densified, so they remain straight."""
    return map_vertices(
        polygons,
        convert_x("vertex.x", source, target),
        convert_y("vertex.y", source, target),
    )


def vertices(polygons: str) -> str:
    """Flatten polygons into a single array of vertices."""
    return f"flatten(flatten({polygons}))"


def structural_error_reason(polygons: str, crs: str) -> str:
    """Return the first structural validation error, or null if there is none. Does not check for zero area."""
    bounds_checks = " ".join(
        f"WHEN '{name}' THEN forall({vertices(polygons)}, vertex -> "
        f"abs(vertex.x) <= {double(X_LIMIT[name])} AND abs(vertex.y) < {double(Y_LIMIT[name])})"
        for name in KNOWN_CRS
    )
    return f"""(CASE
        WHEN NOT {is_in(crs, KNOWN_CRS)} THEN 'bad_crs'
        WHEN coalesce(array_size({polygons}), 0) = 0
            OR exists({polygons}, part -> coalesce(array_size(part), 0) = 0) THEN 'no_geometry'
        WHEN exists(flatten({polygons}), ring -> coalesce(array_size(ring), 0) < 4) THEN 'short_ring'
        WHEN (CASE {crs} {bounds_checks} END) IS NOT TRUE THEN 'bad_coordinate'
        WHEN exists(flatten({polygons}), ring -> ring[0] != element_at(ring, -1)) THEN 'open_ring'
    END)"""


def signed_area(ring: str) -> str:
    """Compute the signed planar area of a closed ring, positive for counter-clockwise winding."""
    return f"({_sum_over_triangle_fan(ring, '1D')} / 2D)"


def orient_polygons(polygons: str) -> str:
    """Orient shells counter-clockwise and holes clockwise."""
    oriented_ring = (
        f"if(({signed_area('ring')} > 0) = (ring_no = 0), ring, reverse(ring))"
    )
    return f"transform({polygons}, part -> transform(part, (ring, ring_no) -> {oriented_ring}))"


def area(polygons: str) -> str:
    """Compute the planar area of the polygons, excluding holes."""
    return _shells_minus_holes(polygons, f"abs({signed_area('ring')})")


def centroid(polygons: str, axis: str, total_area: str) -> str:
    """Compute the ``x`` or ``y`` coordinate of the planar centroid. ``total_area`` must be positive."""
    origin = f"{polygons}[0][0][0].{axis}"
    vertex_sum = " + ".join(
        f"(ring[{index}].{axis} - {origin})" for index in ("0", "i", "i + 1")
    )
    moment = f"signum({signed_area('ring')}) * {_sum_over_triangle_fan('ring', f'({vertex_sum})')} / 6D"
    return f"({origin} + try_divide({_shells_minus_holes(polygons, moment)}, {total_area}))"


def _sum_over_triangle_fan(ring: str, factor: str) -> str:
    """Sum ``factor`` times twice the signed area of each triangle ``(ring[0], ring[i], ring[i + 1])``.

    Using offsets from the ring's first vertex avoids catastrophic cancellation with coordinates in the millions.
    """

    def offset(index: str, axis: str) -> str:
        return f"({ring}[{index}].{axis} - {ring}[0].{axis})"

    cross_product = f"({offset('i', 'x')} * {offset('i + 1', 'y')} - {offset('i + 1', 'x')} * {offset('i', 'y')})"
    return f"aggregate(sequence(1, size({ring}) - 3), 0D, (fan, i) -> fan + {cross_product} * {factor})"


def _shells_minus_holes(polygons: str, ring_measure: str) -> str:
    signed_measures = (
        f"transform(part, (ring, ring_no) -> if(ring_no = 0, 1D, -1D) * {ring_measure})"
    )
    return f"aggregate(flatten(transform({polygons}, part -> {signed_measures})), 0D, (total, one) -> total + one)"
