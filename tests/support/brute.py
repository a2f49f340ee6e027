"""Brute-force reference implementations of the geometry and graph operators."""

from __future__ import annotations

import math
from collections import deque
from itertools import pairwise

SIDE_OFFSETS = [(1, 0), (-1, 0), (0, 1), (0, -1)]
CORNER_OFFSETS = [(1, 1), (1, -1), (-1, 1), (-1, -1)]


def signed_area(points):
    return (
        sum(
            ax * by - bx * ay for (ax, ay), (bx, by) in pairwise([*points, *points[:1]])
        )
        / 2
    )


def clip(points, convex_ring):
    """Clip a ring to a counter-clockwise convex ring using the Sutherland-Hodgman algorithm."""
    for (ax, ay), (bx, by) in pairwise([*convex_ring, convex_ring[0]]):
        classified = [
            ((bx - ax) * (y - ay) - (by - ay) * (x - ax), x, y) for x, y in points
        ]
        points = []
        for (side, x, y), (next_side, next_x, next_y) in pairwise(
            [*classified, *classified[:1]]
        ):
            if side >= 0:
                points.append((x, y))
            if side * next_side < 0:
                fraction = side / (side - next_side)
                points.append(
                    (x + fraction * (next_x - x), y + fraction * (next_y - y))
                )
    return points


def area_inside(polygons, convex_ring):
    """Return the area of the polygons within a counter-clockwise convex ring."""
    x0, y0 = convex_ring[0]
    clip_window = [(x - x0, y - y0) for x, y in convex_ring]
    return sum(
        (-1 if ring_no else 1)
        * abs(signed_area(clip([(x - x0, y - y0) for x, y in ring], clip_window)))
        for polygon in polygons
        for ring_no, ring in enumerate(polygon)
    )


def pixel_weights(polygons, pixel_size):
    """Return the fraction of each pixel covered by the polygons, on a grid anchored at the origin."""
    xs, ys = zip(*(point for polygon in polygons for point in polygon[0]), strict=True)
    weights = {}
    for px in range(math.floor(min(xs) / pixel_size), math.ceil(max(xs) / pixel_size)):
        for py in range(
            math.floor(-max(ys) / pixel_size), math.ceil(-min(ys) / pixel_size)
        ):
            square = [
                ((px + dx) * pixel_size, -(py + dy) * pixel_size)
                for dx, dy in [(0, 1), (1, 1), (1, 0), (0, 0)]
            ]
            if (weight := area_inside(polygons, square) / pixel_size**2) > 1e-9:
                weights[px, py] = weight
    return weights


def intersection_area(polygons, clip_polygons):
    """Compute the intersection area by clipping to a signed fan triangulation of ``clip_polygons``."""
    total = 0.0
    for polygon in clip_polygons:
        for ring_no, ring in enumerate(polygon):
            local_ring = [(x - ring[0][0], y - ring[0][1]) for x, y in ring]
            for i in range(1, len(ring) - 2):
                if triangle_area := signed_area(
                    [local_ring[0], local_ring[i], local_ring[i + 1]]
                ):
                    triangle = [ring[0], ring[i], ring[i + 1]][
                        :: 1 if triangle_area > 0 else -1
                    ]
                    sign = math.copysign(1, triangle_area * signed_area(local_ring)) * (
                        -1 if ring_no else 1
                    )
                    total += sign * area_inside(polygons, triangle)
    return total


def star(rng, x, y, radius, points=9, snap=None):
    """Generate a random star-shaped ring, of either winding order, at least ``radius / 4`` from its centre."""
    angles = [
        2 * math.pi * (i + rng.uniform(-0.3, 0.3)) / points for i in range(points)
    ]
    radii = [radius * rng.uniform(0.5, 1) for _ in angles]
    ring = [
        (x + r * math.cos(angle), y + r * math.sin(angle))
        for angle, r in zip(angles, radii, strict=True)
    ]
    if snap:
        ring = [
            (float(round(x / snap) * snap), float(round(y / snap) * snap))
            for x, y in ring
        ]
    return [*ring, ring[0]][:: rng.choice([1, -1])]


def great_circle_m(lon, lat, other_lon, other_lat):
    lon, lat, other_lon, other_lat = map(math.radians, (lon, lat, other_lon, other_lat))
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    )
    return (
        2
        * 6371008.8
        * math.asin(math.sqrt(math.sin((lat - other_lat) / 2) ** 2 + lon_term))
    )


def groups(nodes, get_neighbours):
    """Find the connected components of the nodes using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        queue, members = deque([unvisited.pop()]), []
        while queue:
            members.append(queue.popleft())
            discovered = unvisited.intersection(get_neighbours(members[-1]))
            unvisited -= discovered
            queue.extend(discovered)
        components.append(members)
    return components


def around(pixel, offsets=SIDE_OFFSETS):
    return [(pixel[0] + dx, pixel[1] + dy) for dx, dy in offsets]


def patches(pixels, offsets=SIDE_OFFSETS):
    """Return the connected components of the pixels, keyed by their first pixel in row-major order."""
    components = groups(pixels, lambda pixel: around(pixel, offsets))
    return {
        min(members, key=lambda pixel: pixel[::-1]): members for members in components
    }


def fill(values):
    """Iteratively fill None pixels with the mean of their known neighbours and return ``(value, step)`` per pixel."""
    known = {pixel: (value, 0) for pixel, value in values.items() if value is not None}
    step = 0
    while True:
        step += 1
        sources = {
            pixel: [known[n][0] for n in around(pixel) if n in known]
            for pixel in values.keys() - known.keys()
        }
        frontier = {
            pixel: (sum(samples) / len(samples), step)
            for pixel, samples in sources.items()
            if samples
        }
        if not frontier:
            return {pixel: known.get(pixel, (None, None)) for pixel in values}
        known |= frontier
