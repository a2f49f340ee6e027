"""Synthetic test data for a small random town around the origin, including edge-case and invalid rows."""

from __future__ import annotations

import math
import random
from itertools import product

from tests.support.world import (
    LON_LAT,
    ArchiveBuilder,
    feature,
    rectangle,
    request_document,
    ring,
)


def build_town(builder: ArchiveBuilder) -> str:
    """Populate and save the input tables, and return the data directory."""
    rng = random.Random(11)
    _add_zones(builder, rng)
    _add_scenes(builder, rng)
    _add_canopy(builder, rng)
    _add_built_surface(builder, rng)
    _add_requests(builder)
    for table in ("scene_pixels", "canopy_pixels", "built_pixels", "metric_requests"):
        builder.add(table, *builder.pending[table][::7])
    return builder.save()


def _add_zones(builder, rng):
    for x, y in product(range(-240, 240, 120), repeat=2):
        builder.zone(
            f"block {x} {y}",
            rectangle(x, y, x + 120, y + 120),
            residents=rng.choice([None, 0, 40, 900]),
        )
    builder.zone(
        "holed",
        [[ring(-200.5, -170, 130, 99)[::-1], ring(-50, -50, 50, 50)]],
        location=2,
    )
    builder.zone("abroad", rectangle(20, 50, 20.001, 50.001), LON_LAT, location=3)
    builder.zone("no geometry", None)
    builder.zone("no crs", rectangle(0, 0, 9, 9), crs=None)


def _add_scenes(builder, rng):
    edge_case_values = [(40000, 8), (40000, 16), (0, 0), (None, 0), (45000, None)]
    dates = [
        f"{year}-{month:02d}-{rng.randint(1, 27):02d}"
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    ]
    for image_id, acquired in enumerate([*dates, "2024-08-31", None]):
        seasonal_baseline = 45500 + 1900 * math.sin(math.tau * (image_id - 3) / 12)
        pixels = {
            (px, py): (
                rng.choice(edge_case_values)
                if rng.random() < 0.2 or max(abs(px - 3), abs(py)) < 3
                else round(seasonal_baseline + 90 * px + rng.gauss(0, 300))
            )
            for px, py in product(range(-8, 8), repeat=2)
        }
        builder.scene(
            image_id,
            acquired,
            pixels | {(20, 20): (40000, 2)},
            mission=8 if image_id % 5 == 4 else 9,
        )
    builder.scene(90, "2024-07-01", {(0, 0): 60000}, grid="undefined")
    builder.add("scene_pixels", (91, 0, 0, 60000, 0))


def _add_canopy(builder, rng):
    for image_id, (grid, extent) in enumerate([("wm1", 200), ("wm2", 100)], start=100):
        crown_centres = [
            (0, 0),
            *(
                (rng.randint(-extent, extent), rng.randint(-extent, extent))
                for _ in range(40)
            ),
        ]
        heights = {
            (x + dx, y + dy): (
                rng.choice([None, math.nan, math.inf, 0.0])
                if rng.random() < 0.3
                else rng.uniform(1, 25)
            )
            for x, y in crown_centres
            for dx, dy in product(range(-4, 4), repeat=2)
        }
        builder.tile(image_id, heights, grid)


def _add_built_surface(builder, rng):
    for pixel in product(range(-8, 8), repeat=2):
        midpoint_year, max_surface = 1985 + 5 * math.hypot(*pixel) + rng.gauss(
            0, 12
        ), rng.uniform(4000, 7000)
        history = {
            epoch: max_surface / (1 + math.exp((midpoint_year - epoch) / 6))
            for epoch in range(1975, 2031, 5)
        }
        history[rng.choice(list(history))] = rng.choice([None, math.nan, 65535.0])
        del history[rng.choice(list(history))]
        builder.built(pixel, history)


def _add_requests(builder):
    polygons = [
        [ring(0.0, 0.0, 9.5, 9.5)],
        [[(*vertex, 120) for vertex in ring(20, 0, 29, 9)]],
    ]
    features = [
        feature('é "7"\n', polygons, {"nested": {"a": [1, None]}, "": 0.1}),
        feature("", rectangle(0, 0, 1, 1)),
    ]
    for request_id, request_features in enumerate(
        [features, features[::-1], [], features * 2]
    ):
        builder.request(request_id, request_document("any", None, request_features))
    builder.request(8, None)
