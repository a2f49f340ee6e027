"""Tests for pixel coverage weights against brute-force polygon clipping."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landgauge.functions.geometry import POLYGONS_TYPE
from landgauge.functions.grid import Grid
from landgauge.operators.blocks import (
    compute_bitmap_weights,
    block_coverage,
    compute_pixel_weights,
)
from landgauge.operators.canopy import build_height_bitmaps
from landgauge.operators.coverage import compact_coverage, join_coverage, pixel_coverage
from landgauge.operators.zonal import zonal_sum
from landgauge.operators.zones import inspect_zones
from tests.support import brute
from tests.support.compare import collect_as_dict
from tests.support.world import EQUAL_AREA, MERCATOR, rectangle, ring

UNIT_GRID = Grid("unit", EQUAL_AREA, 0.0, 0.0, 1.0)


def make_zones(spark, shapes, crs=EQUAL_AREA):
    rows = [
        (
            key,
            crs,
            [
                [[(float(x), float(y)) for x, y in vertices] for vertices in polygon]
                for polygon in polygons
            ],
        )
        for key, polygons in enumerate(shapes)
    ]
    return inspect_zones(
        spark.createDataFrame(
            rows, f"zone_key bigint, crs string, polygons {POLYGONS_TYPE}"
        )
    )


@pytest.fixture(scope="module")
def shapes():
    """Return random shapes, plus edge cases whose vertices and edges lie on pixel and block boundaries."""
    rng = random.Random(7)
    centres = [(rng.uniform(-70, 70), rng.uniform(-70, 70)) for _ in range(8)]
    return [
        *([[brute.star(rng, x, y, 30), brute.star(rng, x, y, 7)]] for x, y in centres),
        *([[brute.star(rng, x, y, 60, points=6, snap=16)]] for x, y in centres),
        [[brute.star(rng, 0, 0, 8, points=300)]],
        [[brute.star(rng, 0.5, 0.5, 0.01)]],
        rectangle(-64, -128, 64, 128),
        [[ring(-70, -70, 70, 70), ring(0, 0, 64, 64)], [ring(10, 10, 20, 20)]],
        [[[(0, -64), (64, 0), (64, 0), (0, 64), (-64, 0), (0, -64)]]],
        [
            [
                [
                    (-9, -9),
                    (9, -9),
                    (9, 1e-17),
                    (5, -3),
                    (1e-17, -1e-17),
                    (-5, -3),
                    (-9, 0),
                    (-9, -9),
                ]
            ]
        ],
        [[[(3.5, -0.5), (-3.5, -3e-14), (40, 7e-14), (3.5, -0.5)]]],
        [[[(50, -2e-15), (50, -90), (60, -90), (60, 1e-15), (50, -2e-15)]]],
    ]


@pytest.fixture(scope="module")
def weights(shapes):
    per_zone = (brute.pixel_weights(polygons, 1) for polygons in shapes)
    return {
        (key, *pixel): weight
        for key, coverage in enumerate(per_zone)
        for pixel, weight in coverage.items()
    }


@pytest.fixture(scope="module")
def raster(spark):
    """Return a dense raster covering the shapes, with heights from 0 to 9."""
    return spark.range(300 * 300).selectExpr(
        "id % 300 - 150 AS px",
        "id div 300 - 150 AS py",
        "double(id * id % 97 % 10) AS height_m",
    )


def test_pixel_coverage_matches_brute_force(spark, shapes, weights):
    coverage = pixel_coverage(make_zones(spark, shapes), UNIT_GRID)
    assert collect_as_dict(
        coverage, ["zone_key", "px", "py"], "weight"
    ) == pytest.approx(weights, abs=1e-11)


def test_block_coverage_matches_brute_force(spark, shapes, weights, raster):
    weighted = compute_pixel_weights(
        block_coverage(make_zones(spark, shapes), UNIT_GRID), raster
    )
    assert collect_as_dict(
        weighted, ["zone_key", "px", "py"], "weight"
    ) == pytest.approx(weights, abs=1e-11)


@pytest.mark.parametrize("max_listed", [0, 5])
def test_run_length_coverage_matches_brute_force(
    spark, shapes, weights, raster, monkeypatch, max_listed
):
    monkeypatch.setattr("landgauge.operators.runs.MAX_LISTED_CELLS", max_listed)
    zones = make_zones(spark, shapes)
    by_pixel = compact_coverage(zones, UNIT_GRID)
    by_block = block_coverage(zones, UNIT_GRID)
    for weighted in (
        join_coverage(by_pixel, raster),
        compute_pixel_weights(by_block, raster),
    ):
        assert collect_as_dict(
            weighted, ["zone_key", "px", "py"], "weight"
        ) == pytest.approx(weights, abs=1e-11)


def test_minimum_weight_threshold_applies_per_pixel(spark):
    slivers = [
        rectangle(-9, -60, 5e-10, 0),
        rectangle(0, -5e-10, 60, 9),
        rectangle(7.5, -60, 7.5 + 5e-10, 0),
        rectangle(-9, -60, 2e-9, 0),
    ]
    trees = spark.range(3600).selectExpr(
        "id % 60 AS px", "id div 60 AS py", "5D AS height_m"
    )

    weighted = compute_bitmap_weights(
        block_coverage(make_zones(spark, slivers), UNIT_GRID),
        build_height_bitmaps(trees, [3]),
        UNIT_GRID,
    )

    assert collect_as_dict(
        zonal_sum(weighted, "pixel_m2", "area"), "zone_key", "area"
    ) == {3: pytest.approx(1.2e-7, rel=1e-4)}


def test_bitmaps_assign_each_pixel_to_highest_threshold_met(
    spark, shapes, weights, raster
):
    heights = collect_as_dict(raster, ["px", "py"], "height_m")
    expected = Counter()
    for (key, *pixel), weight in weights.items():
        if (height := heights[tuple(pixel)]) >= 3:
            expected[key, 8 if height >= 8 else 3] += weight

    bitmaps = build_height_bitmaps(
        raster.union(raster.selectExpr("px", "py", "height_m - 4")), [3, 8]
    )
    weighted = compute_bitmap_weights(
        block_coverage(make_zones(spark, shapes), UNIT_GRID), bitmaps, UNIT_GRID
    )

    areas = zonal_sum(weighted, "pixel_m2", "area", by=["zone_key", "threshold"])
    assert collect_as_dict(areas, ["zone_key", "threshold"], "area") == pytest.approx(
        dict(expected), abs=1e-8
    )


def test_pixel_centre_count_error_is_limited_to_boundary_pixels(
    spark, shapes, weights, raster
):
    blocks = block_coverage(make_zones(spark, shapes), UNIT_GRID)
    weighted = compute_bitmap_weights(
        blocks, build_height_bitmaps(raster, [0]), UNIT_GRID, by_centres=True
    )
    counts = collect_as_dict(
        zonal_sum(weighted, "pixel_m2", "area"), "zone_key", "area"
    )

    touched_counts = Counter(key for key, _, _ in weights)
    interior_counts = Counter(
        key for (key, _, _), weight in weights.items() if weight > 1 - 1e-9
    )
    assert all(
        interior_counts[key] <= counts.get(key, 0) <= touched_counts[key]
        for key in touched_counts
    )


def test_bitmaps_account_for_per_row_ground_area_at_high_latitudes(spark, raster):
    grid = Grid("north", MERCATOR, 0.0, 9e6, 1.0)
    blocks = block_coverage(
        make_zones(spark, [rectangle(-20.5, 9e6 - 70.25, 40, 9e6 - 50)], MERCATOR), grid
    )
    trees = raster.filter("height_m >= 3")

    by_bitmap = zonal_sum(
        compute_bitmap_weights(blocks, build_height_bitmaps(trees, [3]), grid),
        "pixel_m2",
        "area",
    )
    by_pixel = zonal_sum(
        compute_pixel_weights(blocks, trees), grid.pixel_area(), "area"
    )

    assert by_bitmap.first().area == pytest.approx(by_pixel.first().area, rel=2e-8)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from([7.5, 30, 100]),
    st.floats(-1e7, 1e7),
    st.floats(-5e6, 5e6),
)
def test_weights_sum_to_polygon_area_at_any_offset(spark, rng, size, x, y):
    rings = [
        brute.star(rng, 0, 0, rng.uniform(1, 400), rng.randint(3, 40))
        for _ in range(20)
    ]
    translated = [[[[(x + dx, y + dy) for dx, dy in vertices]]] for vertices in rings]

    coverage = pixel_coverage(
        make_zones(spark, translated), Grid("any", EQUAL_AREA, 11.0, -3.0, size)
    )

    totals = collect_as_dict(
        coverage.groupBy("zone_key").sum("weight"), "zone_key", "sum(weight)"
    )
    assert totals == pytest.approx(
        {
            key: abs(brute.signed_area(vertices)) / size**2
            for key, vertices in enumerate(rings)
        }
    )
