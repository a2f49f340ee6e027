"""Test UTM and Mollweide zones and imagery against pointwise reference projections in Python."""

import math
from itertools import product

import pytest

from landgauge.functions.projections import MOLLWEIDE
from landgauge.plans.projected import projected_zone_metrics, published_grid_metrics
from tests.support import brute
from tests.support.compare import collect_sorted_rows, read_output_table
from tests.support.geodesy import equal_area, from_equal_area, mollweide, utm
from tests.support.world import GRIDS, rectangle, ring

# Grid rotation and shear are negligible near the equator, so use a point far from it and from both central meridians.
X, Y = (30 * (coordinate // 300 * 10) for coordinate in equal_area(-72.0, -45.0))
FIELD_RING = ring(X, Y - 150, X + 180, Y)


def test_utm_and_mollweide_zone_metrics_match_equal_area(spark, world, output_dir):
    lon_lats = [from_equal_area(*vertex) for vertex in FIELD_RING]
    world.zone("utm", [[[utm(*lon_lat, 32718) for lon_lat in lon_lats]]], "EPSG:32718")
    world.zone(
        "mollweide", [[[mollweide(*lon_lat) for lon_lat in lon_lats][::-1]]], MOLLWEIDE
    )
    world.zone("plain", [[FIELD_RING]])
    world.zone("off the map", rectangle(0, 1e7, 9, 2e7), MOLLWEIDE)
    world.zone("other system", [[FIELD_RING]], "EPSG:32661")
    world.built((int(X // 100) + 1, int(-Y // 100) + 1), {2020: 5000.0})

    result_df = projected_zone_metrics(spark, world.save(), output_dir=output_dir)

    assert [row[3:] for row in result_df.collect()] == [
        pytest.approx((crs, 27_000, None, 0, 2000, None))
        for crs in ("EPSG:32718", MOLLWEIDE, "EPSG:6933")
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "invalid_zones"), "reason"
    ) == [("bad_coordinate",), ("bad_crs",)]


def test_composites_mixed_crs_scenes_and_weights_built_surface_in_native_crs(
    spark, world, output_dir, monkeypatch
):
    projections = {
        "EPSG:32718": lambda *lon_lat: utm(*lon_lat, 32718),
        "EPSG:32719": lambda *lon_lat: utm(*lon_lat, 32719),
        MOLLWEIDE: mollweide,
        "EPSG:6933": equal_area,
    }
    centres = [
        from_equal_area(X + 15 + 30 * i, Y - 15 - 30 * j)
        for i, j in product(range(6), range(5))
    ]
    sampled_values = []
    for image_id, (crs, project) in enumerate(projections.items()):
        monkeypatch.setitem(GRIDS, crs, (crs, 7.0, 7.0, 30.0))
        world.add("grids", (crs, *GRIDS[crs]))
        sampled_pixels = [
            (math.floor((x - 7) / 30), math.floor((7 - y) / 30))
            for x, y in (project(*lon_lat) for lon_lat in centres)
        ]
        buffered_pixels = {
            (px + i, py + j)
            for px, py in sampled_pixels
            for i, j in product((-1, 0, 1), repeat=2)
        }
        values = {
            (px, py): 44000 + (px * 37 + py * 101) % 3000 for px, py in buffered_pixels
        }
        world.scene(image_id, "2024-07-01", values, grid=crs)
        sampled_values += [values[pixel] for pixel in sampled_pixels]
    world.scene(9, "2024-07-01", {(0, 0): 60000}, grid="polar")
    weights = brute.pixel_weights(
        [[[mollweide(*from_equal_area(*vertex)) for vertex in FIELD_RING]]], 100
    )
    surfaces = {pixel: 2000.0 + 500 * index for index, pixel in enumerate(weights)}
    for pixel, surface in surfaces.items():
        world.built(pixel, {1990: 1000.0, 2000: surface})
    world.add("grids", ("mollweide100", MOLLWEIDE, 0.0, 0.0, 100.0))
    world.zone("field", [[FIELD_RING]])

    result_df = published_grid_metrics(
        spark,
        world.save(),
        year=2024,
        season="summer",
        epoch=2000,
        built_grid="mollweide100",
        output_dir=output_dir,
    )

    expected_temperature = (
        sum(sampled_values) / len(sampled_values) * 0.00341802 + 149 - 273.15
    )
    expected_built_area = sum(
        weights[pixel] * surface for pixel, surface in surfaces.items()
    )
    assert collect_sorted_rows(result_df) == [
        pytest.approx((1, "field", 10, expected_temperature, expected_built_area, 2000))
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "unusable_images"), "image_id", "reason"
    ) == [(9, "unsupported_crs")]
