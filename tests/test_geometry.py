"""Test CRS conversions, zone validation and zone measurements."""

import json
import math
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from landgauge.functions.crs import KNOWN_CRS, SEMI_MAJOR_M, convert_x, convert_y
from landgauge.functions.projections import MOLLWEIDE
from landgauge.operators.locations import parse_location_features
from landgauge.plans import zones
from landgauge.plans.indicators import indicators_to_geojson
from tests.support import brute
from tests.support.compare import (
    collect_as_dict,
    collect_sorted_rows,
    run_reference_sql,
    read_output_table,
)
from tests.support.geodesy import transverse_mercator
from tests.support.world import (
    EQUAL_AREA,
    LON_LAT,
    MERCATOR,
    feature,
    feature_collection,
    rectangle,
    ring,
)


@pytest.mark.parametrize(("first", "second"), list(permutations(KNOWN_CRS, 2)))
def test_crs_conversions_round_trip(spark, first, second):
    points_df = spark.range(-85, 86).selectExpr(
        "id * 2.1D AS lon", "id + 0.123D AS lat"
    )
    converted_df = points_df.selectExpr("*", "lon AS x", "lat AS y")
    for source, target in [(LON_LAT, first), (first, second), (second, LON_LAT)]:
        x = convert_x("x", source, target)
        y = convert_y("y", source, target)
        converted_df = converted_df.selectExpr("lon", "lat", f"{x} AS x", f"{y} AS y")
    assert (
        converted_df.selectExpr("max(greatest(abs(x - lon), abs(y - lat)))").first()[0]
        < 1e-12
    )


def test_zone_area_is_ground_area_in_every_crs(spark, world):
    world.zone("degrees", rectangle(-99.19, 19.42, -99.18, 19.43), LON_LAT)
    world.zone("mercator", rectangle(0, 0, 300, 100), MERCATOR)
    world.zone(
        "holed pair",
        [[ring(0, -10, 20, 10)[::-1], ring(0, -5, 10, 5)], [ring(-40, -5, -30, 5)]],
    )

    rows_by_zone = {
        row.zone_id: row for row in zones.zone_area(spark, world.save()).collect()
    }

    areas = {zone_id: row.area_m2 for zone_id, row in rows_by_zone.items()}
    assert areas == pytest.approx(
        {"degrees": 1_162_562.010, "mercator": 29_799.169, "holed pair": 400}, abs=1e-3
    )
    assert rows_by_zone["degrees"][2:] == pytest.approx((-99.185, 19.425), abs=1e-6)
    assert rows_by_zone["holed pair"][2:] == pytest.approx((0, 0), abs=1e-15)


def test_zone_validation_reports_first_error_per_zone(spark, world, output_dir):
    square = ring(0.0, 0.0, 1.0, 1.0)
    skewed = [
        (-103.1, 22.3),
        (-103.07, 22.31),
        (-103.09, 22.37),
        (-103.13, 22.33),
        (-103.1, 22.3),
    ]
    cases = {
        "bad_crs": [([[square]], None), (None, "epsg:4326")],
        "no_geometry": [
            (None, LON_LAT),
            ([], LON_LAT),
            ([[square], []], LON_LAT),
            ([[square[:2]], None], LON_LAT),
        ],
        "short_ring": [
            ([[square, None]], LON_LAT),
            ([[square[:4], square[:3]]], LON_LAT),
            ([[[]]], LON_LAT),
        ],
        "bad_coordinate": [
            *(
                ([[[*square[:4], vertex]]], LON_LAT)
                for vertex in [
                    None,
                    (None, 0),
                    (0, math.nan),
                    (math.inf, 0),
                    (180.1, 0),
                ]
            ),
            (rectangle(0, 0, 1, 90), LON_LAT),
            (rectangle(0, 0, 2.1e7, 1), MERCATOR),
            (rectangle(0, 0, 1, 7.4e6), EQUAL_AREA),
        ],
        "open_ring": [([[square[:4]]], LON_LAT)],
        "zero_area": [
            (rectangle(5, 5, 5, 9), MERCATOR),
            ([[skewed, [*skewed[2:], *skewed[1:3]][::-1]]], LON_LAT),
            ([[square, ring(0, 0, 2, 2)]], EQUAL_AREA),
        ],
    }
    expected = {}
    for reason, invalid_zones in cases.items():
        for index, (polygons, crs) in enumerate(invalid_zones):
            world.zone(f"{reason} {index}", polygons, crs)
            expected[f"{reason} {index}"] = reason
    world.zone(
        "clockwise with a doubled vertex", [[[square[0], *square][::-1]]], LON_LAT
    )
    world.zone("up to the antimeridian", rectangle(179, 0, 180, 1), LON_LAT)
    data_dir = world.save()

    assert (
        collect_as_dict(zones.check_zones(spark, data_dir), "zone_id", "reason")
        == expected
    )
    with pytest.raises(ValueError, match="invalid zones"):
        zones.check_zones(spark, data_dir, strict=True)
    assert zones.reproject_zones(spark, data_dir, output_dir=output_dir).count() == 11
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "unknown_crs"), "crs"
    ) == [(None,), ("epsg:4326",)]


def test_utm_matches_exact_projection_and_mollweide_is_invertible(spark, world):
    polygons_by_epsg = {
        32614: rectangle(-99.19, 19.42, -99.18, 19.43),
        32756: rectangle(151, -34, 151.5, -33.5),
        32631: rectangle(-0.5, -1, 6, 1),
        32660: rectangle(179, 80, 180, 89.99),
        32701: rectangle(-180, -70, -179, -45),
    }
    for epsg, polygons in polygons_by_epsg.items():
        world.zone(str(epsg), polygons, LON_LAT)

    vertices = zones.project_zones_native(spark, world.save()).collect()

    assert len(vertices) == 25
    for vertex in vertices:
        lon, lat = polygons_by_epsg[int(vertex.zone_id)][0][0][vertex.vertex_no]
        assert vertex.utm_epsg == int(vertex.zone_id)
        exact = transverse_mercator(
            math.radians(lon + 183 - 6 * (vertex.utm_epsg % 100)), math.radians(lat)
        )
        assert vertex.easting == pytest.approx(500_000 + exact.imag, abs=1e-5)
        assert vertex.northing == pytest.approx(
            exact.real + (1e7 if vertex.utm_epsg > 32700 else 0), abs=1e-5
        )
        angle = math.asin(vertex.mollweide_y / math.sqrt(2) / SEMI_MAJOR_M)
        assert (2 * angle + math.sin(2 * angle)) / math.pi == pytest.approx(
            math.sin(math.radians(lat)), abs=1e-13
        )
        assert 90 * vertex.mollweide_x / math.sqrt(2) / SEMI_MAJOR_M / math.cos(
            angle
        ) == pytest.approx(lon, abs=1e-7)


def test_utm_and_mollweide_locations_round_trip_to_lon_lat(spark, world):
    rings_by_zone = {
        "north": ring(-99.19, 19.42, -97.0, 63.0),
        "south": ring(151.0, -34.0, 151.5, -0.5),
    }
    for zone_id, exterior_ring in rings_by_zone.items():
        world.zone(zone_id, [[exterior_ring]], LON_LAT)
    projected_vertices = (
        zones.project_zones_native(spark, world.save()).orderBy("vertex_no").collect()
    )
    documents = []
    for zone_id in rings_by_zone:
        zone_vertices = [
            vertex for vertex in projected_vertices if vertex.zone_id == zone_id
        ]
        axes_by_crs = {
            f"EPSG:{zone_vertices[0].utm_epsg}": ("easting", "northing"),
            MOLLWEIDE: ("mollweide_x", "mollweide_y"),
        }
        for crs, (x, y) in axes_by_crs.items():
            collection = feature_collection(
                [
                    feature(
                        zone_id,
                        [[[(vertex[x], vertex[y]) for vertex in zone_vertices]]],
                    )
                ],
                crs,
            )
            documents.append((len(documents), json.dumps(collection)))

    features = parse_location_features(
        spark.createDataFrame(documents, "location_id long, text string")
    ).collect()

    assert [row.crs for row in features] == [LON_LAT] * 4
    for row in features:
        np.testing.assert_allclose(
            [tuple(vertex) for vertex in row.polygons[0][0]],
            rings_by_zone[row.zone_id],
            rtol=0,
            atol=1e-11,
        )


def test_geojson_export_contains_zone_geometries_and_indicators(spark, data_dir):
    indicators = {
        row["zone_id"]: row
        for row in run_reference_sql("zone_indicators", data_dir).to_pylist()
    }
    rings = defaultdict(list)
    for row in (
        run_reference_sql("reproject_zones", data_dir).sort_by("vertex_no").to_pylist()
    ):
        rings[row["zone_id"], row["polygon_no"], row["ring_no"]].append(
            (row["lon"], row["lat"])
        )

    features = [
        json.loads(row.feature)
        for row in indicators_to_geojson(spark, data_dir).collect()
    ]

    assert sorted(feature["id"] for feature in features) == sorted(indicators)
    for feature in features:
        properties = {
            name: value
            for name, value in feature["properties"].items()
            if name != "zone_ord"
        }
        assert len(properties) == 8
        assert properties == pytest.approx(
            {name: indicators[feature["id"]][name] for name in properties}
        )
        for polygon_no, polygon in enumerate(feature["geometry"]["coordinates"]):
            for ring_no, exported_ring in enumerate(polygon):
                source_ring = rings.pop((feature["id"], polygon_no, ring_no))
                has_valid_winding = (
                    brute.signed_area(list(np.subtract(source_ring, source_ring[0])))
                    > 0
                ) == (ring_no == 0)
                np.testing.assert_allclose(
                    exported_ring,
                    source_ring if has_valid_winding else source_ring[::-1],
                    rtol=0,
                    atol=1e-11,
                )
    assert not rings
