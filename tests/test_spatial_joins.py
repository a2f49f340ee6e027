"""Check bounding-box, polygon and distance joins against brute-force results."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from landgauge.operators.nearest import nearest_sites
from landgauge.operators.proximity import sum_within_radius
from landgauge.operators.rectangles import join_points, join_rectangles
from landgauge.plans import amenities, zones
from tests.support import brute
from tests.support.compare import (
    collect_as_dict,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.support.world import LON_LAT, rectangle, ring

BOUNDS_SCHEMA = "west double, south double, east double, north double"


def random_rectangles(rng, count):
    """Generate rectangles from metre to continental scale, many with exactly touching boundaries."""
    rows = []
    for rectangle_id in range(count):
        size = rng.choice([2.0**-14, 2.0**-8, 2.0**-4, 1.0, 16.0])
        west, south = (size * rng.randint(-3, 2) for _ in "xy")
        east = west + size * rng.randint(0, 3)
        north = south + size * rng.randint(1, 2)
        rows.append((rectangle_id, rectangle_id % 3, west, south, east, north))
    return rows


def rectangles_intersect(a, b):
    return a[2] <= b[4] and b[2] <= a[4] and a[3] <= b[5] and b[3] <= a[5]


@pytest.mark.parametrize(
    ("options", "wanted"),
    [({"on": ["kind"]}, lambda a, b: a == b), ({"apart": "kind"}, lambda a, b: a < b)],
    ids=["on", "apart"],
)
def test_join_rectangles_returns_each_intersecting_pair_once(spark, options, wanted):
    rng = random.Random(1)
    left = random_rectangles(rng, 150)
    right = random_rectangles(rng, 150)

    pairs_df = join_rectangles(
        spark.createDataFrame(left, f"a int, kind int, {BOUNDS_SCHEMA}"),
        spark.createDataFrame(right, f"b int, kind int, {BOUNDS_SCHEMA}"),
        **options,
    )

    expected = [
        (a[0], b[0])
        for a, b in product(left, right)
        if wanted(a[1], b[1]) and rectangles_intersect(a, b)
    ]
    assert collect_sorted_rows(pairs_df, "a", "b") == expected


def test_join_points_matches_containing_rectangles(spark):
    rng = random.Random(2)
    boxes = random_rectangles(rng, 100)
    points = [(n, k, x, y, x, y) for n, k, x, y, _, _ in random_rectangles(rng, 100)]

    pairs_df = join_points(
        spark.createDataFrame(boxes, f"a int, kind int, {BOUNDS_SCHEMA}"),
        spark.createDataFrame(
            [(n, x, y) for n, _, x, y, _, _ in points], "b int, x double, y double"
        ),
        "x",
        "y",
    )

    assert collect_sorted_rows(pairs_df, "a", "b") == [
        (a[0], b[0]) for a, b in product(boxes, points) if rectangles_intersect(a, b)
    ]


@pytest.mark.parametrize("max_listed", [0, 256], ids=["with runs", "block by block"])
def test_overlaps_match_polygon_clipping(spark, world, monkeypatch, max_listed):
    monkeypatch.setattr("landgauge.operators.runs.MAX_LISTED_CELLS", max_listed)
    rng = random.Random(3)
    shapes = {
        "é": rectangle(0, 0, 128, 64),
        "Z": rectangle(128, 0, 200, 64),
        "a": rectangle(0, 0, 128, 64),
    }
    for i in range(15):
        x = rng.uniform(-200, 200)
        y = rng.uniform(-200, 200)
        shapes[f"star {i}"] = [[brute.star(rng, x, y, 200), brute.star(rng, x, y, 45)]]
    locations = {zone_id: i % 4 for i, zone_id in enumerate(shapes)}
    for zone_id, polygons in shapes.items():
        world.zone(zone_id, polygons, location=locations[zone_id])

    overlaps_df = zones.zone_overlaps(spark, world.save())

    pairs = [
        (a, b)
        for a, b in combinations(sorted(shapes), 2)
        if locations[a] != locations[b]
    ]
    expected = {
        (a, b): area
        for a, b in pairs
        if (area := brute.intersection_area(shapes[a], shapes[b])) > 0.01
    }
    assert collect_as_dict(
        overlaps_df, ["zone_a", "zone_b"], "overlap_m2"
    ) == pytest.approx(expected, abs=1e-6)
    assert overlaps_df.filter("zone_a = 'a' AND zone_b = 'é'").first()[3:] == (1.0, 1.0)


def test_overlap_is_exact_along_jagged_boundary_with_24000_vertices(spark, world):
    border = [(30.0 + 20 * (step % 2), 2.0 * step) for step in range(24_001)]
    world.zone("west", [[[*border, (-900, 48_000), (-900, 0), border[0]]]], location=1)
    shifted = [(x - 3, y) for x, y in border]
    world.zone("east", [[[*shifted, (900, 48_000), (900, 0), shifted[0]]]], location=2)

    assert collect_sorted_rows(
        zones.zone_overlaps(spark, world.save()), "overlap_m2"
    ) == [(pytest.approx(3 * 48_000),)]


def test_sample_zone_overlaps_match_polygon_clipping(spark, small_sample_dir):
    shapes = {}
    for vertex in (
        run_reference_sql("vertices", small_sample_dir).sort_by("vertex_no").to_pylist()
    ):
        rings = shapes.setdefault(vertex["zone_id"], {}).setdefault(
            vertex["polygon_no"], {}
        )
        rings.setdefault(vertex["ring_no"], []).append((vertex["ex"], vertex["ey"]))
    shapes = {
        zone: [[rings[n] for n in sorted(rings)] for rings in parts.values()]
        for zone, parts in shapes.items()
    }
    locations = {
        row["zone_id"]: row["location_id"]
        for row in run_reference_sql("valid_zones", small_sample_dir).to_pylist()
    }

    actual = collect_as_dict(
        zones.zone_overlaps(spark, small_sample_dir), ["zone_a", "zone_b"], "overlap_m2"
    )

    pairs = [
        (a, b)
        for a, b in combinations(sorted(locations), 2)
        if locations[a] != locations[b]
    ]
    expected = {
        (a, b): area
        for a, b in pairs
        if (area := brute.intersection_area(shapes[a], shapes[b])) > 0.01
    }
    assert expected and actual == pytest.approx(expected, abs=1e-4)


def test_amenities_per_zone_includes_boundaries_and_excludes_holes(spark, world):
    world.zone(
        "holed",
        [[ring(10.0, 40.0, 10.01, 40.01), ring(10.004, 40.004, 10.006, 40.006)]],
        LON_LAT,
    )
    world.zone(
        "wedge",
        [[[(10.01, 40.0), (10.03, 40.0), (10.02, 40.01), (10.01, 40.0)]]],
        LON_LAT,
    )
    cases = [
        ((10.002, 40.002), ["holed"]),
        ((10.002, 40.002), ["holed"]),
        ((10.004, 40.008), ["holed"]),
        ((10.005, 40.005), []),
        ((10.005, 40.006), ["holed"]),
        ((10.01, 40.005), ["holed"]),
        ((10.01, 40.0), ["holed", "wedge"]),
        ((10.02, 40.01), ["wedge"]),
        ((10.02, 40.005), ["wedge"]),
        ((10.012, 40.009), []),
        ((None, 40.002), []),
    ]
    expected = Counter()
    for park_id, (point, zone_ids) in enumerate(cases):
        world.add("parks", (park_id, None, *point, 15.0 * 2**park_id))
        expected.update(dict.fromkeys(zone_ids, 2**park_id))

    amenities_df = amenities.amenities_per_zone(spark, world.save())

    assert collect_as_dict(amenities_df, "zone_id", "capacity") == pytest.approx(
        dict(expected)
    )


def random_points(rng, count):
    """Generate (lon, lat) points in a town with a dense centre, across the antimeridian and near the North Pole."""
    samplers = [
        lambda: (rng.gauss(-103, 0.03), rng.gauss(22, 0.03)),
        lambda: (rng.gauss(-103, 0.001), rng.gauss(22, 0.001)),
        lambda: ((rng.gauss(0, 0.03) % 360) - 180, rng.gauss(-17, 0.03)),
        lambda: (rng.uniform(-180, 180), 90 - abs(rng.gauss(0, 0.04))),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


def create_points_df(spark, points, id_col):
    return spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)],
        f"{id_col} long, lon double, lat double",
    )


@pytest.mark.parametrize("crowd_size", [2, 10_000], ids=["with crowds", "without"])
@pytest.mark.parametrize("radius_on", ["targets", "sources"])
def test_sum_within_radius_matches_brute_force(spark, crowd_size, radius_on):
    rng = random.Random(4)
    targets = random_points(rng, 200)
    sources = random_points(rng, 300) * 2
    input_dfs = {
        "targets": create_points_df(spark, targets, "id"),
        "sources": create_points_df(spark, sources, "n"),
    }
    input_dfs[radius_on] = input_dfs[radius_on].selectExpr(
        "*", "explode(array(150D, 3000D)) AS radius_m"
    )

    totals_df = sum_within_radius(
        input_dfs["targets"], input_dfs["sources"], ["n"], 3000, crowd_size
    )

    expected = Counter()
    for (target_id, target), (amount, source), radius in product(
        enumerate(targets), enumerate(sources), [150, 3000]
    ):
        if brute.great_circle_m(*target, *source) <= radius:
            expected[target_id, radius] += amount
    assert collect_as_dict(totals_df, ["id", "radius_m"], "n") == dict(expected)


def test_nearest_sites_has_no_distance_limit_and_breaks_ties_by_lowest_id(spark):
    rng = random.Random(5)
    points = [*random_points(rng, 150), (77.0, -22.0), (0.0, -90.0)]
    sites = [
        ("common", n, *point) for n, point in enumerate(random_points(rng, 400) * 2)
    ] + [("rare", 7, 20.0, 50.0)]

    nearest = nearest_sites(
        create_points_df(spark, points, "id"),
        spark.createDataFrame(sites, "kind string, site long, lon double, lat double"),
        "site",
        by="kind",
    ).collect()

    assert len(nearest) == 2 * len(points)
    for row in nearest:
        origin = points[row.id]
        distance_m, site = min(
            (brute.great_circle_m(*origin, *pos), n)
            for kind, n, *pos in sites
            if kind == row.kind
        )
        assert (row.site, row.distance_m) == (site, pytest.approx(distance_m, abs=1e-5))
