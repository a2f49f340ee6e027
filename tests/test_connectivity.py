"""Tests for patches, regions, adjacency and gap filling against brute-force graph searches."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest

from landgauge.functions.geometry import POLYGONS_TYPE
from landgauge.operators.adjacency import aggregate_neighbours
from landgauge.operators.components import connected_components, label_patches
from landgauge.operators.ordering import with_running_total
from landgauge.operators.wavefront import grow_from_seeds
from landgauge.operators.zones import inspect_zones
from landgauge.plans import heat, scenes, trees, urban
from tests.support import brute
from tests.support.compare import (
    collect_as_dict,
    collect_sorted_rows,
    run_reference_sql,
    read_output_table,
)
from tests.support.world import rectangle


def rows(query_name, data_dir):
    return run_reference_sql(query_name, data_dir).to_pylist()


def collect_by_anchor(patches, *group_columns):
    key_columns = [*group_columns, "anchor_px", "anchor_py"]
    return {
        tuple(row[name] for name in key_columns): row[len(key_columns) :]
        for row in patches.collect()
    }


def assert_close(actual, expected):
    assert actual.keys() == expected.keys()
    assert all(tuple(actual[key]) == pytest.approx(expected[key]) for key in expected)


@pytest.fixture
def no_single_task(data_dir, town_dir, monkeypatch):
    """Force the large-input code path for the town dataset: use many tiles and disable the single-task fast path."""
    if data_dir == town_dir:
        monkeypatch.setattr(connected_components, "__defaults__", (0,))
        monkeypatch.setattr(label_patches, "__defaults__", ((), False, 8))
        monkeypatch.setattr(grow_from_seeds, "__defaults__", ((), 8, 0))


@pytest.fixture(scope="module")
def built(data_dir):
    surfaces_by_epoch = defaultdict(dict)
    for row in rows("built", data_dir):
        surfaces_by_epoch[row["epoch_year"]][row["px"], row["py"]] = row[
            "built_surface"
        ]
    return surfaces_by_epoch


def urban_patches(surfaces):
    return brute.patches(
        [pixel for pixel, surface in surfaces.items() if surface >= 2000]
    )


@pytest.mark.parametrize("max_links_per_task", [0, 40, 10_000])
def test_connected_components_are_independent_of_contraction_threshold(
    spark, max_links_per_task
):
    rng = random.Random(1)
    chain = rng.sample(range(-60, 0), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(400, 440)),
        (7, 7),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)

    edges_df = spark.createDataFrame(
        [([a], [b]) for a, b in edges], "a array<bigint>, b array<bigint>"
    )
    actual = connected_components(edges_df, max_links_per_task).selectExpr(
        "node[0] AS node", "component[0] AS least"
    )

    expected = {
        node: min(component)
        for component in brute.groups(neighbours, neighbours.get)
        for node in component
    }
    assert collect_as_dict(actual, "node", "least") == expected


@pytest.mark.parametrize("through_corners", [False, True])
def test_labels_patches_across_tile_boundaries(spark, through_corners):
    rng = random.Random(2)
    density = 0.4 if through_corners else 0.58
    layers = {
        n: {
            (x, y)
            for x in range(-20, 20)
            for y in range(-20, 20)
            if rng.random() < density
        }
        for n in (1, 2)
    }
    pixels = spark.createDataFrame(
        [(n, *pixel) for n in layers for pixel in layers[n]],
        "layer int, px long, py long",
    )

    labelled = label_patches(pixels, ["layer"], through_corners, tile_size=8)

    expected = {
        (
            layer,
            *pixel,
            *anchor,
            sum(neighbour not in layers[layer] for neighbour in brute.around(pixel)),
        )
        for layer in layers
        for anchor, members in brute.patches(
            layers[layer], brute.SIDE_OFFSETS + brute.CORNER_OFFSETS * through_corners
        ).items()
        for pixel in members
    }
    assert sorted(labelled.collect()) == sorted(expected)


@pytest.mark.parametrize(
    "max_pixels_per_task", [0, 10_000], ids=["in tiles", "at once"]
)
def test_fills_gaps_along_winding_paths(spark, max_pixels_per_task):
    rng = random.Random(3)
    coords = [
        (x, y) for x in range(-18, 18) for y in range(-18, 18) if rng.random() < 0.65
    ]
    values = dict.fromkeys([*coords, (10**9, -(10**9))]) | {
        pixel: rng.uniform(0, 40) for pixel in rng.sample(coords, 3)
    }
    pixels = spark.createDataFrame(
        [(*pixel, value) for pixel, value in values.items()],
        "px long, py long, t double",
    )

    filled = grow_from_seeds(
        pixels, "t", tile_size=8, max_pixels_per_task=max_pixels_per_task
    )

    expected = brute.fill(values)
    assert max(step or 0 for _, step in expected.values()) > 20
    assert_close(
        {(row.px, row.py): (row.t, row.step) for row in filled.collect()}, expected
    )


@pytest.mark.parametrize("max_paired_zones", [2, 5, 1000])
def test_counts_neighbours_once_with_duplicate_geometries_and_shared_vertices(
    spark, max_paired_zones
):
    shapes = [
        rectangle(float(x), float(y), x + 1.0, y + 1.0)
        for x in range(4)
        for y in range(3)
    ]
    shapes += [rectangle(1.0, 1.0, 2.0, 2.0)] * 7 + [rectangle(50.0, 50.0, 51.0, 51.0)]
    shapes += [
        [[[(-0.0, 0.0), (-9.0, float(n)), (-9.0, n + 1.0), (-0.0, 0.0)]]]
        for n in range(9)
    ]
    zone_rows = [
        (key, 1, "EPSG:6933", shape, 2.0**key) for key, shape in enumerate(shapes)
    ]
    zone_rows += [
        (98, 2, "EPSG:6933", shapes[0], 0.5),
        (99, 1, "EPSG:3857", shapes[0], 0.5),
    ]
    schema = f"zone_key long, location_id long, crs string, polygons {POLYGONS_TYPE}, t double"
    zones = spark.createDataFrame(zone_rows, schema)

    totals = aggregate_neighbours(zones, "t", max_paired_zones)

    vertices = [set(shape[0][0]) for shape in shapes]
    adjacency = {
        a: [b for b in range(len(shapes)) if a != b and vertices[a] & vertices[b]]
        for a in range(len(shapes))
    }
    assert sorted(totals.collect()) == [
        (a, len(bs), sum(2.0**b for b in bs)) for a, bs in adjacency.items() if bs
    ]


def test_running_totals_carry_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(300).selectExpr(
        "if(id < 290, 'large', 'small') AS team", "-id AS rank", "id AS amount"
    )

    totals = with_running_total(df, ["team"], ["rank"], "amount").collect()

    for row in totals:
        amounts = range(290) if row.team == "large" else range(290, 300)
        assert (row.total_before, row.group_total) == (
            sum(n for n in amounts if n > row.amount),
            sum(amounts),
        )


def test_urban_patches_match_brute_force(spark, data_dir, built, no_single_task):
    expected = {
        anchor: (
            len(members),
            sum(built[2020][pixel] for pixel in members),
            sum(
                built[2020].get(neighbour, 0) < 2000
                for pixel in members
                for neighbour in brute.around(pixel)
            ),
        )
        for anchor, members in urban_patches(built[2020]).items()
    }
    assert_close(collect_by_anchor(urban.urban_patches(spark, data_dir)), expected)


def border_rings(members):
    """Trace the boundary between a patch and each 4-connected background region, keeping the patch on the left."""
    x_range, y_range = (
        range(min(axis) - 1, max(axis) + 2) for axis in zip(*members, strict=True)
    )
    rings, members = [], set(members)
    for region in brute.patches(set(product(x_range, y_range)) - members).values():
        successor = {}
        for x, y in region:
            corners = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
            adjacent = [(x, y - 1), (x + 1, y), (x, y + 1), (x - 1, y)]
            successor |= dict(
                edge
                for edge, pixel in zip(pairwise(corners), adjacent, strict=True)
                if pixel in members
            )
        path = [min(successor, key=lambda vertex: vertex[::-1])]
        for _ in successor:
            path.append(successor[path[-1]])
        turns = [
            cur
            for prev, cur in pairwise(path)
            if prev[0] != successor[cur][0] and prev[1] != successor[cur][1]
        ]
        rings.append([path[0], *turns])
    return sorted(rings, key=lambda ring: ring[0][::-1])


def test_footprints_match_patch_boundaries_and_form_valid_zones(
    spark, world, output_dir
):
    rng = random.Random(4)
    surfaces = {
        pixel: rng.choice([1999.0, 2000.0, 9000.0])
        for pixel in product(range(-12, 12), repeat=2)
    }
    for pixel, surface in surfaces.items():
        world.built(pixel, {2020: surface})

    vertices = urban.urban_footprint_polygons(
        spark, world.save(), output_dir=output_dir
    )

    patches = urban_patches(surfaces)
    assert collect_sorted_rows(vertices) == sorted(
        (*anchor, ring_no, vertex_no, 100.0 * x, -100.0 * y)
        for anchor, members in patches.items()
        for ring_no, ring in enumerate(border_rings(members))
        for vertex_no, (x, y) in enumerate(ring)
    )
    zones = inspect_zones(read_output_table(spark, output_dir, "zones"))
    assert collect_sorted_rows(zones, "area_m2", "reason") == sorted(
        (1e4 * len(members), None) for members in patches.values()
    )


def test_patch_mergers_match_brute_force(spark, data_dir, built, no_single_task):
    expected = {}
    for epoch in range(1980, 2026, 5):
        previous = {
            pixel: anchor
            for anchor, members in urban_patches(built[epoch - 5]).items()
            for pixel in members
        }
        for anchor, members in urban_patches(built[epoch]).items():
            parents = [previous[pixel] for pixel in members if pixel in previous]
            origin = ["new", "continued", "merged"][min(len(set(parents)), 2)]
            expected[epoch, *anchor] = (
                len(members),
                len(set(parents)),
                len(parents),
                origin,
            )
    assert (
        collect_by_anchor(urban.urban_patch_mergers(spark, data_dir), "epoch_year")
        == expected
    )


def test_distance_to_urban_matches_brute_force(spark, data_dir, built, no_single_task):
    steps = brute.fill(
        {
            pixel: 1 if surface >= 2000 else None
            for pixel, surface in built[2020].items()
        }
    )
    actual = collect_as_dict(
        urban.distance_to_urban(spark, data_dir), ["px", "py"], "step_count"
    )
    assert actual == {pixel: step for pixel, (_, step) in steps.items()}


def test_canopy_patches_match_brute_force(spark, data_dir, no_single_task):
    pixels = {
        (row["px"], row["py"]): row
        for row in rows("mosaic", data_dir)
        if row["height_m"] >= 3
    }
    expected = {
        anchor: (
            len(members),
            sum(pixels[pixel]["pixel_m2"] for pixel in members),
            max(pixels[pixel]["height_m"] for pixel in members),
        )
        for anchor, members in brute.patches(
            pixels, brute.SIDE_OFFSETS + brute.CORNER_OFFSETS
        ).items()
    }
    assert_close(collect_by_anchor(trees.canopy_patches(spark, data_dir)), expected)


def test_filled_composites_match_brute_force(spark, data_dir, no_single_task):
    seasons = defaultdict(dict)
    for row in rows("aligned_pixels", data_dir):
        if row["collection_name"] == "thermal_9" and row["season"]:
            seasons[row["season_year"], row["season"]][row["px"], row["py"]] = None
    for row in rows("composites", data_dir):
        seasons[row["season_year"], row["season"]][row["px"], row["py"]] = row[
            "temperature_c"
        ]

    filled = {
        row[:4]: row[4:]
        for row in scenes.fill_composite_gaps(spark, data_dir).collect()
    }

    assert_close(
        filled,
        {
            (*key, *pixel): value
            for key in seasons
            for pixel, value in brute.fill(seasons[key]).items()
        },
    )


def test_hot_regions_match_brute_force(spark, data_dir, no_single_task):
    hot_zones = {
        row["zone_id"]: row
        for row in rows("zone_indicators", data_dir)
        if (row["temperature_c"] or 0) >= 38
    }
    zone_order = {
        row["zone_id"]: row["zone_ord"] for row in rows("valid_zones", data_dir)
    }
    vertices = defaultdict(set)
    for row in rows("vertices", data_dir):
        if row["zone_id"] in hot_zones:
            vertices[row["zone_id"]].add(
                (
                    hot_zones[row["zone_id"]]["location_id"],
                    row["crs"],
                    row["x"],
                    row["y"],
                )
            )
    expected = {}
    for zone_ids in brute.groups(
        hot_zones, lambda a: [b for b in hot_zones if vertices[a] & vertices[b]]
    ):
        members = [hot_zones[zone_id] for zone_id in zone_ids]
        residents = [
            zone["residents"] for zone in members if zone["residents"] is not None
        ]
        expected[min(zone_ids, key=zone_order.get), members[0]["location_id"]] = (
            len(members),
            sum(zone["area_m2"] for zone in members),
            max(zone["temperature_c"] for zone in members),
            sum(residents) if residents else None,
        )

    assert_close(
        {row[:2]: row[2:] for row in heat.hot_zone_regions(spark, data_dir).collect()},
        expected,
    )
