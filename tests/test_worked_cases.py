"""Check each analysis against hand-computed values on a small synthetic dataset with ties, nulls and exact thresholds.

Zones A, B and C are adjacent on the first row of thermal pixels, and D is outside all imagery::

    x in metres      0     30     60     90  105  120    150    180
    zone             |      A      |     B    | C |
    summer 2024      |  1   |  3   |  4   |   7   |      |  1   |     in steps of 1000 above digital number 44000
    built in 2020    |         2000         |         1000          pixels of 100 m
"""

import math
from datetime import date

import pytest

from landgauge.jobs import discover_jobs
from tests.support.compare import collect_sorted_rows
from tests.support.world import MERCATOR, ArchiveBuilder, rectangle, parse_utc

STEP = 3.41802
TREE = 0.99330562
Z = 1 / math.sqrt(38)
JULY_1 = date(2024, 7, 1)
JULY_17 = date(2024, 7, 17)
AUGUST_31 = date(2024, 8, 31)


def c(steps):
    return 26.24288 + STEP * steps


@pytest.fixture(scope="module")
def hamlet(spark, tmp_path_factory):
    archive = ArchiveBuilder(tmp_path_factory.mktemp("hamlet"))
    format_properties = (
        '{{"layer": "block", "region": {}, "municipality": "{}"}}'.format
    )
    archive.zone(
        "A",
        rectangle(0, -30, 60, 0),
        residents=100,
        properties=format_properties('"N"', "X"),
    )
    archive.zone(
        "B",
        rectangle(60, -30, 105, 0),
        residents=300,
        properties=format_properties('"N"', "Y"),
    )
    archive.zone(
        "C",
        rectangle(105, -30, 120, 0),
        residents=100,
        properties=format_properties(7, "Y"),
    )
    archive.zone(
        "D",
        rectangle(9000, -100, 9150, 0),
        location=2,
        residents=30,
        properties="{cut off",
    )
    archive.zone("invalid", rectangle(-500, 0, -500, 500), residents=5)

    def add_scene(image_id, acquired_date, steps_by_px, mission=9, extra_pixels=()):
        pixels = {(px, 0): 44000 + 1000 * step for px, step in steps_by_px.items()}
        archive.scene(image_id, acquired_date, pixels | dict(extra_pixels), mission)

    add_scene(1, "2024-07-01", {0: 0, 1: 3, 2: 4, 3: 7, 5: 1})
    add_scene(
        2,
        "2024-07-17",
        {0: 2, 3: 7},
        extra_pixels={(1, 0): (53000, 24), (2, 0): (0, 8), (5, 0): (53000, 2)},
    )
    add_scene(3, "2023-07-01", {0: 1})
    add_scene(4, "2022-07-01", {0: 3})
    add_scene(5, "2024-08-31", {0: 6})
    add_scene(6, "2024-07-09", {0: 4, 1: 2}, mission=8)
    archive.tile(11, {(1, 1): 3.0}, grid="wm2")
    archive.tile(
        12, {(1, 1): 9.0, (5, 0): 0.0, (6, 0): math.nan, (80, 0): 4.0, (-1, 0): 6.0}
    )
    archive.built(
        (0, 0), {2010: 0.0, 2015: 1000.0, 2020: 2000.0, 2025: 65535.0, 2030: 9000.0}
    )
    archive.built((1, 0), {2015: 4000.0, 2020: 1000.0, 2025: 3000.0})
    archive.built((5, 5), {2030: 9000.0})
    archive.built((7, 7), {2020: 0.0, 2025: 2000.0})
    for table in ("scene_pixels", "canopy_pixels", "built_pixels"):
        archive.add(table, *archive.pending[table][::2])
    archive.add(
        "establishments",
        (1, parse_utc("2025-01-01"), None, "464111", "0 a 5 personas", 0.0, 0.0),
    )
    archive.add(
        "establishments",
        (2, parse_utc("2025-01-01"), None, "713941", "unknown", 0.0, 0.0),
    )
    archive.add(
        "parks",
        (1, None, 0.0, 0.0, 1500.0),
        (2, None, 50.0, 50.0, 1.0),
        (3, None, None, 0.0, 1.0),
    )
    return archive.save()


# Maps each job name to a filter condition and the expected rows in sorted order.
CASES = {
    "total_bounds": (
        "true",
        [
            (1, 3, 0, -30 / 127573.29, 120 / 96486.28, 0),
            (2, 1, 9000 / 96486.28, -100 / 127573.29, 9150 / 96486.28, 0),
        ],
    ),
    "count_scenes": (
        "season_year = 2024 AND season = 'summer'",
        [
            (
                location_id,
                collection,
                2024,
                "summer",
                date(2024, 6, 1),
                AUGUST_31,
                scene_count,
            )
            for location_id, collection, scene_count in [
                (1, "thermal_8", 1),
                (1, "thermal_9", 2),
                (2, "thermal_8", 0),
                (2, "thermal_9", 0),
            ]
        ],
    ),
    "first_grid": (
        "true",
        [(1, 2, 2, 11, "wm2", MERCATOR, 2.0), (2, 0, 0, None, None, None, None)],
    ),
    "first_grid_mosaic": (
        "true",
        [(1, "wm2", 1, 1, 3.0, 1), (1, "wm2", 40, 0, 4.0, 1)],
    ),
    "scene_quality": (
        "image_id <= 2",
        [(1, 5, 0, 0, 0, 0, 5, c(3)), (2, 5, 1, 1, 1, 1, 2, c(4.5))],
    ),
    "clip_to_zones": (
        "true",
        [
            (1, 0, 0, 1, c(1)),
            (1, 1, 0, 1, c(3)),
            (1, 2, 0, 1, c(4)),
            (1, 3, 0, 2, c(7)),
        ],
    ),
    "downsample_mean": ("true", [(0, 0, c(3.1), 0.3), (1, 0, c(3.4), 0.15)]),
    "stack_epochs": (
        "true",
        [
            (0, 0, *[None] * 7, 0, 1000, 2000, None),
            (1, 0, *[None] * 8, 4000, 1000, 3000),
            (7, 7, *[None] * 9, 0, 2000),
        ],
    ),
    "canopy_pyramid": (
        "factor IN (4, 256)",
        [
            *(
                (4, -1, 0, 1, 6, 6),
                (4, 0, 0, 4, 4.5, 9),
                (4, 1, 0, 1, 0, 0),
                (4, 20, 0, 1, 4, 4),
            ),
            *((256, -1, 0, 1, 6, 6), (256, 0, 0, 6, 22 / 6, 9)),
        ],
    ),
    "median_composite": (
        "acquired_year = 2024 AND px IN (0, 1, 3)",
        [
            (2024, 0, 0, 4, c(3), c(6), AUGUST_31),
            (2024, 1, 0, 2, c(2.5), c(3), JULY_1),
            (2024, 3, 0, 2, c(7), c(7), JULY_1),
        ],
    ),
    "focal_heat_anomaly": (
        "true",
        [
            (0, 0, c(1), 3, c(14 / 3), False),
            (1, 0, c(3), 3, c(4), False),
            (2, 0, c(4), 4, c(3), True),
            (3, 0, c(7), 4, c(2.25), True),
            (5, 0, c(1), 2, c(5.5), False),
        ],
    ),
    "mission_agreement": (
        "season = 'summer' AND season_year IN (2023, 2024)",
        [
            (2023, "summer", 0, None, None, None),
            (2024, "summer", 2, c(3), c(2), STEP * math.sqrt(5)),
        ],
    ),
    "indicator_rollup": (
        "group_depth < 3 OR municipality = 'X'",
        [
            (1, None, None, None, 1, 15000, 0, None, None),
            (1, "block", None, None, 3, 3600, 5 * TREE, 660, c(3.75)),
            (2, None, None, None, 1, 15000, 0, None, None),
            (2, "block", None, None, 1, 450, 0, 45, c(7)),
            (2, "block", "N", None, 2, 3150, 5 * TREE, 615, c(23 / 7)),
            (3, "block", "N", "X", 1, 1800, 4 * TREE, 360, c(2)),
        ],
    ),
    "zone_data_completeness": (
        "true",
        [
            ("A", 1, 5 * TREE / 1800, 1, 3),
            ("B", 1, TREE / 1350, 1, 4),
            ("C", 1, 0, 1, 3),
            ("D", 0, 0, 0, 0),
        ],
    ),
    "zonal_temperature_stats": (
        "true",
        [
            ("A", 2, c(1), c(3), c(2), STEP, c(1)),
            ("B", 2, c(4), c(7), c(5), STEP * math.sqrt(2), c(4)),
            ("C", 1, c(7), c(7), c(7), 0, c(7)),
            ("D", 0, None, None, None, None, None),
        ],
    ),
    "temperature_anomalies": (
        "zone_id != 'C'",
        [
            ("A", 2022, "summer", c(3), c(1.5), 1.5 * STEP, None),
            ("A", 2023, "summer", c(1), c(2.5), -1.5 * STEP, c(3)),
            ("A", 2024, "summer", c(2), c(2), 0, c(1)),
            ("B", 2024, "summer", c(5), None, None, None),
        ],
    ),
    "temperature_trends": ("true", [("A", 3, 1, -0.5 * STEP)]),
    "urban_heat_island": (
        "true",
        [(1, 3, 1, c(8 / 3), c(7), -13 / 3 * STEP), (2, 0, 0, None, None, None)],
    ),
    "temperature_hot_spots": (
        "true",
        [
            ("A", 1, -8 * Z, Z, -8 / 38, "LH"),
            ("B", 2, Z, -Z / 2, -0.5 / 38, "HL"),
            ("C", 1, 7 * Z, Z, 7 / 38, "HH"),
        ],
    ),
    "heat_exposure": (
        "season_year >= 2023 AND location_id = 1",
        [
            (1, 2023, 500, 100, 0, c(1)),
            (1, 2024, 500, 500, 400, c(4.8)),
            (1, 2025, 500, 0, 0, None),
        ],
    ),
    "planting_priority": (
        "true",
        [
            (1, 1, "C", c(7), 0, 100),
            (1, 2, "B", c(5), TREE / 1350, 300),
            (1, 3, "A", c(2), 4 * TREE / 1800, 100),
        ],
    ),
    "park_cooling": (
        "true",
        [(1, 3, 2, c(8 / 3), c(4), 4 / 3 * STEP), (2, 0, 0, None, None, None)],
    ),
    "tree_equity": ("true", [(1, 500, TREE / 100, 0.64), (2, 30, 0, None)]),
    "zonal_sum_by_epoch": (
        "zone_id = 'A' AND epoch_year >= 2010",
        [
            ("A", 2010, 0, 0, None),
            ("A", 2015, 180, 0.1, None),
            ("A", 2020, 360, 0.2, 2),
            ("A", 2025, None, None, None),
        ],
    ),
    "urbanization_cohorts": (
        "true",
        [
            (1, None, 1, 1350, 300, TREE / 1350, c(5)),
            (1, 2015, 1, 450, 100, 0, c(7)),
            (1, 2020, 1, 1800, 100, 4 * TREE / 1800, c(2)),
            (2, None, 1, 15000, 30, 0, None),
        ],
    ),
    "built_transitions": (
        "epoch_year IN (1980, 2020, 2025)",
        [
            (1980, "unknown", "unknown", 3),
            *(
                (2020, "sparse", "urban", 1),
                (2020, "unknown", "unbuilt", 1),
                (2020, "urban", "sparse", 1),
            ),
            *(
                (2025, "sparse", "urban", 1),
                (2025, "unbuilt", "urban", 1),
                (2025, "urban", "unknown", 1),
            ),
        ],
    ),
    "urban_expansion_types": (
        "true",
        [
            (2020, 0, 0, 1, "extension"),
            (2025, 1, 0, 1, "extension"),
            (2025, 7, 7, 0, "leapfrog"),
        ],
    ),
    "population_grid": (
        "true",
        [(0, 0, 6500 / 17, 2), (1, 0, 2000 / 17, 2), (90, 0, 20, 1), (91, 0, 10, 1)],
    ),
    "zone_residents": (
        "zone_id IN ('A', 'D')",
        [("A", 100, 1170 / 17, 1170 / 17 / 0.0018), ("D", 30, 25, 25 / 0.015)],
    ),
    "amenity_parameters": (
        "amenity_id <= 2",
        [
            ("recreativo_club", 2, 2000, 0.05, 24),
            ("recreativo_otro", 2, 3000, 0.02, 36),
            *(("recreativo_parque", park_id, 3000, 0.05, 36) for park_id in (1, 2)),
            ("salud_farmacia", 1, 1000, 0.05, 12),
        ],
    ),
    # The pharmacy serves 360 of the 500 residents and the park 100. The club is in two categories with unknown capacity.
    "amenity_access_score": (
        "true",
        [("A", 0.046, 4), ("B", 0.046, 4), ("C", 0.046, 4), ("D", 0, 0)],
    ),
    "amenity_heat": (
        "category = 'recreativo_parque'",
        [
            ("recreativo_parque", 1, 3, c(8 / 3), c(4)),
            ("recreativo_parque", 2, 0, None, None),
        ],
    ),
    "zone_pixel_purity": (
        "zone_id = 'A' OR zone_id = 'B' AND grid_id = 'ea30'",
        [
            ("A", "ea100", 1, 0, 0.18, 1),
            ("A", "ea30", 2, 2, 1, 2),
            ("B", "ea30", 2, 1, 5 / 6, 1.8),
        ],
    ),
    "observation_gaps": (
        "true",
        [
            ("A", 6, date(2022, 7, 1), AUGUST_31, 366),
            ("B", 1, JULY_1, JULY_1, None),
            ("C", 2, JULY_1, JULY_17, 16),
            ("D", 0, None, None, None),
        ],
    ),
    "tile_agreement": ("true", [(11, 1, 0, -6, 6), (12, 1, 0, 6, 6)]),
}


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_values(spark, hamlet, name):
    condition, expected = CASES[name]
    assert collect_sorted_rows(
        discover_jobs()[name](spark, hamlet).filter(condition)
    ) == list(map(pytest.approx, expected))


def test_tree_equity_gini_is_null_when_canopy_overlap_is_negligible(spark, world):
    world.zone("beside the trees", rectangle(-9, -60, 5e-10, 0), MERCATOR, residents=10)
    world.zone("bare", rectangle(-30, -60, -20, 0), MERCATOR, residents=10)
    world.tile(1, {(0, py): 9.0 for py in range(60)})
    assert collect_sorted_rows(discover_jobs()["tree_equity"](spark, world.save())) == [
        (1, 20, 0.0, None)
    ]
