"""Tests for the amenity catalog. All establishments are synthetic."""

import math

import pytest

from landgauge.operators.amenities import CATEGORIES
from landgauge.plans import amenities
from tests.support.compare import collect_as_dict
from tests.support.world import parse_utc


def test_importance_weights_are_not_normalised():
    assert sum(category.importance for category in CATEGORIES) == pytest.approx(1.15)


def test_capacity_uses_latest_activity_code_and_exact_bracket_label(spark, world):
    establishments = [
        (1, "2023-01-01", "622111", "0 a 5 personas"),
        (1, "2024-01-01", "713943", "6 a 10 personas"),
        (2, "2024-01-01", "713991", "251 y más personas"),
        (3, "2024-01-01", "621", "0 A 5 PERSONAS"),
        (4, "2024-01-01", " 622111", "0 a 5 personas"),
        (5, "2024-01-01", None, None),
    ]
    for establishment_id, date, code, bracket in establishments * 2:
        world.add(
            "establishments",
            (establishment_id, parse_utc(date), None, code, bracket, None, None),
        )
    world.add(
        "parks",
        (1, None, None, None, 300.0),
        (2, None, None, None, math.nan),
        (3, None, None, None, -1.0),
    )

    capacities = collect_as_dict(
        amenities.amenity_capacity(spark, world.save()),
        ["category", "amenity_id"],
        "capacity",
    )

    assert capacities == {
        ("recreativo_club", 1): 8 * 50,
        ("recreativo_otro", 1): pytest.approx(8 * 200 / 7),
        ("recreativo_otro", 2): pytest.approx(500 * 200 / 7),
        ("salud_consultorio", 3): None,
        ("recreativo_parque", 1): pytest.approx(20),
        ("recreativo_parque", 2): None,
        ("recreativo_parque", 3): None,
    }


def test_suppressed_population_count_yields_null_demand(spark, world):
    world.add("population", ("block", 100, None, 5, 6, 7, 8, 9, 60))
    demand = collect_as_dict(
        amenities.amenity_demand(spark, world.save()), "category", "demand"
    )
    assert len(demand) == 13
    assert (
        demand["educacion_guarderia"],
        demand["educacion_preescolar"],
        demand["recreativo_club"],
    ) == (None, 5, 67)
