"""Test validation of returned result tables. The invalid runs are synthetic test data."""

import math

import pytest

from landgauge.errors import DataQualityError
from landgauge.plans import reductions
from tests.support.compare import (
    collect_as_dict,
    collect_sorted_rows,
    read_output_table,
)

CHECKS = [
    reductions.check_result_ids,
    reductions.check_epochs,
    reductions.check_result_values,
]


def add_run(world, run_no, zone_values, column="urbanization_year", location=1):
    for position, (zone_id, value) in enumerate(zone_values):
        world.add(
            "reductions",
            (
                location,
                "urbanization_year",
                run_no,
                3 * position,
                zone_id,
                column,
                value,
            ),
        )


@pytest.fixture
def sound(world):
    world.zone("z", None)
    world.zone("a", None)
    add_run(world, 1, [("z", 1985.0), ("a", math.nan)])
    return world


@pytest.fixture
def mixed(sound):
    add_run(sound, 2, [("a", 1985.5), ("z", None)], column="Urbanization_Year")
    add_run(sound, 3, [("z", 2030.0), ("a", -math.inf)])
    add_run(sound, 4, [("z", None)])
    add_run(sound, 5, [("z", None), ("z", None)])
    add_run(
        sound, 6, [("a", None), ("a", None), (None, None), (None, None)], location=9
    )
    return sound.save()


def test_reports_missing_duplicate_and_extra_ids(spark, mixed):
    assert collect_sorted_rows(
        reductions.check_result_ids(spark, mixed),
        "run_no",
        "zone_id",
        "problem",
        "row_count",
    ) == [
        (4, "a", "missing", 0),
        (5, "a", "missing", 0),
        (5, "z", "duplicate", 2),
        (6, None, "extra", 2),
        (6, "a", "duplicate", 2),
        (6, "a", "extra", 2),
    ]


def test_converts_only_exact_epochs_to_years(spark, mixed):
    rows = (
        reductions.check_epochs(spark, mixed)
        .filter("run_no <= 3")
        .orderBy("run_no", "row_pos")
        .collect()
    )
    assert [row.verdict for row in rows] == [
        "ok",
        "missing",
        "invalid",
        "missing",
        "invalid",
        "invalid",
    ]
    assert [row.urbanization_year for row in rows] == [1985, *[None] * 5]


def test_checks_column_name_row_order_and_infinite_values(spark, mixed):
    assert {
        row.run_no: row[3:]
        for row in reductions.check_result_values(spark, mixed).collect()
    } == {
        1: (0, 0, True, True),
        2: (2, 0, False, False),
        3: (0, 1, True, False),
        **dict.fromkeys([4, 5, 6], (0, 0, False, False)),
    }


def test_aligns_values_by_zone_id_and_quarantines_entire_invalid_runs(
    spark, mixed, output_dir
):
    aligned_df = reductions.align_to_zones(spark, mixed, output_dir=output_dir)

    assert collect_sorted_rows(
        aligned_df, "run_no", "out_pos", "zone_id", "metric_value"
    ) == [
        (1, 0, "z", 1985.0),
        (1, 1, "a", None),
        (2, 0, "z", None),
        (2, 1, "a", 1985.5),
    ]
    rejected_counts_df = (
        read_output_table(spark, output_dir, "refused_runs").groupBy("run_no").count()
    )
    assert collect_as_dict(rejected_counts_df, "run_no", "count") == {
        3: 2,
        4: 1,
        5: 2,
        6: 4,
    }


@pytest.mark.parametrize("check", CHECKS)
def test_strict_checks_raise_on_invalid_runs(spark, mixed, check):
    with pytest.raises(DataQualityError):
        check(spark, mixed, strict=True)


@pytest.mark.parametrize("check", CHECKS)
def test_strict_checks_accept_valid_runs(spark, sound, check):
    check(spark, sound.save(), strict=True)
