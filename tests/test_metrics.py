"""Test the four metric jobs on small rasters with hand-computed expected values."""

import json
import math

import pytest

from landgauge.errors import DataQualityError, NoImageryError, ParameterError
from landgauge.functions.bands import EPOCHS
from landgauge.operators.checks import verify_results
from landgauge.plans import metrics
from tests.support.compare import (
    collect_as_dict,
    collect_sorted_rows,
    read_output_table,
)
from tests.support.world import MERCATOR, feature, feature_collection, rectangle, ring

# Ellipsoidal area of one square Mercator unit at the equator.
EQUATOR_PIXEL_M2 = 0.99330562


def celsius(digital_number):
    return digital_number * 0.00341802 + 149 - 273.15


@pytest.fixture
def winter(world):
    world.zone("zone-z9", rectangle(0, -30, 45, 0))
    world.zone("zone-a2", rectangle(60, -30, 180, 0))
    world.zone("broken", [[ring(0, 0, 9, 9)[:-1]]])
    world.zone("elsewhere", rectangle(9000, 0, 9100, 100), location=2)
    world.scene(1, "2023-12-01T00:00", {(0, 0): 42000, (1, 0): 46000})
    world.scene(2, "2024-02-28T23:59", {(0, 0): (44000, 4), (1, 0): (60000, 8)})
    world.add("scene_pixels", (2, 0, 0, 44000, 4), (99, 0, 0, 60000, 0))
    world.scene(
        3,
        "2024-01-10",
        {
            (2, 0): (50000, 2),
            (3, 0): (50000, 16),
            (4, 0): (0, 0),
            (5, 0): (50000, None),
        },
    )
    world.scene(4, "2024-02-29T00:00", {(0, 0): 60000, (300, -1): 60000})
    world.scene(5, "2023-11-30T23:59", {(0, 0): 60000})
    world.scene(6, "2024-01-10", {(0, 0): 60000}, mission=8)
    world.scene(7, None, {(0, 0): 60000})
    world.scene(8, "2024-01-10", {(0, 0): 60000}, grid="undefined")
    world.scene(9, "2024-01-10", {(0, 0): 60000}, grid="polar")
    return world.save()


def test_temperature_is_weighted_mean_of_clear_pixel_means(spark, winter, output_dir):
    result_df = metrics.temperature(
        spark, winter, year=2024, season="winter", output_dir=output_dir
    )

    expected = celsius((43000 + 0.5 * 46000) / 1.5)
    assert result_df.collect() == [
        (1, "zone-z9", 10, pytest.approx(expected)),
        (1, "zone-a2", 20, None),
    ]
    assert (
        read_output_table(spark, output_dir, "temperature")
        .schema["temperature_c"]
        .metadata["unit"]
        == "degC"
    )
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "invalid_zones")
    ) == [("broken", 1, "open_ring")]
    failed_locations_df = read_output_table(
        spark, output_dir, "temperature_failed_locations"
    )
    assert collect_sorted_rows(failed_locations_df, "location_id", "reason") == [
        (2, "no_imagery")
    ]
    unusable_images_df = read_output_table(spark, output_dir, "unusable_images")
    assert collect_sorted_rows(unusable_images_df, "image_id", "reason") == [
        (8, "unknown_grid"),
        (9, "unsupported_crs"),
    ]


def test_strict_job_fails_without_imagery_and_writes_no_metric(
    spark, winter, output_dir
):
    with pytest.raises(NoImageryError):
        metrics.temperature(
            spark,
            winter,
            year=2024,
            season="summer",
            output_dir=output_dir,
            strict=True,
        )
    with pytest.raises(FileNotFoundError):
        read_output_table(spark, output_dir, "temperature")


def test_geojson_input_returns_one_row_per_feature_in_order_or_raises(
    spark, winter, tmp_path
):
    def run_temperature_job(*features):
        path = tmp_path / "location.geojson"
        path.write_text(json.dumps(feature_collection(features), indent=2))
        return metrics.temperature(
            spark, winter, year=2024, season="winter", location=str(path)
        )

    covered_zone = feature("zone-z9", rectangle(0, -30, 30, 0))
    uncovered_zone = feature("zone-a2", rectangle(900, 0, 990, 90))
    rows = run_temperature_job(covered_zone, uncovered_zone).collect()
    assert rows == [
        (0, "zone-z9", 0, pytest.approx(celsius(43000))),
        (0, "zone-a2", 1, None),
    ]
    with pytest.raises(NoImageryError):
        run_temperature_job(uncovered_zone)
    with pytest.raises(DataQualityError, match="duplicate_id"):
        run_temperature_job(covered_zone, covered_zone)


@pytest.mark.parametrize(
    ("height", "pixels"), [(3, 2), (-1, 3), (10**400, 0)], ids=["3", "negative", "huge"]
)
def test_tree_coverage_counts_distinct_unmasked_pixels_at_or_above_threshold(
    spark, world, height, pixels
):
    world.zone("garden", rectangle(0, -2, 2, 0), MERCATOR)
    world.zone("no tiles", rectangle(500, 0, 510, 10), MERCATOR, location=2)
    world.tile(1, {(0, 0): 2.0, (1, 0): 3.0, (0, 1): None, (1, 1): math.nan})
    world.tile(2, {(0, 0): 5.0, (1, 0): 3.0, (0, 1): 0.0, (1, 1): math.inf})

    result_df = metrics.tree_coverage(spark, world.save(), min_tree_height=height)

    expected = pytest.approx(pixels * EQUATOR_PIXEL_M2, abs=0, rel=1e-7)
    assert collect_as_dict(result_df, "zone_id", "tree_coverage_m2") == {
        "garden": expected
    }


def test_urbanized_area_distinguishes_zero_from_nodata_and_excludes_holes(spark, world):
    world.zone("holed", [[ring(0, -100, 100, 0), ring(25, -75, 75, -25)]])
    world.zone("west half", rectangle(0, -100, 50, 0))
    world.zone("bare", rectangle(100, -100, 200, 0))
    world.zone("no data", rectangle(200, -100, 500, 0))
    world.built((0, 0), {2015: 1000.0, 2020: 4000.0})
    world.built((0, 0), {2020: 4000.0})
    for px, surface in enumerate([0.0, 65535.0, math.nan, None], start=1):
        world.built((px, 0), {2020: surface})

    areas = collect_as_dict(
        metrics.urbanized_area(spark, world.save(), year=2020),
        "zone_id",
        "urbanized_area_m2",
    )

    assert areas == {"holed": 3000.0, "west half": 2000.0, "bare": 0.0, "no data": None}


def test_urbanization_year_is_first_epoch_reaching_threshold(spark, world):
    cases = {
        "exactly a fifth": (lambda epoch: 1999.0 if epoch < 1985 else 2000.0, 1985),
        "falls again": (lambda epoch: 2500.0 if epoch == 1990 else 1000.0, 1990),
        "always": (lambda epoch: 5000.0, 1975),
        "never": (lambda epoch: 1999.0, None),
        "masked at first": (lambda epoch: None if epoch == 1975 else 3000.0, 1980),
        "only projected": (lambda epoch: 9000.0 if epoch == 2030 else 0.0, None),
    }
    for py, (zone_id, (get_surface, _)) in enumerate(cases.items()):
        world.zone(zone_id, rectangle(0, -100 * (py + 1), 100, -100 * py))
        world.built((0, py), {epoch: get_surface(epoch) for epoch in (*EPOCHS, 2030)})
    world.zone("mostly unobserved", rectangle(0, -300, 300, -200))

    years = collect_as_dict(
        metrics.urbanization_year(spark, world.save()), "zone_id", "urbanization_year"
    )

    assert years == {zone_id: year for zone_id, (_, year) in cases.items()} | {
        "mostly unobserved": None
    }


@pytest.mark.parametrize(
    ("name", "parameters"),
    [
        ("night_lights", {}),
        ("temperature", {}),
        ("temperature", {"year": 2021, "season": "summer"}),
        ("temperature", {"year": 2024, "season": "Summer"}),
        ("temperature", {"year": "2024", "season": "summer"}),
        ("temperature", {"year": 2024, "season": "summer", "mission": 8}),
        ("tree_coverage", {}),
        ("tree_coverage", {"min_tree_height": None}),
        ("tree_coverage", {"min_tree_height": 3.0}),
        ("tree_coverage", {"min_tree_height": True}),
        ("urbanized_area", {"year": 2030}),
        ("urbanization_year", {"year": 2020}),
    ],
)
def test_rejects_invalid_parameters_before_reading_data(name, parameters):
    with pytest.raises(ParameterError):
        metrics.run_metric(None, "nowhere", name, parameters)


@pytest.mark.parametrize(
    "rows",
    [
        [("a", 1985.0)],
        [("a", 1985.0), ("b", None), ("c", None)],
        [("a", 1985.0), ("b", None), ("b", None)],
        [("0", 1985.0), ("1", None)],
        [("a", math.inf), ("b", None)],
        [("a", 1985.5), ("b", None)],
        [("a", 2030.0), ("b", None)],
        [("a", True), ("b", None)],
    ],
    ids=[
        "missing",
        "extra",
        "repeated",
        "positional",
        "infinite",
        "fraction",
        "no epoch",
        "boolean",
    ],
)
def test_rejects_invalid_results(spark, rows):
    zones_df = spark.createDataFrame([("a",), ("b",)], "zone_id string")
    with pytest.raises(DataQualityError):
        verify_results(
            spark.createDataFrame(rows, ["zone_id", "value"]),
            zones_df,
            ["zone_id"],
            "value",
            epochs="true",
        )
