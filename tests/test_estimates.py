"""Test approximate aggregates against their error bounds, and models against NumPy or held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from landgauge.errors import DataQualityError
from landgauge.operators.clustering import with_clusters
from landgauge.plans import models, scenes, trees
from tests.support.compare import (
    collect_as_dict,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.support.world import rectangle

PROFILE_FEATURES = ["temperature_c", "tree_share", "built_share"]


def run_reference_sql_as_pandas(query_name, data_dir):
    return run_reference_sql(query_name, data_dir).to_pandas()


@pytest.fixture(scope="module")
def observations(data_dir):
    return run_reference_sql_as_pandas("observations", data_dir).assign(
        day=lambda pdf: pd.to_datetime(pdf.acquired_on)
    )


@pytest.fixture(scope="module")
def profiles(data_dir):
    return run_reference_sql_as_pandas("zone_indicators", data_dir).dropna(
        subset=PROFILE_FEATURES
    )


def assert_quantile(estimate, values, quantile, rank_error):
    sorted_values, n = np.sort(values), len(values)
    low, high = np.clip(
        [
            math.floor((quantile - rank_error) * n),
            math.ceil((quantile + rank_error) * n) + 1,
        ],
        1,
        n,
    )
    assert sorted_values[low - 1] - 1e-9 <= estimate <= sorted_values[high - 1] + 1e-9


def least_squares(target, *features):
    design_matrix = np.column_stack([np.ones(len(target)), *features])
    coefficients = np.linalg.lstsq(design_matrix, target)[0]
    return *coefficients, math.sqrt(
        np.mean((target - design_matrix @ coefficients) ** 2)
    )


def test_temperature_quantiles_are_within_rank_error(spark, data_dir, observations):
    month_start = observations.day.dt.strftime("%Y-%m-01")
    monthly_temperatures = dict(
        list(observations.groupby(["collection_name", month_start]).temperature_c)
    )
    rows = scenes.approx_temperature_quantiles(spark, data_dir).collect()
    assert len(rows) == len(monthly_temperatures)
    for row in rows:
        values = monthly_temperatures[row.collection_name, str(row.month_start)]
        assert row.clear_count == len(values)
        for estimate, quantile in zip(row[3:], (0.05, 0.5, 0.95), strict=True):
            assert_quantile(estimate, values, quantile, 0.005)


def test_approx_distinct_pixel_counts_are_within_five_percent(
    spark, data_dir, observations
):
    formats = ("%Y-%m", "%Y", "all")
    by_period = dict(
        group
        for fmt in formats
        for group in observations.groupby(observations.day.dt.strftime(fmt))
    )
    rows = scenes.approx_observed_pixels(spark, data_dir).collect()
    assert len(rows) == len(by_period)
    for row in rows:
        period_pdf = by_period[row.period_name]
        assert row.clear_count == len(period_pdf)
        assert row.distinct_pixels == pytest.approx(
            len(period_pdf.drop_duplicates(["px", "py"])), rel=0.05, abs=2
        )


def test_approx_tree_heights_and_coverage_are_within_error_bounds(spark, data_dir):
    canopy_by_zone = dict(
        list(
            run_reference_sql_as_pandas("zone_canopy", data_dir)
            .query("height_m >= 3")
            .groupby("zone_id")
        )
    )

    heights = trees.approx_tree_heights(spark, data_dir).collect()
    assert {row.zone_id: row.tree_pixels for row in heights} == {
        zone_id: len(pixels) for zone_id, pixels in canopy_by_zone.items()
    }
    for row in heights:
        assert_quantile(row.p50_m, canopy_by_zone[row.zone_id].height_m, 0.5, 0.01)
        assert_quantile(row.p90_m, canopy_by_zone[row.zone_id].height_m, 0.9, 0.01)

    estimates = collect_as_dict(
        trees.approx_tree_coverage(spark, data_dir), "zone_id", "tree_estimate_m2"
    )
    assert estimates.keys() == set(
        run_reference_sql_as_pandas("valid_zones", data_dir).zone_id
    )
    assert all(
        estimate == 0
        for zone_id, estimate in estimates.items()
        if zone_id not in canopy_by_zone
    )
    for zone_id, pixels in canopy_by_zone.items():
        boundary_area_m2 = pixels.pixel_m2[pixels.weight < 1 - 1e-9].sum()
        assert estimates[zone_id] == pytest.approx(
            pixels.weight @ pixels.pixel_m2, abs=boundary_area_m2 + 1e-5
        )


def test_temperature_regression_matches_numpy(spark, data_dir, profiles):
    fits = {
        row.location_id: row[1:]
        for row in models.temperature_regression(spark, data_dir).collect()
    }
    zones_by_location = {
        location_id: zones
        for location_id, zones in profiles.groupby("location_id")
        if len(zones) >= 10
    }
    assert fits.keys() == zones_by_location.keys()
    for location_id, zones in zones_by_location.items():
        expected = (
            least_squares(*(zones[name] for name in PROFILE_FEATURES))
            if zones.tree_share.var(ddof=0) >= 1e-10
            else [None] * 4
        )
        assert fits[location_id] == pytest.approx((len(zones), *expected))


def test_regression_returns_null_fit_for_location_without_trees(spark, world):
    for px in range(10):
        world.zone(str(px), rectangle(300 * px, -30, 300 * px + 30, 0))
        world.built((3 * px, 0), {2020: 500.0 * px})
    world.scene(1, "2024-07-01", {(10 * px, 0): 45000 + px * px for px in range(10)})
    assert models.temperature_regression(spark, world.save()).collect() == [
        (1, 10, None, None, None, None)
    ]


def test_annual_temperature_cycle_matches_numpy(spark, data_dir, observations):
    expected = {}
    for pixel, pixel_pdf in observations.groupby(["px", "py"]):
        if (
            len(pixel_pdf) >= 8
            and pixel_pdf.day.dt.month.nunique() >= 8
            and pixel_pdf.day.dt.year.nunique() >= 3
        ):
            t = (
                (pixel_pdf.acquired_at - pd.Timestamp("2024-01-01", tz="UTC"))
                / pd.Timedelta(days=365.25)
            ).to_numpy()
            level, trend, a, b, rmse = least_squares(
                pixel_pdf.temperature_c, t, np.cos(math.tau * t), np.sin(math.tau * t)
            )
            expected[pixel] = (len(pixel_pdf), level, trend, math.hypot(a, b), rmse)

    fits = {
        row[:2]: row[2:]
        for row in models.annual_temperature_cycle(spark, data_dir).collect()
    }

    assert expected and fits.keys() == expected.keys()
    np.testing.assert_allclose(
        [fits[pixel] for pixel in expected], list(expected.values()), atol=1e-9
    )


def test_zone_typology_converges_to_compact_clusters(spark, data_dir, profiles):
    zones_pdf = models.zone_typology(spark, data_dir).toPandas().sort_values("zone_id")
    np.testing.assert_allclose(
        zones_pdf[PROFILE_FEATURES],
        profiles.sort_values("zone_id")[PROFILE_FEATURES],
        atol=1e-7,
    )

    scaled = (
        zones_pdf[PROFILE_FEATURES] - zones_pdf[PROFILE_FEATURES].mean()
    ) / zones_pdf[PROFILE_FEATURES].std(ddof=0)
    sq_distances = (
        (
            scaled.to_numpy()[:, None]
            - scaled.groupby(zones_pdf.type_id).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert sorted(zones_pdf.type_id.unique()) == list(range(6))
    assert (sq_distances.argmin(axis=1) == zones_pdf.type_id).mean() >= 0.98
    assert (
        sq_distances[np.arange(len(zones_pdf)), zones_pdf.type_id].sum()
        <= (scaled**2).to_numpy().sum() / 2
    )


def test_clustering_near_duplicates_is_partition_invariant_with_no_empty_clusters(
    spark,
):
    rows = [(n, 7.0, 1e-4 * (n % 5)) for n in range(200)] + [(200, 7.0, 1.0)]
    points_df = spark.createDataFrame(rows, "id int, constant double, value double")

    first, second = (
        collect_sorted_rows(
            with_clusters(points_df.repartition(n), ["constant", "value"], 6, "kind")
        )
        for n in (1, 5)
    )

    assert first == second
    assert len({row[2:] for row in first}) == len({row[3] for row in first}) == 6


def test_forecast_beats_persistence_baseline_without_data_leakage(
    spark, data_dir, tmp_path
):
    forecast_df = models.built_surface_forecast(spark, data_dir)
    forecast_pdf = forecast_df.toPandas()
    labeled_pdf = forecast_pdf.dropna()
    assert (
        len(forecast_pdf)
        == (run_reference_sql_as_pandas("built", data_dir).epoch_year == 2020).sum()
    )
    assert forecast_pdf.forecast_2025.between(0, 10000).all()
    assert math.dist(
        labeled_pdf.forecast_2025, labeled_pdf.built_2025
    ) <= 0.7 * math.dist(labeled_pdf.built_2020, labeled_pdf.built_2025)

    history = pq.read_table(
        f"{data_dir}/built_pixels.parquet", filters=[("epoch_year", "<=", 2020)]
    )
    pq.write_table(history, tmp_path / "built_pixels.parquet")
    backtest_df = models.built_surface_forecast(spark, str(tmp_path))
    assert collect_sorted_rows(
        backtest_df, "px", "py", "forecast_2025"
    ) == collect_sorted_rows(forecast_df, "px", "py", "forecast_2025")


def test_downscaling_recovers_subpixel_temperature_variation(spark, world):
    rng = random.Random(1)
    built_shares = {(x, y): rng.uniform(0, 1) for x in range(3) for y in range(3)}
    tree_mask = {(x, y): rng.random() < 0.3 for x in range(30) for y in range(30)}
    ground_truth = {
        (x, y): 35 - 8 * tree_mask[x, y] + 6 * built_shares[x // 10, y // 10]
        for x, y in tree_mask
    }
    coarse_means = dict(
        np.ndenumerate(
            np.reshape(list(ground_truth.values()), (10, 3, 10, 3)).mean(axis=(1, 3))
        )
    )
    for pixel, share in built_shares.items():
        world.built(pixel, {2020: 10000 * share})
    world.scene(
        1,
        "2024-07-01",
        {
            pixel: round((celsius + 124.15) / 0.00341802)
            for pixel, celsius in coarse_means.items()
        },
    )
    # At the equator, one Mercator unit is 0.86675 wide and 1.14601 high in the equal-area projection.
    pixel_to_cell = {
        (px, py): (int((px + 0.5) * 0.086675), int((py + 0.5) * 0.114601))
        for px, py in np.ndindex(346, 262)
    }
    world.tile(
        2, {pixel: 12.0 for pixel, cell in pixel_to_cell.items() if tree_mask.get(cell)}
    )

    downscaled_pdf = models.temperature_downscaling(spark, world.save()).toPandas()

    expected = [
        ground_truth[pixel]
        for pixel in zip(downscaled_pdf.px, downscaled_pdf.py, strict=True)
    ]
    assert len(downscaled_pdf) == 900
    assert math.dist(downscaled_pdf.temperature_c, expected) < 0.15 * math.dist(
        downscaled_pdf.coarse_c, expected
    )
    block_means = downscaled_pdf.groupby(
        [downscaled_pdf.px // 3, downscaled_pdf.py // 3]
    ).mean()
    np.testing.assert_allclose(
        block_means.temperature_c, block_means.coarse_c, atol=1e-9
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("landgauge.operators.clustering.MAX_PASSES", 1)
    with pytest.raises(DataQualityError, match="not settled"):
        with_clusters(
            spark.range(50).selectExpr("double(id) AS x"), ["x"], 3, "cluster"
        )
