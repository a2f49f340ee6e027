"""Large-input code paths produce the same results, and query plans retain their required optimizations."""

import re
from functools import partial

import pytest

from landgauge.execution import join_back
from landgauge.jobs import discover_jobs
from landgauge.operators.blocks import block_coverage
from landgauge.operators.coverage import compact_coverage, join_coverage
from landgauge.operators.pruning import id_pushdown_predicate
from landgauge.plans.imagery import Imagery
from landgauge.plans.indicators import zone_indicators
from landgauge.plans.ingest import ingest_rasters
from landgauge.plans.study import Study
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.world import LON_LAT, rectangle


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_if_large(monkeypatch, setting, large_stores):
    monkeypatch.setattr("landgauge.operators.pruning.MAX_LISTED_IDS", 3)
    monkeypatch.setattr("landgauge.operators.runs.MAX_LISTED_CELLS", 1)
    monkeypatch.setattr("landgauge.plans.requests.MAX_BITMAP_HEIGHTS", 0)
    monkeypatch.setattr("landgauge.execution.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("landgauge.sources.archive.MAX_CONSTANT_GRIDS", 1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "100000")


@pytest.mark.parametrize(
    "name",
    [
        "zone_indicators",
        "run_metric_requests",
        "urban_heat_island",
        "amenities_in_reach",
    ],
)
def test_results_match_sql_with_run_encoding_and_no_broadcasts(
    spark, small_sample_dir, as_if_large, name
):
    assert (
        assert_matches_sql(
            discover_jobs()[name](spark, small_sample_dir), name, small_sample_dir
        )
        > 0
    )


def test_image_and_region_filters_are_pushed_down(spark, small_sample_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "100000")
    study = Study.open(spark, small_sample_dir)
    assert "In(image_id" in get_executed_plan(study.temperature())
    assert "GreaterThanOrEqual(height_m,3.0)" in get_executed_plan(study.tree_area())
    built_plan = get_executed_plan(study.built_areas([2020]))
    assert (
        "EqualTo(epoch_year,2020)" in built_plan
        and "GreaterThanOrEqual(px," in built_plan
    )


def test_id_pushdown_uses_ranges_for_large_id_sets(spark):
    ids_df = spark.range(10**6).filter("id % 100000 < 4000")
    assert (
        spark.range(10**6).filter(id_pushdown_predicate(ids_df, "id")).count() == 40_000
    )


def test_pixels_between_distant_locations_are_pruned(spark, world):
    for location, px in enumerate((0, 20_000)):
        world.zone(
            f"town {location}",
            rectangle(100 * px, -100, 100 * px + 100, 0),
            location=location,
        )
    for px in (0, 10_000, 20_000):
        world.built((px, 0), {2020: 1.0})
    assert collect_sorted_rows(
        Study.open(spark, world.save()).imagery.built(2020), "px"
    ) == [(0,), (20_000,)]


def test_pixels_outside_image_footprint_are_excluded(spark, world):
    world.zone("field", rectangle(0, -30, 30, 0))
    world.scene(1, "2024-07-01", {(0, 0): 44000})
    world.scene(2, "2024-07-02", {(9, 0): 44000})
    world.scene(3, "2024-07-03", {(9000, 0): 44000})
    world.add("scene_pixels", (2, 0, 0, 50000, 0), (3, 0, 0, 50000, 0))
    study = Study.open(spark, world.save())
    for imagery in (study.imagery, Imagery(study.archive)):
        assert collect_sorted_rows(
            imagery.composite().filter("px = 0"), "clear_count"
        ) == [(1,)]


def test_large_zone_coverage_size_scales_with_perimeter(spark, world):
    world.zone("country", rectangle(-5, -5, 5, 5), LON_LAT)
    world.scene(1, "2024-07-01", {(7, 9000): 44000})
    world.tile(2, {(0, 0): 5.0})
    world.built((-3, -4000), {2020: 1234.0})
    study = Study.open(spark, world.save())

    # The zone covers 1.4e9 thermal pixels and 3e8 canopy blocks.
    assert compact_coverage(study.zones, study.archive.thermal_grid).count() < 600_000
    assert block_coverage(study.zones, study.archive.canopy_grid).count() < 300_000
    (row,) = zone_indicators(spark, world.save()).collect()
    metrics = row.temperature_c, row.tree_coverage_m2, row.urbanized_area_m2
    assert metrics == pytest.approx((26.24288, 0.9933056, 1234))


def test_reads_include_files_and_catalog_rows_added_after_ingestion(spark, world):
    world.zone("field", rectangle(0, -30, 30, 0))
    world.scene(1, "2024-07-01", {(0, 0): 44000})
    world.add("scene_pixels", (2, 0, 0, 45000, 0))
    ingest_rasters(spark, world.save(), output_dir=f"{world.path}/raster_store")
    world.scene(2, "2024-07-02", {(1, 0): 45000})
    world.scene(3, "2024-07-03", {(0, 0): 46000})

    composite_df = Study.open(spark, world.save()).imagery.composite()

    assert collect_sorted_rows(composite_df, "px", "clear_count") == [(0, 3), (1, 1)]
    raw_files = [
        path.rpartition("/")[2]
        for path in composite_df.inputFiles()
        if "/scene_pixels.parquet/" in path
    ]
    assert raw_files == ["part-1.parquet"]


def test_jobs_read_from_raster_store_after_ingestion(
    spark, small_sample_dir, tmp_path, as_if_large
):
    for table in ("grids", "images", "zones", "population"):
        (tmp_path / f"{table}.parquet").symlink_to(
            f"{small_sample_dir}/{table}.parquet"
        )
    ingest_rasters(spark, small_sample_dir, output_dir=str(tmp_path / "raster_store"))

    assert_matches_sql(
        zone_indicators(spark, str(tmp_path)), "zone_indicators", small_sample_dir
    )
    plan = get_executed_plan(Study.open(spark, tmp_path).temperature())
    assert re.search(r"PartitionFilters: .*acquired_year#\d+ = 2024", plan)


def test_indicator_plan_avoids_python_udfs_and_nested_loop_joins(
    spark, small_sample_dir
):
    plan = get_executed_plan(Study.open(spark, small_sample_dir).indicators())
    assert not [
        node
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
        if node in plan
    ]


@pytest.mark.parametrize(
    "join",
    [join_coverage, partial(join_back, key=["px", "py"])],
    ids=["coverage", "aggregates"],
)
def test_aqe_splits_skewed_join_partitions(spark, setting, join):
    setting("spark.sql.shuffle.partitions", "40")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    coverage_df = spark.range(90_000).selectExpr(
        "id AS zone_key", "if(id % 3 = 0, 0, id) AS px", "px div 9 AS py"
    )
    raster_df = (
        spark.range(90_000)
        .selectExpr("id AS px", "px div 9 AS py")
        .groupBy("px", "py")
        .count()
    )

    joined_df = join(coverage_df, raster_df).selectExpr("sum(zone_key * count)")

    assert joined_df.collect() == [(sum(range(90_000)),)]
    assert "skew=true" in get_executed_plan(joined_df)
