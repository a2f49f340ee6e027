"""Pixel partition counts scale with input size, and plans avoid unnecessary shuffles."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from landgauge.crosscheck import has_crosscheck
from landgauge.execution import input_bytes
from landgauge.functions.grid import Grid
from landgauge.incremental.spells import HotSpellTable
from landgauge.incremental.temperatures import TemperatureLedger
from landgauge.jobs import discover_jobs
from landgauge.operators.pruning import prefilter_by_id_bitmap
from landgauge.operators.raster import clip_to_boxes
from landgauge.operators.rectangles import BOUNDS, join_points
from landgauge.operators.warp import Plane, _transform_coordinates, warp, with_stages
from landgauge.plans.imagery import Imagery
from landgauge.plans.study import Study
from landgauge.sources.archive import Archive
from landgauge.sources.store import OutputFolder, StoredTable
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.world import rectangle, parse_utc

# For each job, the keys of a pixel shuffle that must be sized explicitly rather than by adaptive query execution.
PIXEL_KEYS = {
    "annual_temperature_cycle": {"py"},
    "approx_temperature_quantiles": {"py"},
    "mission_agreement": {"py"},
    "fill_composite_gaps": {"py"},
    "median_composite": {"py"},
    "approx_observed_pixels": {"py"},
    "first_grid_mosaic": {"py"},
    "stream_tree_coverage": {"zone_id", "py"},
    "approx_tree_heights": {"py"},
    "temperature_downscaling": {"cell_y"},
    "stream_heat_spells": {"acquired_on", "py"},
    "max_mosaic": {"py"},
    "tree_area_raster": {"py"},
    "observation_gaps": {"py"},
    "projected_zone_metrics": {"px", "cy"},
    "ingest_rasters": {"image_id", "run"},
    "merge_late_scenes": {"square"},
}

SCAN_BYTES = 2000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def parse_shuffle_exchanges(plans, origin):
    matches = re.findall(
        rf"Exchange hashpartitioning\((.*), (\d+)\), {origin}", "\n".join(plans)
    )
    return [
        (set(re.findall(r"(\w+)#", keys)), int(num_partitions))
        for keys, num_partitions in matches
    ]


@pytest.fixture
def large_input(monkeypatch, setting):
    monkeypatch.setattr("landgauge.execution.INPUT_BYTES_PER_TASK", 1000)
    monkeypatch.setattr("landgauge.operators.raster.MAX_BROADCAST_CATALOG_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def large_files(monkeypatch):
    monkeypatch.setattr("landgauge.execution.SCAN_BYTES_PER_TASK", SCAN_BYTES)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    return plans


@pytest.mark.parametrize("name", PIXEL_KEYS)
def test_pixel_shuffle_partitions_scale_with_input_size(
    spark, town_dir, large_input, written_plans, name
):
    result_df = discover_jobs()[name](spark, town_dir)
    plans = [*written_plans, get_executed_plan(result_df)]

    assert not [
        keys
        for keys, _ in parse_shuffle_exchanges(plans, "ENSURE_REQUIREMENTS")
        if keys >= PIXEL_KEYS[name]
    ]
    assert (
        max(count for _, count in parse_shuffle_exchanges(plans, "REPARTITION_BY_NUM"))
        > spark.sparkContext.defaultParallelism
    )
    if has_crosscheck(name):
        assert_matches_sql(result_df, name, town_dir)


def test_large_scene_is_distributed_across_partitions(spark, world, large_input):
    world.scene(
        1,
        "2024-07-01",
        {(px, py): 44000 for px in range(-900, 900, 60) for py in range(-900, 900, 60)},
    )
    world.add("scene_pixels", (1, 0, 0, 44000, 0), (2, 0, 0, 45000, 0))
    observations_df = Imagery.open(spark, world.save()).dated_observations()

    partition_sizes = [
        n
        for _, n in observations_df.selectExpr("spark_partition_id() AS id")
        .groupBy("id")
        .count()
        .collect()
    ]

    assert sum(partition_sizes) == 900 and max(partition_sizes) < 450


def test_large_file_scan_is_split_across_partitions(
    spark, world, large_input, large_files
):
    world.scene(
        1,
        "2024-07-01",
        {(px, py): 40000 + 100 * py + px for px in range(100) for py in range(40)},
    )
    archive = Archive(spark, world.save())
    original_conf = spark.conf.getAll
    (file,) = (world.path / "scene_pixels.parquet").iterdir()
    pq.write_table(pq.read_table(file), file, row_group_size=100)

    pixels_df = archive.usable_pixels("scene_pixels")
    partition_sizes = [
        n
        for _, n in pixels_df.selectExpr("spark_partition_id() AS id")
        .groupBy("id")
        .count()
        .collect()
    ]
    (month,) = discover_jobs()["approx_temperature_quantiles"](
        spark, archive.path
    ).collect()

    assert (
        sum(partition_sizes) == month.clear_count == 4000
        and max(partition_sizes) <= 300
    )
    assert (month.p50_c - 149 + 273.15) / 0.00341802 == pytest.approx(42000, abs=20)
    assert spark.conf.getAll == original_conf and pixels_df._jdf.sparkSession().equals(
        spark._jsparkSession
    )


def test_large_raster_store_scan_is_split_across_partitions(spark, world, large_files):
    world.scene(
        1,
        "2024-07-01",
        {(px, py): 40000 + 100 * py + px for px in range(100) for py in range(40)},
    )
    summary_df = discover_jobs()["ingest_rasters"](
        spark, world.save(), output_dir=f"{world.path}/raster_store"
    )
    archive = Archive(spark, world.path)

    pixels_df = archive.usable_pixels("scene_pixels", archive.catalogued())

    assert assert_matches_sql(summary_df, "ingest_rasters", world.path) == 1
    assert all("/raster_store/" in file for file in pixels_df.inputFiles())
    assert (
        pixels_df.count() == 4000
        and pixels_df.rdd.getNumPartitions() >= input_bytes(pixels_df) // SCAN_BYTES > 4
    )


def test_large_catalog_is_not_broadcast(spark, world, monkeypatch):
    monkeypatch.setattr("landgauge.operators.raster.MAX_BROADCAST_CATALOG_BYTES", 0)
    world.scene(1, "2024-07-01", {(0, 0): 44000, (500, 0): 44000})
    world.scene(2, "2024-08-01", {(0, 0): 45000})
    world.add("scene_pixels", (1, 0, 0, 44000, 0), (3, 9, 9, 45000, 0))

    result_df = discover_jobs()["approx_observed_pixels"](spark, world.save())

    assert sorted(result_df.collect()) == [
        ("2024", 3, 2),
        ("2024-07", 2, 2),
        ("2024-08", 1, 1),
        ("all", 3, 2),
    ]
    assert "isFinalPlan=true" in get_executed_plan(result_df)
    assert not re.search(r"BroadcastHashJoin \[image_id#", get_executed_plan(result_df))


def test_projected_zones_scan_each_pixel_table_once(
    spark, town_dir, large_input, written_plans, setting
):
    setting("spark.sql.maxMetadataStringLength", "100000")
    discover_jobs()["projected_zone_metrics"](spark, town_dir)
    scanned_tables = re.findall(
        r"FileScan .*/(\w+_pixels)\.parquet", "\n".join(written_plans)
    )
    assert sorted(scanned_tables) == ["built_pixels", "canopy_pixels", "scene_pixels"]


@pytest.mark.parametrize(
    ("east", "scans"),
    [(9000.0, 1), (-9000.0, 1), (None, 1), (1e12, 2), (float("inf"), 2)],
)
def test_footprint_join_matches_default_join(spark, world, monkeypatch, east, scans):
    monkeypatch.setattr("landgauge.operators.raster.MAX_BROADCAST_CATALOG_BYTES", 0)
    world.scene(
        1,
        "2024-07-01",
        {
            (px, py): 44000 + px
            for px in (-129, -128, -1, 0, 127, 128)
            for py in (-129, 128)
        },
    )
    world.scene(2, "2024-07-02", {(0, 0): 45000, (1, 0): None}, grid="ea30s")
    # The north and south edges of this footprint pass through pixel centres just outside a single tile.
    world.add(
        "images",
        (
            3,
            "thermal_9",
            3,
            parse_utc("2024-07-03"),
            parse_utc("2024-07-04"),
            "ea30",
            0.0,
            -3855.0,
            east,
            15.0,
        ),
    )
    world.add("scene_pixels", *((3, 0, py, 46000, 0) for py in (-2, -1, 128, 129)))
    world.add(
        "scene_pixels",
        (2, 0, 0, 45000, 0),
        (2, 900, 0, 47000, 0),
        (2, None, 0, 47000, 0),
        (4, 0, 0, 47000, 0),
    )
    archive = Archive(spark, world.save())

    observations_df = Imagery(archive, by_footprints=True).dated_observations()

    assert (
        len(
            re.findall(
                r"FileScan parquet \[image_id#\w+,px#",
                get_executed_plan(observations_df),
            )
        )
        == scans
    )
    assert (
        collect_sorted_rows(observations_df)
        == collect_sorted_rows(Imagery(archive).dated_observations())
        != []
    )


def test_clip_to_boxes_looks_up_boxes_once_per_tile(spark, large_files, monkeypatch):
    lookup_counts = []

    def spy_join_points(windows_df, points_df, *args, **kwargs):
        lookup_counts.append(points_df.count())
        return join_points(windows_df, points_df, *args, **kwargs)

    monkeypatch.setattr("landgauge.operators.raster.join_points", spy_join_points)
    pixels = [
        (px, py)
        for px in range(-128, 128, 3)
        for py in range(-128, 128, 3)
        if (px // 16 + 2 * (py // 16)) % 5
    ]
    extents = [
        (-9000, 9000, -9000, 9000),
        (-17, 17, -2, 2),
        (-128, -112, 112, 128),
        (1, 2, -128, 128),
        (128, 300, 0, 9),
    ]
    bounds = [
        (n, left / 512, -bottom / 512, right / 512, -top / 512)
        for n, (left, right, top, bottom) in enumerate(extents)
    ]
    boxes_df = spark.createDataFrame(bounds, ["location_id", *BOUNDS])
    grid = Grid("fine", "EPSG:4326", 0.0, 0.0, 1 / 512)

    clipped_df = clip_to_boxes(
        spark.createDataFrame(pixels, ["px", "py"]), boxes_df, grid
    )

    assert sorted(collect_sorted_rows(clipped_df, "location_id", "px", "py")) == [
        (n, px, py)
        for n, (left, right, top, bottom) in enumerate(extents)
        for px, py in pixels
        if left <= px < right and top <= py < bottom
    ]
    assert lookup_counts == [4]


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-(10**5), 10**5)
    filtered_df = prefilter_by_id_bitmap(df, df.filter("id % 4 = 0"), "id")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 4 = 0)", "count_if(id % 4 != 0)"
    ).first()
    assert true_positives == 50_000 and false_positives < 1500


@pytest.mark.parametrize(
    ("crs", "top"),
    [("EPSG:32613", -92_000), ("EPSG:32613", -240_000), ("ESRI:54009", -200_000)],
)
def test_patch_based_warp_matches_per_pixel_reprojection(spark, crs, top):
    source = Plane.of(Grid("from", "EPSG:6933", 0.0, 0.0, 30.0))
    target = Plane.of(Grid("to", crs, 15.0, 15.0, 30.0))
    ids_df = spark.range(10_000).filter("id % 7 > 0")
    pixels_df = ids_df.selectExpr(
        "id % 3 AS image_id",
        "id % 100 - 332000 AS px",
        f"id div 100 + {top} AS py",
        "id",
    )

    actual = collect_sorted_rows(
        warp(pixels_df, source, target, spark.range(2).toDF("image_id")),
        "px",
        "py",
        "id",
    )

    xs, ys, _ = zip(*actual, strict=True)
    x_expr, y_expr = (
        f"explode(sequence({min(axis) - 9}L, {max(axis) + 9}L))" for axis in (xs, ys)
    )
    centres_df = (
        spark.range(1).selectExpr(f"{x_expr} AS x").selectExpr("x", f"{y_expr} AS y")
    )
    reprojected_df = with_stages(
        centres_df,
        _transform_coordinates("(x + 0.5D)", "(y + 0.5D)", target, source, "back"),
    )
    ids = {
        (px, py): pixel_id
        for image_id, px, py, pixel_id in pixels_df.collect()
        if image_id < 2
    }
    pixel_mappings = reprojected_df.selectExpr(
        "x", "y", "floor(back_u)", "floor(back_v)"
    ).collect()
    assert sorted(actual) == sorted(
        (x, y, ids[px, py]) for x, y, px, py in pixel_mappings if (px, py) in ids
    )


def test_on_time_scenes_are_aggregated_once_for_both_tables(
    spark, world, written_plans
):
    world.zone("field", rectangle(0, -30, 30, 0))
    world.scene(1, "2024-07-01", {(0, 0): 44000})
    world.scene(2, "2024-07-02", {(0, 0): 46000}, delay_days=40)

    revisions_df = discover_jobs()["merge_late_scenes"](spark, world.save())

    assert assert_matches_sql(revisions_df, "merge_late_scenes", world.path) == 1
    assert sum("shift#" in plan for plan in written_plans) == 2


def test_aggregator_reads_observations_in_small_partitions(
    spark, world, output_dir, large_files
):
    world.zone("field", rectangle(0, -30, 30, 0))
    study = Study.open(spark, world.save())
    aggregator = TemperatureLedger.by_season(
        OutputFolder(spark, output_dir), study.zones, study.archive.thermal_grid
    )
    raw_df = spark.range(8000).selectExpr(
        "1L", "8098", "id % 100", "id div 100", "int(40000 + id)"
    )

    aggregator.merge(raw_df.toDF("image_id", "season_no", "px", "py", "st_b10"))

    stored_df = aggregator.observations.read()
    assert (
        stored_df.count() == 8000
        and stored_df.rdd.getNumPartitions()
        >= 2 * input_bytes(stored_df) // SCAN_BYTES
        > 8
    )
    assert collect_sorted_rows(
        aggregator.temperatures.read(), "clear_count", "weighted_sum"
    ) == [(1, 40000)]


def test_merge_late_scenes_avoids_sort_merge_semi_join(
    spark, world, large_stores, written_plans, monkeypatch
):
    original_read_near = StoredTable.read_near
    row_counts = []

    def spy_read_near(table, *args):
        df = original_read_near(table, *args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(StoredTable, "read_near", spy_read_near)
    world.zone("revised", rectangle(0, -30, 60, 0))
    world.zone("neighbour", rectangle(60, -30, 90, 0))
    world.zone("no outline", None)
    world.scene(1, "2024-07-01", {(0, 0): 44000, (1, 0): 45000, (2, 0): 46000})
    world.scene(
        2,
        "2024-07-02",
        {(0, 0): 48000, (1, 0): None, (2, 0): (50000, None)},
        delay_days=40,
    )
    world.scene(3, None, {(2, 0): 50000}, delay_days=40)
    world.add("scene_pixels", (1, 0, 0, 44000, 0), (2, 0, 0, 48000, 0))

    revisions_df = discover_jobs()["merge_late_scenes"](spark, world.save())

    assert assert_matches_sql(revisions_df, "merge_late_scenes", world.path) == 1
    # Each merge looks up duplicates, then nearby rows. Only the late scene has nearby rows, and it has no duplicates.
    assert row_counts == [0, 0, 0, 3]
    assert not [
        plan for plan in written_plans if re.search(r"SortMergeJoin .*LeftSemi", plan)
    ]


def test_hot_spell_window_sorts_once_and_repartitions_by_input_size(
    spark, output_dir, large_input, written_plans
):
    output = OutputFolder(spark, output_dir)
    schema = "zone_id string, acquired_on date, temperature_c double"
    daily_table = output.table("days", schema, keys=["zone_id", "acquired_on"])
    spell_table = HotSpellTable(output, daily_table, 35.0, 2)

    def ingest_and_get_spells(*rows):
        daily_table.append(
            spark.createDataFrame(
                [(zone, date(2024, 7, day), value) for zone, day, value in rows], schema
            )
        )
        spell_table.catch_up()
        return collect_sorted_rows(spell_table.read(), "zone_id", "day_count")

    hot_days = [
        (zone, day, 40.0) for zone in ("kept", "split", None) for day in (1, 3, 5)
    ]
    assert ingest_and_get_spells(*hot_days, ("kept", 2, None)) == [
        ("kept", 3),
        ("split", 3),
    ]
    (plan,) = (plan for plan in written_plans if "cool_days" in plan)
    window_subplan = plan.partition("Window [")[2].partition("FileScan")[0]
    assert window_subplan.count("Sort [") == 1 and parse_shuffle_exchanges(
        [window_subplan], "REPARTITION_BY_NUM"
    )
    assert ingest_and_get_spells(("split", 4, 20.0), (None, 6, 40.0)) == [
        ("kept", 3),
        ("split", 2),
    ]
    assert ingest_and_get_spells() == [("kept", 3), ("split", 2)]


def test_backfill_computes_all_seasons_in_one_pass(spark, town_dir, written_plans):
    assert_matches_sql(
        discover_jobs()["backfill_metrics"](spark, town_dir),
        "backfill_metrics",
        town_dir,
    )
    assert sum("st_b10" in plan for plan in written_plans) == 1
