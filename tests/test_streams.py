"""Streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landgauge.incremental.temperatures import TemperatureLedger
from landgauge.plans.study import Study
from landgauge.sources.schemas import SCHEMAS
from landgauge.sources.store import OutputFolder
from landgauge.streaming.canopy import stream_tree_coverage
from landgauge.streaming.requests import stream_metric_requests
from landgauge.streaming.scenes import (
    stream_heat_spells,
    stream_scene_arrivals,
    stream_seasonal_temperature,
)
from tests.support.compare import (
    assert_matches_sql,
    collect_as_dict,
    collect_sorted_rows,
    run_reference_sql,
    read_output_table,
)
from tests.support.outage import outage_before_writing
from tests.support.world import MERCATOR, rectangle


class StreamingTableFeed:
    """Expose the sample tables, delivering one as a stream of randomly ordered rows split into three files."""

    def __init__(self, source_dir, folder, streamed_table):
        self.folder = folder
        self.inbox = folder / f"{streamed_table}.parquet"
        self.inbox.mkdir(parents=True)
        for table in SCHEMAS.keys() - {streamed_table}:
            (folder / f"{table}.parquet").symlink_to(f"{source_dir}/{table}.parquet")
        self.rows = pq.read_table(f"{source_dir}/{streamed_table}.parquet")
        self.order = random.Random(1).sample(range(len(self.rows)), len(self.rows))
        self.repeated = [] if streamed_table == "images" else self.order[:20]

    def deliver(self, *file_indices):
        for index in file_indices:
            pq.write_table(
                self.rows.take(self.order[index::3] + self.repeated),
                self.inbox / f"{index}.parquet",
            )
        return str(self.folder)


@pytest.mark.parametrize(
    ("job", "streamed", "last_table"),
    [
        (stream_seasonal_temperature, "scene_pixels", "seasonal_temperatures"),
        (stream_heat_spells, "scene_pixels", "heat_spells"),
        (stream_tree_coverage, "canopy_pixels", "zone_trees"),
        (stream_scene_arrivals, "images", "scene_arrivals"),
        (stream_metric_requests, "metric_requests", "answers"),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark,
    small_sample_dir,
    tmp_path,
    output_dir,
    large_stores,
    job,
    streamed,
    last_table,
):
    feed = StreamingTableFeed(small_sample_dir, tmp_path / "feed", streamed)
    job(spark, feed.deliver(0), output_dir=output_dir)
    with outage_before_writing(last_table):
        job(spark, feed.deliver(1, 2), output_dir=output_dir, files_per_batch=1)

    result_df = job(spark, feed.deliver(), output_dir=output_dir, files_per_batch=1)

    assert assert_matches_sql(result_df, job.__name__, small_sample_dir) > 0
    if job is stream_metric_requests:
        outcomes = run_reference_sql("request_outcomes", small_sample_dir).to_pylist()
        rejected = {
            row["request_id"]: row["outcome"]
            for row in outcomes
            if row["outcome"] not in ("runnable", "empty")
        }
        assert (
            collect_as_dict(
                read_output_table(spark, output_dir, "unanswerable_requests"),
                "request_id",
                "outcome",
            )
            == rejected
        )


def test_late_scenes_extend_split_and_retract_heat_spells(
    spark, world, output_dir, monkeypatch
):
    monkeypatch.setattr("landgauge.sources.store.MAX_LIVE_COMMITS", 1)
    hot, cool = 48000, 42000
    world.zone("plaza", rectangle(0, -30, 30, 0))

    def ingest_and_get_spells(values_by_day):
        for day, value in values_by_day.items():
            world.scene(day, f"2024-07-{day:02d}", {(0, 0): value})
        spells_df = stream_heat_spells(spark, world.save(), output_dir=output_dir)
        return sorted(
            (spell.first_day.day, spell.last_day.day, spell.day_count)
            for spell in spells_df.collect()
        )

    assert ingest_and_get_spells({5: hot, 10: hot, 20: hot, 25: hot}) == [(5, 25, 4)]
    assert ingest_and_get_spells({1: hot, 15: cool}) == [(1, 10, 3), (20, 25, 2)]
    assert ingest_and_get_spells({22: cool, 7: (cool, 8)}) == [(1, 10, 3)]


def test_unmatched_pixels_are_buffered_until_catalog_row_arrives(
    spark, world, output_dir
):
    world.zone("garden", rectangle(0, -2, 2, 0), MERCATOR)
    world.add("canopy_pixels", (1, 0, 0, 9.0))
    world.tile(2, {(0, 0): 30.0}, grid="polar")

    def run_and_get_max_height_and_pending():
        (zone,) = stream_tree_coverage(
            spark, world.save(), output_dir=output_dir
        ).collect()
        return zone.max_height_m, collect_as_dict(
            read_output_table(spark, output_dir, "uncatalogued_canopy_pixels"),
            "image_id",
            "reason",
        )

    assert run_and_get_max_height_and_pending() == (
        None,
        {1: "unknown_image", 2: "unsupported_crs"},
    )
    world.tile(1, {(1, 0): 4.0})
    assert run_and_get_max_height_and_pending() == (9.0, {2: "unsupported_crs"})


def test_merge_and_compaction_skip_unaffected_partitions(
    spark, world, output_dir, large_stores, monkeypatch
):
    monkeypatch.setattr("landgauge.sources.store.MAX_LIVE_COMMITS", 1)
    world.zone("here", rectangle(0, -30, 30, 0))
    world.zone("there", rectangle(900_000, -30, 900_030, 0))
    study = Study.open(spark, world.save())
    aggregator = TemperatureLedger.by_day(
        OutputFolder(spark, output_dir), study.zones, study.archive.thermal_grid
    )

    def merge_and_compact(image_id, px_values_sql):
        raw_df = spark.sql(
            f"SELECT {image_id}L, date'2024-07-01', explode(array({px_values_sql})), 0L, 44000"
        )
        aggregator.merge(
            observations_df := raw_df.toDF(
                "image_id", "acquired_on", "px", "py", "st_b10"
            )
        )
        aggregator.compact()
        return observations_df

    merge_and_compact(1, "0L, 30000L")
    (other_partition_file,) = Path(output_dir).glob(
        "daily_observations/*/*/area_x=3/*/*.parquet"
    )
    # Corrupt the other partition's file so that any attempt to read it fails.
    other_partition_file.write_bytes(b"not a table")
    batch_df = merge_and_compact(2, "0L")

    assert [
        path.name for path in Path(output_dir).glob("daily_observations/*fold*/*/*")
    ] == ["area_x=0"]
    assert collect_sorted_rows(aggregator.coverage_near(batch_df), "zone_id") == [
        ("here",)
    ]
    assert collect_as_dict(
        aggregator.temperatures.read(), "zone_id", "clear_count"
    ) == {"here": 2, "there": 1}


def test_arrivals_are_counted_per_revisit_cycle(spark, world):
    world.scene(1, "1970-01-16T23:59", {(0, 0): 1}, delay_days=16)
    world.scene(2, "1970-01-17T00:00", {(0, 0): 1}, delay_days=16.01)
    world.scene(3, "1970-01-17T00:00", {(0, 0): 1}, mission=8, delay_days=-0.01)
    world.scene(4, None, {(0, 0): 1})

    assert collect_sorted_rows(stream_scene_arrivals(spark, world.save())) == [
        ("thermal_8", date(1970, 1, 17), 1, 0, -1),
        ("thermal_9", date(1970, 1, 1), 1, 0, 384),
        ("thermal_9", date(1970, 1, 17), 1, 1, 384),
    ]
