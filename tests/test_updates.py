"""Tests that incremental jobs are order-independent, idempotent and resumable after a failure."""

import math
from pathlib import Path

import pytest

from landgauge.functions.bands import EPOCHS
from landgauge.incremental.latest_metrics import LatestMetrics
from landgauge.plans import updates
from landgauge.plans.backfill import MetricStore, backfill_metrics
from landgauge.plans.ingest import ingest_rasters
from landgauge.sources.store import OutputFolder
from tests.support.compare import (
    assert_matches_sql,
    collect_as_dict,
    collect_sorted_rows,
    read_output_table,
)
from tests.support.outage import outage_before_writing
from tests.support.world import (
    ArchiveBuilder,
    feature,
    rectangle,
    request_document,
    parse_utc,
)

pytestmark = pytest.mark.usefixtures("large_stores")


def count_rows_in_last_commit(spark, output_dir, table_name):
    table = OutputFolder(spark, output_dir).table(table_name)
    return table.read(table.commits()[-1:]).count()


def test_merge_establishments_keeps_latest_record(spark, world, output_dir):
    # The businesses are made up for the test.
    world.add(
        "establishments",
        (1, parse_utc("2025-06-01T23:30"), None, "622111", None, None, None),
    )
    world.add(
        "establishments",
        (2, parse_utc("2024-01-01"), "Cine Uno", "512130", None, 1.0, 2.0),
    )
    updates.merge_establishments(spark, world.save(), output_dir=output_dir)
    world.add(
        "establishments",
        (1, parse_utc("2023-01-01"), "Old name", "621111", "0 a 5 personas", 1.0, 2.0),
    )
    world.add(
        "establishments",
        *[(2, parse_utc("2024-02-01"), "Cine Dos", "512130", None, 1.0, 2.0)] * 2
    )
    data_dir = world.save()

    for num_batches in (4, 1):
        directory_df = updates.merge_establishments(
            spark, data_dir, batches=num_batches, output_dir=output_dir
        )
        assert assert_matches_sql(directory_df, "merge_establishments", data_dir) == 2
    assert collect_as_dict(directory_df, "establishment_id", "trade_name") == {
        1: None,
        2: "Cine Dos",
    }
    assert count_rows_in_last_commit(spark, output_dir, "directory") == 0


def test_upsert_latest_metrics_handles_late_requests_replays_and_write_failure(
    spark, world, output_dir
):
    def add_request(request_id, submitted, west):
        plot = feature("a", rectangle(west, -100, west + 50, 0))
        world.request(
            request_id,
            request_document("urbanized_area", {"year": 2020}, [plot]),
            submitted=submitted,
        )

    world.built((0, 0), {2020: 4000.0})
    add_request(1, "2026-02-01", west=0)
    add_request(2, "2026-02-01", west=900)
    with outage_before_writing("latest_metrics"):
        updates.upsert_latest_metrics(spark, world.save(), output_dir=output_dir)
    add_request(3, "2026-01-01", west=0)

    latest_df = updates.upsert_latest_metrics(
        spark, world.save(), batches=2, output_dir=output_dir
    )

    assert latest_df.collect() == [
        ("planning", "urbanized_area", "2020", "a", 2, None, 3)
    ]


def test_upsert_latest_metrics_skips_already_merged_requests(
    spark, world, output_dir, monkeypatch
):
    for request_id in (1, 2):
        world.request(
            request_id,
            request_document(
                "urbanization_year", None, [feature("a", rectangle(0, 0, 9, 9))]
            ),
        )
    LatestMetrics(OutputFolder(spark, output_dir)).merge(
        spark.sql(
            "SELECT 'planning', 'urbanization_year', 'all', 'a', timestamp'2025-01-01', 1L, 1990D"
        ).toDF(
            "requester",
            "metric",
            "slice_name",
            "zone_id",
            "submitted_at",
            "request_id",
            "metric_value",
        )
    )

    def raise_with_request_ids(_archive, requests_df):
        raise LookupError(collect_sorted_rows(requests_df, "request_id"))

    monkeypatch.setattr(updates, "RequestBatch", raise_with_request_ids)
    with pytest.raises(LookupError, match=r"^\[\(2,\)\]$"):
        updates.upsert_latest_metrics(spark, world.save(), output_dir=output_dir)


def test_merge_late_scenes_updates_only_affected_zones_and_is_idempotent(
    spark, world, output_dir
):
    for px, zone_id in enumerate(["revised", "first seen late", "untouched"]):
        world.zone(zone_id, rectangle(30 * px, -60, 30 * px + 30, 0))
    world.scene(
        1, "2024-07-01", {(0, 0): 44000, (0, 1): 45000, (2, 0): 46000}, delay_days=16
    )
    world.scene(
        2,
        "2024-07-17",
        {(0, 0): 48000, (1, 0): 47000, (2, 0): (50000, 8)},
        delay_days=17,
    )
    data_dir = world.save()

    for expected_row_count in (2, 0):
        report_df = updates.merge_late_scenes(spark, data_dir, output_dir=output_dir)
        assert assert_matches_sql(report_df, "merge_late_scenes", data_dir) == 2
        assert (
            count_rows_in_last_commit(spark, output_dir, "seasonal_temperatures")
            == expected_row_count
        )

    world.scene(3, "2024-08-02", {(1, 0): 46000})
    world.scene(4, "2024-08-18", {(1, 0): 51000}, delay_days=40)
    report_df = updates.merge_late_scenes(spark, world.save(), output_dir=output_dir)
    # Digital number 46000 is 33.07892 degrees Celsius; the mean of 46000, 47000 and 51000 is 39.91496 degrees.
    assert collect_sorted_rows(report_df)[0] == pytest.approx(
        ("first seen late", 2024, "summer", 2, 33.07892, 39.91496)
    )


def test_append_epoch_does_not_require_earlier_epochs(
    spark, world, tmp_path, output_dir
):
    new_epoch_archive = ArchiveBuilder(tmp_path / "new")
    for px, (zone_id, old_area, new_area) in enumerate(
        [("old", 3000.0, 0.0), ("new", 0.0, 3000.0), ("rural", 0.0, 10.0)]
    ):
        for archive in (world, new_epoch_archive):
            archive.zone(zone_id, rectangle(100 * px, -100, 100 * px + 100, 0))
        world.built((px, 0), dict.fromkeys(EPOCHS[3:-1], old_area))
        new_epoch_archive.built((px, 0), {2025: new_area})
    updates.append_epoch(spark, world.save(), output_dir=output_dir)

    for expected_row_count in (1, 0):
        report_df = updates.append_epoch(
            spark, new_epoch_archive.save(), output_dir=output_dir
        )
        assert collect_sorted_rows(report_df) == [
            ("new", None, 2025, True),
            ("old", 1990, 1990, False),
            ("rural", None, None, False),
        ]
        assert (
            count_rows_in_last_commit(spark, output_dir, "urbanization_years")
            == expected_row_count
        )


def test_append_epoch_handles_skipped_epochs_and_zone_changes(
    spark, world, tmp_path, output_dir
):
    updated_archive = ArchiveBuilder(tmp_path / "later")
    for archive, px_by_zone in (
        (world, {"kept": 0, "moved": 1, "removed": 1}),
        (updated_archive, {"kept": 0, "moved": 2, "new": 1}),
    ):
        for zone_id, px in px_by_zone.items():
            archive.zone(zone_id, rectangle(100 * px, -100, 100 * px + 100, 0))
        for px, urbanization_year in enumerate((2020, 1980, 2025)):
            archive.built(
                (px, 0),
                {epoch: 3000.0 * (epoch >= urbanization_year) for epoch in EPOCHS},
            )
    updates.append_epoch(spark, world.save(), epoch=2015, output_dir=output_dir)

    report_df = updates.append_epoch(
        spark, updated_archive.save(), epoch=2025, output_dir=output_dir
    )

    assert collect_sorted_rows(report_df) == [
        ("kept", 2020, 2020, False),
        ("moved", None, 2025, True),
        ("new", 1980, 1980, False),
    ]


def test_sync_zone_metrics_recomputes_only_changed_zones_and_is_idempotent(
    spark, world, tmp_path, output_dir
):
    release_archive = ArchiveBuilder(tmp_path / "release")
    for archive, built_area, width_by_zone in (
        (world, 1000.0, {"same": 10, "wider": 10, "gone": 10, "broken": 10}),
        (release_archive, 3000.0, {"same": 10, "wider": 20, "new": 10, "broken": 0}),
    ):
        archive.built((0, 0), {2020: built_area})
        for zone_id, width in width_by_zone.items():
            archive.zone(zone_id, rectangle(0, -100, width, 0))
    updates.sync_zone_metrics(spark, world.save(), output_dir=output_dir)

    report_df = updates.sync_zone_metrics(
        spark, release_archive.save(), output_dir=output_dir
    )

    previous_metrics = (None, 0, 100, None)
    null_metrics = (None,) * 4
    assert collect_sorted_rows(report_df) == [
        pytest.approx(("broken", "removed", *previous_metrics, *null_metrics)),
        pytest.approx(("gone", "removed", *previous_metrics, *null_metrics)),
        pytest.approx(("new", "added", *null_metrics, None, 0, 300, 2020)),
        pytest.approx(("same", "unchanged", *previous_metrics, *previous_metrics)),
        pytest.approx(("wider", "reshaped", *previous_metrics, None, 0, 600, 2020)),
    ]
    table = OutputFolder(spark, output_dir).table("zone_metrics")
    commits = table.commits()
    rerun_df = updates.sync_zone_metrics(
        spark, release_archive.save(), output_dir=output_dir
    )
    assert table.commits() == commits and collect_sorted_rows(
        table.read(), "zone_id"
    ) == [("new",), ("same",), ("wider",)]
    assert collect_sorted_rows(rerun_df, "change_type") == [("unchanged",)] * 3


def test_ingest_rasters_reconciles_row_counts_and_loads_no_duplicates(
    spark, world, output_dir
):
    world.scene(
        1,
        "2024-07-01",
        {(0, 0): 44000, (1, 0): (45000, 8), (2, 0): (0, 0), (-99999, 0): 44000},
    )
    world.scene(2, None, {(0, 0): 44000})
    world.scene(3, "2024-07-01", {(0, 0): 44000}, grid="undefined")
    world.tile(4, {(0, 0): 0.0, (1, 0): math.nan})
    world.add(
        "scene_pixels",
        (1, 0, 0, 44000, 0),
        (4, 0, 0, 44000, 0),
        (9, 0, 0, None, 0),
        (9, 0, 0, None, 0),
    )
    world.built((0, 0), {2020: 1.0, 2025: 65535.0, 2030: 1.0})
    ingest_rasters(spark, world.save(), output_dir=output_dir)
    world.add("scene_pixels", (2, 1, 0, 44000, 0))
    data_dir = world.save()

    report_df = ingest_rasters(spark, data_dir, output_dir=output_dir)

    assert_matches_sql(report_df, "ingest_rasters", data_dir)
    reported_counts = collect_as_dict(
        report_df.groupBy("source_table").sum("stored_rows"),
        "source_table",
        "sum(stored_rows)",
    )
    assert reported_counts == {"scene_pixels": 5, "canopy_pixels": 1, "built_pixels": 1}
    assert {
        table: read_output_table(spark, output_dir, table).count()
        for table in reported_counts
    } == reported_counts
    rejection_reasons = collect_as_dict(
        read_output_table(spark, output_dir, "rejected_scene_pixels"),
        "image_id",
        "reason",
    )
    assert rejection_reasons == {
        3: "unknown_grid",
        4: "wrong_collection",
        9: "unknown_image",
    }
    assert (
        len(
            list(
                Path(output_dir).glob(
                    "scene_pixels/*/acquired_year=2024/grid_id=ea30/area_x=*"
                )
            )
        )
        == 2
    )


def test_backfill_resumes_without_recomputing_completed_slices(
    spark, world, output_dir
):
    world.zone("near", rectangle(0, -30, 30, 0))
    world.zone("far", rectangle(9000, 0, 9030, 30), location=2)
    world.scene(1, "2024-07-01", {(0, 0): 44000})
    world.tile(2, {(0, 0): 5.0})
    world.built((0, 0), {2020: 4000.0})
    with outage_before_writing("temperature", after=3):
        backfill_metrics(spark, world.save(), output_dir=output_dir)
    store = MetricStore(OutputFolder(spark, output_dir))
    area_slices = store.finished("urbanized_area")
    temperature_slices = store.finished("temperature")
    assert len(temperature_slices) == 12

    metrics_df = backfill_metrics(spark, world.save(), output_dir=output_dir)
    assert assert_matches_sql(metrics_df, "backfill_metrics", world.path) == 58
    assert (
        store.finished("urbanized_area") == area_slices
        and store.finished("temperature").items() > temperature_slices.items()
    )

    world.built((0, 0), {2010: 1000.0, 2015: 1000.0})
    metrics_df = backfill_metrics(
        spark, world.save(), output_dir=output_dir, redo=["urbanized_area/2015"]
    )
    values_by_slice = collect_as_dict(
        metrics_df.filter("zone_id = 'near'"), "slice_name", "metric_value"
    )
    assert [
        values_by_slice[name] for name in ("2010", "2015", "2020")
    ] == pytest.approx([None, 90.0, 360.0])
