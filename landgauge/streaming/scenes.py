"""Streaming jobs for thermal scene pixels and catalog entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from landgauge.functions.expressions import floor_div
from landgauge.functions.seasons import SEASONS, season_columns, utc_date
from landgauge.incremental.spells import HotSpellTable
from landgauge.incremental.temperatures import TemperatureLedger
from landgauge.operators import catalog
from landgauge.operators.catalog import (
    DELAY_MICROS,
    MAIN_MISSION,
    MICROS_PER_HOUR,
    REVISIT_DAYS,
    is_late,
)
from landgauge.operators.thermal import clear_observations
from landgauge.plans.study import Study
from landgauge.sources.archive import Archive
from landgauge.sources.folders import releases_scratch
from landgauge.sources.store import OutputFolder
from landgauge.streaming.quarantine import with_quarantine
from landgauge.streaming.runner import run_stream


@releases_scratch
def stream_seasonal_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each zone's seasonal temperatures and their underlying observations as pixels arrive."""
    study = Study.open(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    archive = study.archive
    aggregator = TemperatureLedger.by_season(
        output, study.zones_by_place(), archive.thermal_grid
    )

    def merge(pixels: DataFrame) -> None:
        scenes = study.imagery.seasonal_scenes(SEASONS)
        aggregator.merge(
            clear_observations(
                pixels, scenes, archive.thermal_grid, [aggregator.period]
            )
        )
        aggregator.compact()

    pixels = archive.stream("scene_pixels", files_per_batch)
    merge_or_quarantine = with_quarantine(archive, output, "scene_pixels", merge)
    run_stream(
        "seasonal_temperature", pixels, output, merge_or_quarantine, poll_seconds
    )
    return aggregator.temperatures.read().selectExpr(
        "zone_id", *season_columns(), "pixel_count", "clear_count", "temperature_c"
    )


@releases_scratch
def stream_heat_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_c: float = 35.0,
    min_days: int = 2,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track spells in which a zone is hot on consecutive clear overpasses, revising them for late-arriving pixels."""
    study = Study.open(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    archive = study.archive
    aggregator = TemperatureLedger.by_day(
        output, study.zones_by_place(), archive.thermal_grid
    )
    spells = HotSpellTable(output, aggregator.temperatures, threshold_c, min_days)

    def merge(pixels: DataFrame) -> None:
        scenes = study.imagery.dated_scenes([MAIN_MISSION])
        aggregator.merge(
            clear_observations(
                pixels, scenes, archive.thermal_grid, [aggregator.period]
            )
        )
        spells.catch_up()
        aggregator.compact()

    merge_or_quarantine = with_quarantine(archive, output, "scene_pixels", merge)
    run_stream(
        "heat_spells",
        archive.stream("scene_pixels", files_per_batch),
        output,
        merge_or_quarantine,
        poll_seconds,
    )
    return spells.read()


@releases_scratch
def stream_scene_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Monitor the imagery feed: scene count, late scene count and maximum delay per mission and revisit cycle.

    The state is only one row per mission and cycle (46 cycles a year), so windows never need to be evicted.
    """
    archive = Archive(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    scene_stream = catalog.scenes(
        archive.catalogued(archive.stream("images", files_per_batch))
    )
    cycle_stats = (
        scene_stream.groupBy(
            "collection_name", window("acquired_at", f"{REVISIT_DAYS} days")
        )
        .agg(
            expr("count(*) AS scene_count"),
            expr(f"count_if({is_late()}) AS late_count"),
            expr(f"max({floor_div(DELAY_MICROS, MICROS_PER_HOUR)}) AS max_delay_hours"),
        )
        .withColumn("window", expr(utc_date("window.start")))
        .withColumnRenamed("window", "window_start")
    )
    table = output.table(
        "scene_arrivals", cycle_stats.schema, keys=["collection_name", "window_start"]
    )

    def upsert(updates: DataFrame) -> None:
        table.append(updates.repartition(1))
        table.compact()

    run_stream("scene_arrivals", cycle_stats, output, upsert, poll_seconds)
    return table.read()
