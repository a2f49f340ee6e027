"""Streaming job for canopy tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landgauge.incremental.canopy import IncrementalCanopyAggregator
from landgauge.operators.canopy import TREE_HEIGHT_M, align_heights, max_mosaic
from landgauge.operators.zonal import join_zone_values
from landgauge.plans.study import Study
from landgauge.sources.folders import releases_scratch
from landgauge.sources.store import OutputFolder
from landgauge.streaming.quarantine import with_quarantine
from landgauge.streaming.runner import run_stream


@releases_scratch
def stream_tree_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    min_tree_height: float = TREE_HEIGHT_M,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the canopy mosaic and each zone's tree area and maximum height as overlapping tiles arrive."""
    study = Study.open(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    grid = study.archive.canopy_grid
    aggregator = IncrementalCanopyAggregator(
        output, study.zones_by_place(), grid, min_tree_height
    )

    def merge(pixels: DataFrame) -> None:
        aggregator.merge(max_mosaic(align_heights(pixels, study.imagery.tiles(), grid)))

    pixels = study.archive.stream("canopy_pixels", files_per_batch)
    merge_or_quarantine = with_quarantine(study.archive, output, "canopy_pixels", merge)
    run_stream("tree_coverage", pixels, output, merge_or_quarantine, poll_seconds)
    return join_zone_values(
        study.zones.select("zone_id"), aggregator.trees.read(), key="zone_id"
    ).fillna({"tree_coverage_m2": 0.0})
