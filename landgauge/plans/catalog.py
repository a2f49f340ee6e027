"""Imagery availability per location. These jobs read catalog metadata, never pixel data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landgauge.functions.expressions import literal
from landgauge.functions.seasons import (
    SEASONS,
    season_columns,
    season_first_day,
    season_last_day,
)
from landgauge.operators.catalog import (
    MAIN_MISSION,
    MISSIONS,
    SCENE_COLLECTIONS,
    filter_acquired_between,
    count_footprints,
    with_footprints,
)
from landgauge.operators.rectangles import join_rectangles
from landgauge.plans.imagery import Imagery
from landgauge.plans.study import Study
from landgauge.sources.folders import releases_scratch


@releases_scratch
def select_scenes(
    spark: SparkSession,
    data_dir: str,
    *,
    mission: int = MAIN_MISSION,
    start: date = date(2023, 12, 1),
    end: date = date(2024, 2, 29),
) -> DataFrame:
    """Select a mission's scenes acquired in ``[start, end)`` that intersect each location's bounding box."""
    imagery = Imagery.open(spark, data_dir)
    footprints = with_footprints(
        filter_acquired_between(imagery.scenes([mission]), start, end)
    )
    location_scenes = join_rectangles(Study.open(spark, data_dir).boxes, footprints)
    return location_scenes.select("location_id", "image_id", "grid_id", "acquired_on")


@releases_scratch
def count_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scenes per location, mission and supported season, and include each season's date range."""
    imagery = Imagery.open(spark, data_dir)
    boxes = Study.open(spark, data_dir).boxes
    join_keys = ["location_id", "collection_name", "season_no"]
    counts = count_footprints(
        boxes, with_footprints(imagery.seasonal_scenes(SEASONS, MISSIONS)), by=join_keys
    )
    collection_seasons = (
        f"struct({literal(name)}, {season.number})"
        for name in SCENE_COLLECTIONS.values()
        for season in SEASONS
    )
    calendar = boxes.selectExpr(
        "location_id",
        f"inline(array({', '.join(collection_seasons)})) AS (collection_name, season_no)",
    )
    return calendar.join(counts, join_keys, "left").selectExpr(
        "location_id",
        "collection_name",
        *season_columns(),
        f"{season_first_day()} AS start_date",
        f"{season_last_day()} AS end_date",
        "coalesce(image_count, 0) AS scene_count",
    )


@releases_scratch
def first_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each location's mosaic grid from the first canopy tile in the catalog that intersects its bounding box."""
    imagery = Imagery.open(spark, data_dir)
    boxes = Study.open(spark, data_dir).boxes
    tile_summary = (
        join_rectangles(boxes, with_footprints(imagery.tiles()))
        .groupBy("location_id")
        .agg(
            expr("count(*) AS tile_count"),
            expr("count(DISTINCT grid_id) AS grid_count"),
            expr(
                "min_by(struct(image_id, grid_id, crs, cell_size), struct(image_ord, image_id)) AS tile"
            ),
        )
    )
    return boxes.join(tile_summary, "location_id", "left").selectExpr(
        "location_id",
        "coalesce(tile_count, 0) AS tile_count",
        "coalesce(grid_count, 0) AS grid_count",
        "tile.*",
    )
