"""Raster products clipped to each location.

Output rasters store their grid as column metadata. Locations whose bounding box intersects no image produce no rows
and are listed in ``<job>_failed_locations``. With ``strict``, they fail the job and any existing raster is unchanged.
"""

from __future__ import annotations

import json
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from landgauge.errors import ParameterError, require_positive
from landgauge.execution import run_concurrently, materialize
from landgauge.functions.crs import LON_LAT
from landgauge.functions.expressions import is_in
from landgauge.functions.grid import Grid
from landgauge.functions.seasons import Season
from landgauge.operators.canopy import TREE_HEIGHT_M
from landgauge.operators.catalog import filter_acquired_between, with_footprints
from landgauge.operators.checks import require_no_violations
from landgauge.operators.coverage import compact_coverage, join_coverage
from landgauge.operators.raster import (
    PLOT,
    aggregate_per_pixel,
    box_cells,
    box_extents,
    clip_to_boxes,
    covered_cells,
    deduplicate_image_pixels,
    unmask,
    with_cells,
)
from landgauge.operators.rectangles import BOUNDS, join_rectangles
from landgauge.operators.thermal import temporal_mean
from landgauge.operators.zones import prepare_zones
from landgauge.plans.imagery import HOT_SEASON, Imagery
from landgauge.plans.metrics import run_with_check, report_failed_locations
from landgauge.plans.study import Study
from landgauge.sources.folders import releases_scratch
from landgauge.sources.geojson import GEOMETRY_SCHEMA, parse_document, parse_polygons
from landgauge.sources.metadata import with_grid, with_units
from landgauge.sources.store import OutputFolder

_CELL_KEY = ["location_id", "cell_x", "cell_y"]


@releases_scratch
def temperature_raster(
    spark: SparkSession,
    data_dir: str,
    *,
    mission: int = 8,
    start: date = date(2024, 3, 1),
    end: date = date(2024, 9, 1),
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a mission's cloud-free mean temperature over ``[start, end)``, clipped to each bounding box."""
    study = Study.open(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    grid = study.archive.thermal_grid
    scenes = filter_acquired_between(study.imagery.scenes([mission]), start, end)

    def write_raster() -> DataFrame:
        clipped = clip_to_boxes(
            temporal_mean(study.imagery.observations(scenes)), study.boxes, grid
        )
        raster = clipped.select(
            "location_id", "px", "py", "clear_count", "temperature_c"
        )
        return output.publish(
            "temperature_raster",
            with_grid(with_units(raster, temperature_c="degC"), grid),
        )

    def write_failures() -> None:
        report_failed_locations(study, scenes, output, "temperature_raster", strict)

    return run_with_check(spark, strict, write_failures, write_raster)[1]


@releases_scratch
def tree_area_raster(
    spark: SparkSession,
    data_dir: str,
    *,
    min_tree_height: float = TREE_HEIGHT_M,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the ground area of every tree pixel in each bounding box as a sparse raster.

    All other pixels are 0 and aren't stored; ``tree_area_extents`` records each raster's size and that fill value.
    """
    study = Study.open(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    grid = study.archive.canopy_grid

    def write_raster() -> DataFrame:
        clipped = clip_to_boxes(
            study.imagery.mosaic(min_tree_height), study.boxes, grid
        )
        raster = clipped.selectExpr(
            "location_id", "px", "py", "pixel_m2 AS tree_coverage_m2"
        )
        return output.publish(
            "tree_area_raster",
            with_grid(with_units(raster, tree_coverage_m2="m2"), grid),
        )

    def write_extents() -> None:
        extents = box_extents(
            _boxes_with_tiles(study, output, "tree_area_raster", strict), grid
        )
        metadata_columns = {
            name: lit(value)
            for name, value in (grid.describe() | {"fill_value": 0.0}).items()
        }
        output.publish("tree_area_extents", extents.withColumns(metadata_columns))

    return run_with_check(spark, strict, write_extents, write_raster)[1]


@releases_scratch
def tree_fraction_raster(
    spark: SparkSession,
    data_dir: str,
    *,
    min_tree_height: float = TREE_HEIGHT_M,
    factor: int = 30,
    clip: dict | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the fraction of tree pixels per cell of ``factor`` by ``factor`` pixels; masked pixels count as non-tree.

    Only pixels in the location's bounding box are counted. If ``clip`` is given, as a GeoJSON Polygon or
    MultiPolygon in degrees, pixels must also be covered by that geometry.
    """
    require_positive(factor=factor)
    study = Study.open(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    grid = study.archive.canopy_grid
    clip_mask = None if clip is None else _region_coverage(spark, clip, grid)

    def count_tree_pixels() -> DataFrame:
        tree_pixels = study.imagery.mosaic(min_tree_height)
        covered = (
            tree_pixels if clip_mask is None else join_coverage(clip_mask, tree_pixels)
        )
        clipped = clip_to_boxes(covered.select("px", "py"), study.boxes, grid)
        return materialize(
            with_cells(clipped, factor)
            .groupBy(_CELL_KEY)
            .agg(expr("count(*) AS tree_pixels"))
        )

    boxes, counts = run_with_check(
        spark,
        strict,
        lambda: _boxes_with_tiles(study, output, "tree_fraction_raster", strict),
        count_tree_pixels,
    )
    cells = (
        box_cells(boxes, grid, factor)
        if clip_mask is None
        else covered_cells(clip_mask, boxes, grid, factor)
    )
    filled = unmask(counts, cells, _CELL_KEY, {"tree_pixels": 0})
    raster = filled.selectExpr(
        "*", "tree_pixels / pixel_count AS tree_coverage_fraction"
    )
    coarse_grid = grid.resized(grid.cell_size * factor)
    return output.publish(
        "tree_fraction_raster", with_grid(raster, coarse_grid, ("cell_x", "cell_y"))
    )


@releases_scratch
def first_grid_mosaic(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a maximum canopy height mosaic per location, on the grid of its first tile rather than a common grid.

    The raster is partitioned by ``grid_id``, and ``first_grid_mosaic_grids`` defines each location's grid.
    """
    study = Study.open(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    tiles = study.imagery.tiles()
    archive = study.archive
    _, intersections = run_with_check(
        spark,
        strict,
        lambda: report_failed_locations(
            study, tiles, output, "first_grid_mosaic", strict
        ),
        lambda: materialize(join_rectangles(study.boxes, with_footprints(tiles))),
    )
    first_grids = intersections.groupBy("location_id", *BOUNDS).agg(
        expr("min_by(grid_id, (image_ord, image_id)) AS grid_id")
    )
    boxes = output.publish(
        "first_grid_mosaic_grids", archive.with_grids(first_grids)
    ).select(first_grids.columns)

    def build_mosaic(grid: Grid) -> DataFrame:
        grid_boxes = boxes.filter(is_in("grid_id", [grid.grid_id]))
        location_tiles = intersections.join(
            grid_boxes, "location_id", "left_semi"
        ).select("location_id", "image_id")
        heights = Imagery(archive).heights(
            grid=grid,
            tiles=materialize(tiles.join(location_tiles, "image_id", "left_semi")),
        )
        clipped = clip_to_boxes(
            deduplicate_image_pixels(heights, ["height_m"]),
            grid_boxes,
            grid,
            location_tiles,
        )
        group_keys = [PLOT, "location_id", "grid_id"]
        return aggregate_per_pixel(
            clipped,
            group_keys,
            height_m=("max", "height_m"),
            tile_count=("count", "height_m"),
        )

    grids = [
        archive.grid(row.grid_id)
        for row in boxes.select("grid_id").distinct().collect()
    ] or [archive.canopy_grid]
    mosaic = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(build_mosaic, grid) for grid in grids)),
    ).drop(PLOT)
    return output.publish(
        "first_grid_mosaic", with_units(mosaic, height_m="m"), partition_by=["grid_id"]
    )


@releases_scratch
def clip_to_zones(
    spark: SparkSession, data_dir: str, *, season: Season = HOT_SEASON
) -> DataFrame:
    """Clip a season's temperature raster to each location's zone polygons rather than to its bounding box."""
    study = Study.open(spark, data_dir)
    return (
        study.weigh_thermal(
            study.imagery.composite(season), keep=["zone_key", "location_id"]
        )
        .groupBy("location_id", "px", "py")
        .agg(
            expr("count(*) AS zone_count"), expr("max(temperature_c) AS temperature_c")
        )
    )


def _boxes_with_tiles(
    study: Study, output: OutputFolder, job_name: str, strict: bool
) -> DataFrame:
    failed_locations = report_failed_locations(
        study, study.imagery.tiles(), output, job_name, strict
    )
    return study.boxes.join(failed_locations, "location_id", "left_anti")


def _region_coverage(spark: SparkSession, geometry: dict, grid: Grid) -> DataFrame:
    region = prepare_zones(
        spark.range(1)
        .select(lit(json.dumps(geometry)).alias("text"))
        .selectExpr(f"{parse_document('text', GEOMETRY_SCHEMA)} AS geometry")
        .selectExpr(f"'{LON_LAT}' AS crs", f"{parse_polygons('geometry')} AS polygons")
    )
    require_no_violations(
        region.select("reason").dropna(), "a fault in the clip region", ParameterError
    )
    return materialize(
        compact_coverage(region, grid, max_listed=0).drop("zone_key", "weight")
    )
