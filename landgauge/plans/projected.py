"""Metrics for zones and imagery in UTM and Mollweide, the CRSs in which both are usually published.

Other jobs reject these CRSs. Both jobs here write their result table, sorted in zone order and with unit metadata,
and ``invalid_zones``. Locations never fail: a value is null when there are no usable pixels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from landgauge.execution import run_concurrently, materialize, spread
from landgauge.functions.bands import EPOCHS, is_clear
from landgauge.functions.expressions import is_in
from landgauge.functions.projections import CYLINDRICAL, family_of
from landgauge.functions.seasons import Season
from landgauge.metrics import COLUMN_OF_METRIC, METRICS, TEMPERATURE, URBANIZED_AREA
from landgauge.operators.built import band_name, stack_epochs
from landgauge.operators.coverage import compact_coverage, join_coverage
from landgauge.operators.pruning import id_pushdown_predicate
from landgauge.operators.raster import (
    IN_FOOTPRINT,
    align,
    footprint_in_pixels,
    max_per_pixel,
)
from landgauge.operators.thermal import temporal_mean
from landgauge.operators.warp import Plane, native_coverage, warp
from landgauge.operators.zonal import (
    join_zone_values,
    first_urbanized_epoch,
    zonal_mean,
    zonal_sums,
)
from landgauge.operators.zones import reproject_native_zones, invalid_zones
from landgauge.plans.metrics import ZONE_ORDER
from landgauge.plans.study import Study
from landgauge.sources.archive import BUILT_GRID, Archive
from landgauge.sources.folders import releases_scratch
from landgauge.sources.metadata import with_units
from landgauge.sources.schemas import SCHEMAS
from landgauge.sources.store import OutputFolder

_ZONE_COLUMNS = ("location_id", "zone_id", "zone_ord")


def projected_zone_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    zones: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute all four metrics, also accepting zones declared in any WGS84 UTM CRS or in Mollweide.

    ``zones`` is an optional path to a Parquet zone layer to use instead of the stored zones table.
    """
    archive = Archive(spark, data_dir)
    zones_df = (
        archive.table("zones")
        if zones is None
        else spark.read.schema(SCHEMAS["zones"]).parquet(zones)
    )
    return measure_projected_zones(zones_df, archive, output_dir)


@releases_scratch
def measure_projected_zones(
    zones: DataFrame, archive: Archive, output_dir: str | None = None
) -> DataFrame:
    """Return each valid zone with its declared ``crs``, ground area and metrics computed with default parameters."""
    input_zones = spread(
        zones.selectExpr(*_ZONE_COLUMNS, "crs", "polygons", "crs AS declared_crs"),
        "zone_id",
    )
    study = Study(
        archive, materialize(reproject_native_zones(input_zones)), by_footprints=True
    )
    metrics = study.indicators().selectExpr(
        *_ZONE_COLUMNS, "declared_crs AS crs", "area_m2", *COLUMN_OF_METRIC.values()
    )
    return _publish(
        study,
        OutputFolder(archive.spark, output_dir),
        "projected_zone_metrics",
        metrics,
    )


@releases_scratch
def published_grid_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int,
    season: str,
    epoch: int,
    imagery_dir: str | None = None,
    built_grid: str = BUILT_GRID,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute temperature, built area and urbanization year from imagery that may be on UTM or Mollweide grids.

    Scenes are aligned to the thermal grid and merged into one composite. Built surface is a per-pixel total, so it
    is coverage-weighted on its native ``built_grid``. Imagery is read from ``imagery_dir``, which defaults to
    ``data_dir``. Images on unsupported grids are listed in ``unusable_images``.
    """
    TEMPERATURE.check({"year": year, "season": season})
    URBANIZED_AREA.check({"year": epoch})
    archive = Archive(spark, imagery_dir or data_dir, accepts_native=True)
    study = Study(archive, Archive(spark, data_dir).table("zones").drop("props_json"))
    output = OutputFolder(spark, output_dir)
    grid = archive.grid(built_grid)

    def compute_temperatures() -> DataFrame:
        observations = _observations(
            archive, study.imagery.seasonal_scenes([Season(year, season)])
        )
        return zonal_mean(
            study.weigh_thermal(temporal_mean(observations)), "temperature_c"
        )

    def compute_built_areas() -> DataFrame:
        coverage = (
            compact_coverage if family_of(grid.crs) == CYLINDRICAL else native_coverage
        )(study.zones, grid)
        weighted = join_coverage(
            coverage, stack_epochs(archive.usable_pixels("built_pixels"))
        )
        return zonal_sums(weighted, map(band_name, EPOCHS))

    *zone_values, _ = run_concurrently(
        spark,
        compute_temperatures,
        compute_built_areas,
        lambda: output.publish("unusable_images", archive.unusable_images()),
    )
    metrics = join_zone_values(study.zones, *zone_values).selectExpr(
        *_ZONE_COLUMNS,
        "temperature_c",
        f"{band_name(epoch)} AS urbanized_area_m2",
        f"{first_urbanized_epoch()} AS urbanization_year",
    )
    return _publish(study, output, "published_grid_metrics", metrics)


def _observations(archive: Archive, scenes: DataFrame) -> DataFrame:
    """Return clear observations from scenes in mixed CRSs. Each projection family scans only its own pixels."""
    grid = archive.thermal_grid
    crs_codes = [row.crs for row in scenes.select("crs").distinct().collect()]
    aligned_dfs = []
    for family in sorted(set(map(family_of, crs_codes))) or [CYLINDRICAL]:
        family_scenes = scenes.filter(
            is_in("crs", [crs for crs in crs_codes if family_of(crs) == family])
        )
        pixels = (
            archive.usable_pixels("scene_pixels", family_scenes)
            .filter(id_pushdown_predicate(family_scenes, "image_id"))
            .filter(is_clear())
        )
        if family == CYLINDRICAL:
            aligned = align(pixels, family_scenes, grid)
        else:
            scene_grids = family_scenes.selectExpr(
                "image_id", "crs", "x0", "y0", "cell_size", *footprint_in_pixels()
            )
            aligned = warp(
                pixels, Plane(family), Plane.of(grid), scene_grids, where=IN_FOOTPRINT
            )
        aligned_dfs.append(aligned.select("image_id", "px", "py", "st_b10"))
    return max_per_pixel(
        reduce(DataFrame.union, aligned_dfs), ["st_b10"], by=["image_id"]
    )


def _publish(
    study: Study, output: OutputFolder, table_name: str, df: DataFrame
) -> DataFrame:
    units = {metric.column: metric.unit for metric in METRICS.values()}
    published, _ = run_concurrently(
        output.spark,
        lambda: output.publish(
            table_name,
            with_units(materialize(df), area_m2="m2", **units).orderBy(*ZONE_ORDER),
        ),
        lambda: output.publish("invalid_zones", invalid_zones(study.inspected)),
    )
    return published.orderBy(*ZONE_ORDER)
