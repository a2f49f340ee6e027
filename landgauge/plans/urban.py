"""Jobs that analyse urban growth at the pixel, patch and zone level."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landgauge.execution import materialize
from landgauge.functions.bands import EPOCHS, EPOCH_STEP, is_urban
from landgauge.operators import built
from landgauge.operators.built import (
    CURRENT_EPOCH,
    band_name,
    filter_usable_built_pixels,
)
from landgauge.operators.components import label_patches
from landgauge.operators.contours import PATCH_KEY, trace_rings
from landgauge.operators.tiles import with_neighbour_totals
from landgauge.operators.wavefront import grow_from_seeds
from landgauge.operators.zonal import join_zone_values
from landgauge.plans.study import Study
from landgauge.sources.archive import Archive
from landgauge.sources.folders import releases_scratch
from landgauge.sources.store import OutputFolder


@releases_scratch
def stack_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the built surface into one raster with a band per epoch, null where an epoch is masked."""
    return built.stack_epochs(_built_pixels(spark, data_dir))


@releases_scratch
def pixel_urbanization_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pixel's first urban epoch and flag pixels that later dropped below the urban threshold."""
    first_urban_year = f"min(if({is_urban()}, epoch_year, NULL))"
    return (
        filter_usable_built_pixels(_built_pixels(spark, data_dir))
        .groupBy("px", "py")
        .agg(
            expr("count(*) AS epoch_count"),
            expr(f"{first_urban_year} AS urbanization_year"),
            expr(
                f"(max(if({is_urban()}, NULL, epoch_year)) > {first_urban_year}) IS TRUE AS fell_back"
            ),
        )
    )


@releases_scratch
def built_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the land-cover transition matrix: pixel counts per epoch by previous and current class."""

    def classify(surface: str) -> str:
        return (
            f"CASE WHEN {surface} IS NULL THEN 'unknown' WHEN {surface} = 0D THEN 'unbuilt' "
            f"WHEN {is_urban(surface)} THEN 'urban' ELSE 'sparse' END"
        )

    return (
        _load_epoch_pairs(spark, data_dir)
        .selectExpr(
            "epoch_year",
            f"{classify('earlier')} AS from_class",
            f"{classify('later')} AS to_class",
        )
        .groupBy("epoch_year", "from_class", "to_class")
        .agg(expr("count(*) AS pixel_count"))
    )


@releases_scratch
def urban_expansion_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify newly urban pixels as leapfrog, extension or infill by their urban neighbours in the previous epoch."""
    candidates = _load_epoch_pairs(spark, data_dir).filter(
        f"earlier IS NOT NULL AND {is_urban('greatest(earlier, later)')}"
    )
    flagged = candidates.selectExpr(
        "epoch_year", "px", "py", f"double({is_urban('earlier')}) AS was_urban"
    )
    return (
        with_neighbour_totals(flagged, "was_urban", reach=1, by=["epoch_year"])
        .filter("was_urban = 0")
        .selectExpr(
            "epoch_year",
            "px",
            "py",
            "int(neighbour_sum) AS urban_neighbours",
            "CASE WHEN neighbour_sum = 0 THEN 'leapfrog' WHEN neighbour_sum <= 4 THEN 'extension' ELSE 'infill' END"
            " AS growth_type",
        )
    )


@releases_scratch
def urban_patches(
    spark: SparkSession, data_dir: str, *, epoch: int = CURRENT_EPOCH
) -> DataFrame:
    """Compute the size and perimeter of each urban patch (a 4-connected component of urban pixels)."""
    return (
        _load_urban_patches(spark, data_dir, epoch)
        .groupBy("anchor_px", "anchor_py")
        .agg(
            expr("count(*) AS pixel_count"),
            expr("sum(built_surface) AS built_m2"),
            expr("sum(open_sides) AS border_sides"),
        )
    )


@releases_scratch
def urban_footprint_polygons(
    spark: SparkSession,
    data_dir: str,
    *,
    epoch: int = CURRENT_EPOCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Polygonize each urban patch, including holes and without smoothing, and return one row per vertex.

    Also writes the polygons as a ``zones`` layer with one location per patch, so they can be used like any other zones.
    """
    grid = Archive(spark, data_dir).built_grid
    corners = trace_rings(_load_urban_patches(spark, data_dir, epoch))
    vertices = materialize(
        corners.selectExpr(
            "* EXCEPT (vx, vy)",
            f"{grid.x('vx', grid.crs)} AS x",
            f"{grid.y('vy', grid.crs)} AS y",
        )
    )
    layer = (
        vertices.groupBy(*PATCH_KEY, "ring_no")
        .agg(
            expr(
                "sort_array(collect_list(struct(vertex_no, struct(x, y) AS vertex))).vertex AS ring"
            )
        )
        .groupBy(*PATCH_KEY)
        .agg(
            expr(
                "array(sort_array(collect_list(struct(ring_no, ring))).ring) AS polygons"
            )
        )
        .selectExpr(
            f"concat_ws('/', 'urban', {epoch}, anchor_px, anchor_py) AS zone_id",
            "shiftleft(anchor_py, 32) + anchor_px AS location_id",
            "0L AS zone_ord",
            f"'{grid.crs}' AS crs",
            "polygons",
            f"to_json(named_struct('layer', 'urban_footprint', 'epoch', {epoch})) AS props_json",
        )
    )
    OutputFolder(spark, output_dir).publish("zones", layer)
    return vertices


@releases_scratch
def urban_patch_mergers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each epoch's urban patches as new, continued or merged by their parents in the previous epoch."""
    urban_pixels = (
        filter_usable_built_pixels(_built_pixels(spark, data_dir))
        .filter(is_urban())
        .drop("built_surface")
    )
    window = "OVER (PARTITION BY px, py ORDER BY epoch_year)"
    parent = f"if(lag(epoch_year) {window} = epoch_year - {EPOCH_STEP}, lag((anchor_px, anchor_py)) {window}, NULL)"
    return (
        label_patches(urban_pixels, by=["epoch_year"])
        .selectExpr("*", f"{parent} AS parent")
        .filter(f"epoch_year > {EPOCHS[0]}")
        .groupBy("epoch_year", "anchor_px", "anchor_py")
        .agg(
            expr("count(*) AS pixel_count"),
            expr("count(DISTINCT parent) AS parent_count"),
            expr("count(parent) AS inherited_pixels"),
        )
        .selectExpr(
            "*",
            "CASE parent_count WHEN 0 THEN 'new' WHEN 1 THEN 'continued' ELSE 'merged' END AS origin",
        )
    )


@releases_scratch
def distance_to_urban(
    spark: SparkSession, data_dir: str, *, epoch: int = CURRENT_EPOCH
) -> DataFrame:
    """Count the steps on each pixel's shortest path to urban land, avoiding nodata pixels; null if unreachable."""
    pixels = filter_usable_built_pixels(_built_pixels(spark, data_dir), [epoch])
    seeded = pixels.selectExpr("px", "py", f"if({is_urban()}, 1D, NULL) AS urban")
    return grow_from_seeds(seeded, "urban").selectExpr("px", "py", "step AS step_count")


@releases_scratch
def zonal_sum_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's built area per epoch, its share of the zone and its ratio to the previous epoch."""
    study = Study.open(spark, data_dir)
    pairs = join_zone_values(study.zones, study.built_areas()).selectExpr(
        "zone_id", "area_m2", _unpivot_epoch_pairs(EPOCHS)
    )
    return pairs.selectExpr(
        "zone_id",
        "epoch_year",
        "later AS urbanized_area_m2",
        "later / area_m2 AS built_share",
        "try_divide(later, earlier) AS growth_factor",
    )


def _built_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("built_pixels")


def _load_urban_patches(spark: SparkSession, data_dir: str, epoch: int) -> DataFrame:
    return label_patches(
        filter_usable_built_pixels(_built_pixels(spark, data_dir), [epoch])
        .filter(is_urban())
        .drop("epoch_year")
    )


def _load_epoch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_epochs(spark, data_dir).selectExpr(
        "px", "py", _unpivot_epoch_pairs(EPOCHS[1:])
    )


def _unpivot_epoch_pairs(epochs: Sequence[int]) -> str:
    """Build SQL that unpivots epoch columns to ``epoch_year``, ``earlier`` (previous value) and ``later`` (current)."""
    prev_bands = {epoch: band_name(previous) for previous, epoch in pairwise(EPOCHS)}
    stack_args = ", ".join(
        f"{epoch}, {prev_bands.get(epoch, 'double(NULL)')}, {band_name(epoch)}"
        for epoch in epochs
    )
    return f"stack({len(epochs)}, {stack_args}) AS (epoch_year, earlier, later)"
