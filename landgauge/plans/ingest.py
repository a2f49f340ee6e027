"""Ingest raw pixel tables into the clean raster store."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landgauge.execution import run_concurrently, materialize, hint_sort_merge_join
from landgauge.functions.bands import (
    EPOCHS,
    has_built_data,
    has_height,
    has_thermal_data,
)
from landgauge.functions.expressions import is_in
from landgauge.operators.catalog import (
    SCENE_COLLECTIONS,
    TILE_COLLECTION,
    find_orphan_pixels,
)
from landgauge.operators.raster import (
    join_images,
    max_per_pixel,
    deduplicate_image_pixels,
)
from landgauge.sources.archive import Archive
from landgauge.sources.folders import releases_scratch
from landgauge.sources.raster_store import StoredRaster, with_image_dates
from landgauge.sources.store import OutputFolder

# Image columns denormalized onto each stored pixel.
_IMAGE_COLUMNS = ("grid_id", "acquired_on", "acquired_year")


class PixelSource(NamedTuple):
    """A raw pixel table with its image or epoch key column, usable-pixel predicate and accepted collections."""

    table: str
    key: str
    usable: str
    collections: tuple[str, ...]


PIXEL_SOURCES = (
    PixelSource(
        "scene_pixels",
        "image_id",
        has_thermal_data(),
        tuple(SCENE_COLLECTIONS.values()),
    ),
    PixelSource("canopy_pixels", "image_id", has_height(), (TILE_COLLECTION,)),
    PixelSource("built_pixels", "epoch_year", has_built_data(), ()),
)


@releases_scratch
def ingest_rasters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load raw pixels into the raster store and return a row count reconciliation per image or epoch.

    Rows that match no catalogued image or epoch are quarantined in ``rejected_<table>`` with a reason. The load is
    idempotent: pixels that are already stored or quarantined are skipped. If the store is the ``raster_store``
    subdirectory of the data directory, the other jobs read their clean pixels from it.
    """
    archive = Archive(spark, data_dir)
    store = OutputFolder(spark, output_dir)
    grid_errors = archive.unusable_images().selectExpr(
        "image_id", "reason AS grid_fault"
    )
    images = materialize(
        with_image_dates(archive.table("images")).join(grid_errors, "image_id", "left")
    )
    reports = run_concurrently(
        spark,
        *(
            partial(_ingest, archive, images, store, delivery)
            for delivery in PIXEL_SOURCES
        ),
    )
    return reduce(DataFrame.union, reports)


def _ingest(
    archive: Archive, images: DataFrame, store: OutputFolder, delivery: PixelSource
) -> DataFrame:
    # List the files before reading them, so that a file arriving in between is not marked as loaded.
    files = materialize(archive.files(delivery.table).drop("path"))
    raw = archive.table(delivery.table)
    target = StoredRaster(store, delivery.table)
    join_keys = [delivery.key, "px", "py"]
    accepted, invalid_rows = _split_accepted_rejected(raw, images, delivery)
    rejected = _with_rejection_reason(invalid_rows, images, delivery).select(
        *raw.columns, "reason"
    )
    newly_rejected = rejected.distinct().join(
        hint_sort_merge_join(target.rejected.read()), join_keys, "left_anti"
    )
    run_concurrently(
        archive.spark,
        lambda: target.add(accepted, delivery.key),
        lambda: target.rejected.append(newly_rejected),
    )
    target.loaded_files.replace(files)
    return _with_rejection_reason(
        _count_pixels(raw, delivery), images, delivery
    ).selectExpr(
        f"'{delivery.table}' AS source_table",
        f"bigint({delivery.key}) AS source_key",
        "delivered_rows",
        "delivered_rows - pixels AS repeated_rows",
        "if(reason IS NULL, 0, pixels) AS rejected_rows",
        "if(reason IS NULL, pixels - usable_pixels, 0) AS masked_rows",
        "if(reason IS NULL, usable_pixels, 0) AS stored_rows",
    )


def _split_accepted_rejected(
    raw: DataFrame, images: DataFrame, delivery: PixelSource
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated usable pixels of accepted images or epochs, and all rows of rejected ones."""
    usable_pixels = raw.filter(delivery.usable)
    bands = raw.drop(delivery.key, "px", "py").columns
    if not delivery.collections:
        is_valid_epoch = is_in(delivery.key, EPOCHS)
        return max_per_pixel(
            usable_pixels.filter(is_valid_epoch), bands, by=[delivery.key]
        ), raw.filter(f"NOT {is_valid_epoch}")
    valid_images = images.filter(f"{_image_rejection_reason(delivery)} IS NULL").select(
        "image_id", *_IMAGE_COLUMNS
    )
    return deduplicate_image_pixels(
        join_images(usable_pixels, valid_images), bands, _IMAGE_COLUMNS
    ), find_orphan_pixels(raw, valid_images)


def _count_pixels(raw: DataFrame, delivery: PixelSource) -> DataFrame:
    """Count rows per image or epoch, using bitmaps for the distinct ``pixels`` and ``usable_pixels`` counts."""
    bit_mask = "shiftleft(1L, int(px & 63))"
    return (
        raw.groupBy(delivery.key, expr("shiftright(px, 6)"), "py")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"bit_or({bit_mask}) AS present"),
            expr(f"bit_or(if({delivery.usable}, {bit_mask}, 0L)) AS usable"),
        )
        .groupBy(delivery.key)
        .agg(
            expr("sum(row_count) AS delivered_rows"),
            expr("sum(bit_count(present)) AS pixels"),
            expr("sum(bit_count(usable)) AS usable_pixels"),
        )
    )


def _with_rejection_reason(
    df: DataFrame, images: DataFrame, delivery: PixelSource
) -> DataFrame:
    """Add the rejection reason for each row's image or epoch (null if accepted) and, for images, the grid and date."""
    if not delivery.collections:
        return df.selectExpr(
            "*",
            f"if({is_in('epoch_year', EPOCHS)}, NULL, 'unsupported_epoch') AS reason",
        )
    reason_expr = f"{_image_rejection_reason(delivery)} AS reason"
    return df.join(images, "image_id", "left").selectExpr(
        *df.columns, *_IMAGE_COLUMNS, reason_expr
    )


def _image_rejection_reason(delivery: PixelSource) -> str:
    return f"""CASE
        WHEN collection_name IS NULL THEN 'unknown_image'
        WHEN grid_fault IS NOT NULL THEN grid_fault
        WHEN NOT {is_in("collection_name", delivery.collections)} THEN 'wrong_collection'
    END"""
