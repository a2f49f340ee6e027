"""Readers for a job's input tables."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from landgauge.errors import DataQualityError
from landgauge.execution import scan_in_small_tasks
from landgauge.functions.crs import KNOWN_CRS
from landgauge.functions.expressions import literal, is_in
from landgauge.functions.grid import Grid
from landgauge.functions.projections import is_native_crs
from landgauge.sources.folders import exists, escape_globs
from landgauge.sources.raster_store import FILE_KEY, StoredRaster
from landgauge.sources.schemas import SCHEMAS
from landgauge.sources.store import OutputFolder

# Analysis grids for temperature (30 m), canopy (1 m) and built surface (100 m).
THERMAL_GRID = "ea30"
CANOPY_GRID = "wm1"
BUILT_GRID = "ea100"

PIXEL_TABLES = ("scene_pixels", "canopy_pixels", "built_pixels")
RASTER_STORE = "raster_store"
MAX_CONSTANT_GRIDS = 256


class Archive:
    """A directory that holds each input table as a Parquet file or directory named ``<table>.parquet``.

    UTM and Mollweide grids are supported only when ``accepts_native`` is set, for jobs that can warp them.
    """

    def __init__(self, spark: SparkSession, path: str, accepts_native: bool = False):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._has_supported_crs = f"({is_in('crs', KNOWN_CRS)} OR {accepts_native} AND {is_native_crs('crs')} IS TRUE)"

    def table(self, name: str) -> DataFrame:
        """Read a full table with its declared schema."""
        return self._read(name, f"{self.path}/{name}.parquet")

    def files(self, name: str) -> DataFrame:
        """List a table's files with their ``path`` and the ``FILE_KEY`` used to detect already ingested files."""
        listing = self.spark.read.format("binaryFile").load(
            f"{self.path}/{name}.parquet"
        )
        return listing.selectExpr(
            "path",
            f"substring_index(path, '/{name}.parquet', -1) AS name",
            "length",
            "modificationTime AS modified_at",
        )

    def usable_pixels(self, name: str, images: DataFrame | None = None) -> DataFrame:
        """Read a superset of the usable pixels of a raster, or of the given images in it.

        Ingested data is read from the archive's raster store and unioned with files that arrived since and with
        rejected rows, whose images may have been catalogued by now. The result is current even if the store is stale.
        """
        store = StoredRaster(
            OutputFolder(self.spark, f"{self.path}/{RASTER_STORE}"), name
        )
        if not store.table.commits():
            return self.table(name)
        dfs = [
            store.table.read() if images is None else store.around(images),
            store.rejected.read(),
        ]
        if exists(self.spark, f"{self.path}/{name}.parquet"):
            new_files = self.files(name).join(
                store.loaded_files.read(), list(FILE_KEY), "left_anti"
            )
            if paths := [
                escape_globs(row.path) for row in new_files.select("path").collect()
            ]:
                dfs.append(self._read(name, *paths))
        return reduce(
            DataFrame.union,
            (df.select(StructType.fromDDL(SCHEMAS[name]).names) for df in dfs),
        )

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file source requires a directory unless the path is a glob; this glob also matches a single file.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")

    def with_grids(self, images: DataFrame) -> DataFrame:
        """Add the ``crs``, ``x0``, ``y0`` and ``cell_size`` of each image's grid, or nulls if it is undefined.

        A small set of grids is inlined as a literal map. A join would inflate Catalyst's size estimate for the
        catalog, causing it to shuffle the pixels instead of broadcasting the catalog.
        """
        if not 0 < len(self._grids) <= MAX_CONSTANT_GRIDS:
            return images.join(self._supported_grids(), "grid_id", "left")
        entries = ", ".join(
            f"{literal(grid.grid_id)}, struct({', '.join(map(literal, (grid.crs, grid.x0, grid.y0, grid.cell_size)))})"
            for grid in self._grids.values()
        )
        grid_lookup = f"try_element_at(map({entries}), grid_id)"
        return images.selectExpr(
            "*", f"inline(array({grid_lookup})) AS (crs, x0, y0, cell_size)"
        )

    def catalogued(self, images: DataFrame | None = None) -> DataFrame:
        """Add grid columns to ``images`` (default: all images) and keep those that can be georeferenced."""
        return self.with_grids(
            self.table("images") if images is None else images
        ).filter("crs IS NOT NULL")

    def unusable_images(self) -> DataFrame:
        """Return the images excluded from the catalog, with their grid's ``crs`` and the ``reason``."""
        return (
            self.table("images")
            .join(self.table("grids"), "grid_id", "left")
            .filter(f"NOT {self._has_supported_crs}")
            .selectExpr(
                "image_id",
                "collection_name",
                "grid_id",
                "crs",
                "if(crs IS NULL, 'unknown_grid', 'unsupported_crs') AS reason",
            )
        )

    def grid(self, grid_id: str) -> Grid:
        """Look up a grid by ID in the ``grids`` table."""
        if grid_id in self._grids:
            return self._grids[grid_id]
        row = self._supported_grids().filter(is_in("grid_id", [grid_id])).first()
        if row is None:
            raise DataQualityError(
                f"The grids table has no grid {grid_id!r} in a supported CRS."
            )
        return Grid(**row.asDict())

    @cached_property
    def thermal_grid(self) -> Grid:
        """The grid of temperature composites."""
        return self.grid(THERMAL_GRID)

    @cached_property
    def canopy_grid(self) -> Grid:
        """The grid of the canopy mosaic."""
        return self.grid(CANOPY_GRID)

    @cached_property
    def built_grid(self) -> Grid:
        """The grid of the built-surface source data."""
        return self.grid(BUILT_GRID)

    @cached_property
    def _grids(self) -> dict[str, Grid]:
        rows = self._supported_grids().limit(MAX_CONSTANT_GRIDS + 1).collect()
        return {row.grid_id: Grid(**row.asDict()) for row in rows}

    def _read(self, name: str, *paths: str) -> DataFrame:
        def load(reader: DataFrameReader) -> DataFrame:
            return reader.schema(SCHEMAS[name]).parquet(*paths)

        return (
            scan_in_small_tasks(self.spark, load)
            if name in PIXEL_TABLES
            else load(self.spark.read)
        )

    def _supported_grids(self) -> DataFrame:
        return self.table("grids").filter(self._has_supported_crs)
