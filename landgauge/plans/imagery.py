"""Read an archive's rasters, filtered, cleaned and aligned to their analysis grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landgauge.functions.bands import EPOCHS
from landgauge.functions.grid import Grid
from landgauge.functions.seasons import Season
from landgauge.operators import catalog
from landgauge.operators.built import stack_epochs, filter_usable_built_pixels
from landgauge.operators.canopy import align_heights, max_mosaic
from landgauge.operators.catalog import MAIN_MISSION, MISSIONS
from landgauge.operators.pruning import (
    id_pushdown_predicate,
    prune_footprints,
    prune_pixels,
)
from landgauge.operators.raster import with_sheets
from landgauge.operators.thermal import clear_observations, temporal_mean
from landgauge.sources.archive import Archive

# Default season for jobs that measure current heat.
HOT_SEASON = Season(2024, "summer")


class Imagery:
    """Raster reader for an archive. If ``places`` (bounding boxes in degrees) is set, pixels outside may be pruned.

    With ``by_footprints``, a large catalog is joined to the pixels by image footprint, which saves a pixel scan.
    """

    def __init__(
        self,
        archive: Archive,
        places: DataFrame | None = None,
        by_footprints: bool = False,
    ):
        self.archive = archive
        self.places = places
        self.by_footprints = by_footprints

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Imagery:
        """Open all imagery in a data directory."""
        return cls(Archive(spark, data_dir))

    def scenes(self, missions: Sequence[int] = MISSIONS) -> DataFrame:
        """Return the catalog rows for the given missions' scenes, including undated ones."""
        return catalog.scenes(self.archive.catalogued(), missions)

    def dated_scenes(self, missions: Sequence[int] = MISSIONS) -> DataFrame:
        """Return the catalog rows for the given missions' scenes that have an acquisition date."""
        return self.scenes(missions).filter("acquired_at IS NOT NULL")

    def seasonal_scenes(
        self, seasons: Sequence[Season], missions: Sequence[int] = (MAIN_MISSION,)
    ) -> DataFrame:
        """Return the catalog rows for scenes that match the given seasons."""
        return catalog.filter_by_seasons(self.scenes(missions), seasons)

    def tiles(self) -> DataFrame:
        """Return the catalog rows for the canopy tiles."""
        return catalog.tiles(self.archive.catalogued())

    def observations(
        self, scenes: DataFrame, scene_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the scenes' cloud-free observations, retaining ``scene_columns``."""
        return clear_observations(
            *self._select("scene_pixels", scenes),
            self.archive.thermal_grid,
            scene_columns,
        )

    def dated_observations(
        self, *scene_columns: str, **derived_columns: str
    ) -> DataFrame:
        """Return cloud-free observations from all dated scenes, with the given scene and scene-derived columns."""
        scenes = self.dated_scenes().selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in derived_columns.items())
        )
        return self.observations(scenes, [*scene_columns, *derived_columns])

    def composite(self, season: Season = HOT_SEASON) -> DataFrame:
        """Return the mean temperature composite for a season."""
        return temporal_mean(self.observations(self.seasonal_scenes([season])))

    def composites(self, seasons: Sequence[Season]) -> DataFrame:
        """Return the mean temperature composites for several seasons, keyed by ``season_no``."""
        return temporal_mean(
            self.observations(self.seasonal_scenes(seasons), ["season_no"]),
            ["season_no"],
        )

    def heights(
        self,
        min_height: float | None = None,
        grid: Grid | None = None,
        tiles: DataFrame | None = None,
    ) -> DataFrame:
        """Return canopy heights aligned to ``grid``, before mosaicking. Defaults to all tiles and the canopy grid."""
        pixels, tiles = self._select(
            "canopy_pixels", self.tiles() if tiles is None else tiles
        )
        return align_heights(
            pixels, tiles, grid or self.archive.canopy_grid, min_height
        )

    def mosaic(self, min_height: float | None = None) -> DataFrame:
        """Return the mosaic's ``px``, ``py``, ``height_m`` and ground ``pixel_m2``, with an optional minimum height."""
        area_expr = self.archive.canopy_grid.pixel_area()
        return max_mosaic(self.heights(min_height)).selectExpr(
            "*", f"{area_expr} AS pixel_m2"
        )

    def built(self, epoch: int) -> DataFrame:
        """Return the usable ``built_surface`` pixels for an epoch."""
        return filter_usable_built_pixels(self._built_pixels(), [epoch]).drop(
            "epoch_year"
        )

    def built_stack(self, epochs: Sequence[int] = EPOCHS) -> DataFrame:
        """Return the built surface raster with one band per epoch."""
        return stack_epochs(self._built_pixels(), epochs)

    def _select(
        self, table_name: str, images: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``(pixels, images)``, pruning images to ``places`` and pushing their IDs down where possible."""
        if self.places is not None:
            images = prune_footprints(
                catalog.with_footprints(images), self.places
            ).select(images.columns)
        pixels = self.archive.usable_pixels(table_name, images).filter(
            id_pushdown_predicate(images, "image_id")
        )
        return pixels, with_sheets(images, pixels) if self.by_footprints else images

    def _built_pixels(self) -> DataFrame:
        pixels = self.archive.usable_pixels("built_pixels")
        return (
            pixels
            if self.places is None
            else prune_pixels(pixels, self.places, self.archive.built_grid)
        )
