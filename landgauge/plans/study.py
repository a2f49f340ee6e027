"""A set of zones and the imagery used to compute their zonal statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor

from landgauge.execution import run_concurrently, materialize, spread
from landgauge.functions.bands import EPOCHS
from landgauge.functions.grid import Grid
from landgauge.functions.seasons import Season
from landgauge.operators.blocks import compute_bitmap_weights, block_coverage
from landgauge.operators.built import CURRENT_EPOCH, band_name
from landgauge.operators.canopy import TREE_HEIGHT_M, build_height_bitmaps
from landgauge.operators.catalog import count_footprints, with_footprints
from landgauge.operators.checks import require_no_violations
from landgauge.operators.coverage import compact_coverage, join_coverage
from landgauge.operators.locations import parse_location_features, validate_collections
from landgauge.operators.zonal import (
    join_zone_values,
    first_urbanized_epoch,
    zonal_mean,
    zonal_sum,
    zonal_sums,
)
from landgauge.operators.zones import bounding_boxes, prepare_zones, valid_zones
from landgauge.plans.imagery import HOT_SEASON, Imagery
from landgauge.sources.archive import Archive


class Study:
    """Validates zones once and provides the zonal statistics that jobs combine.

    ``inspected`` holds all zones, ``zones`` the valid ones and ``boxes`` their bounding box per ``location_id``.
    Statistics are keyed by ``zone_key``; use ``join_zone_values`` to join them to the zones.
    See ``Imagery`` for ``by_footprints``.
    """

    def __init__(self, archive: Archive, zones: DataFrame, by_footprints: bool = False):
        self.archive = archive
        self.inspected = prepare_zones(spread(zones, "zone_id"))
        self.zones = valid_zones(self.inspected)
        self.boxes = bounding_boxes(self.zones).drop("zone_count")
        self.imagery = Imagery(archive, self.boxes, by_footprints)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Study:
        """Create a study of all stored zones."""
        archive = Archive(spark, data_dir)
        return cls(archive, archive.table("zones").drop("props_json"))

    @classmethod
    def with_census(
        cls, spark: SparkSession, data_dir: str, inhabited_only: bool = False
    ) -> Study:
        """Create a study of the stored zones with a ``residents`` column, null where census data is missing."""
        archive = Archive(spark, data_dir)
        residents = archive.table("population").selectExpr(
            "zone_id", "pobtot AS residents"
        )
        zones = (
            archive.table("zones").drop("props_json").join(residents, "zone_id", "left")
        )
        return cls(archive, zones.filter("residents > 0") if inhabited_only else zones)

    @classmethod
    def of_location(cls, spark: SparkSession, data_dir: str, path: str) -> Study:
        """Create a study of a GeoJSON file's features as location 0. Raise if any feature is invalid."""
        document = spark.read.text(str(path), wholetext=True).selectExpr(
            "0L AS location_id", "value AS text"
        )
        study = cls(Archive(spark, data_dir), parse_location_features(document))
        validation = validate_collections(
            study.inspected, ["location_id"], "is_malformed"
        ).select("location_verdict")
        require_no_violations(
            validation.filter("location_verdict != 'ok'"), f"a fault in {path}"
        )
        return study

    def zones_by_place(self) -> DataFrame:
        """Materialize the valid zones in spatial order, so that filters on their bounds benefit from data skipping."""
        return materialize(self.zones.orderBy(floor("west"), "south"))

    def locations_without(self, images: DataFrame) -> DataFrame:
        """Return the location bounding boxes that intersect no image footprint."""
        covered_locations = count_footprints(
            self.boxes, with_footprints(images), by=["location_id"]
        )
        return self.boxes.join(covered_locations, "location_id", "left_anti")

    def weigh_thermal(
        self, pixels: DataFrame, keep: Sequence[str] = ("zone_key",)
    ) -> DataFrame:
        """Join thermal-grid pixels to the zones covering them, returning one row per pair with its ``weight``."""
        return join_coverage(
            compact_coverage(self.zones, self.archive.thermal_grid, keep), pixels
        )

    def weigh_built(
        self, epochs: Sequence[int] = EPOCHS, zones: DataFrame | None = None
    ) -> DataFrame:
        """Return built-surface pixels with a band per epoch and their ``weight`` in ``zones`` (default: all valid)."""
        return self._weigh(
            partial(self.imagery.built_stack, epochs), self.archive.built_grid, zones
        )

    def weigh_canopy(
        self, thresholds: Sequence[float], by_centres: bool = False
    ) -> DataFrame:
        """Apply ``compute_bitmap_weights`` to the canopy, binned by the highest ``threshold`` each pixel reaches."""
        grid = self.archive.canopy_grid
        blocks, bitmaps = run_concurrently(
            self.archive.spark,
            lambda: block_coverage(self.zones, grid),
            lambda: build_height_bitmaps(
                self.imagery.heights(min(thresholds)), thresholds
            ),
        )
        return compute_bitmap_weights(blocks, bitmaps, grid, by_centres)

    def temperature(self, season: Season = HOT_SEASON) -> DataFrame:
        """Compute ``temperature_c`` for zones with data, averaging over time first and then over the zone."""
        weighted = self._weigh(
            partial(self.imagery.composite, season), self.archive.thermal_grid
        )
        return zonal_mean(weighted, "temperature_c")

    def temperatures(self, seasons: Sequence[Season]) -> DataFrame:
        """Compute ``temperature_c`` for each zone and ``season_no`` with data."""
        weighted = self._weigh(
            partial(self.imagery.composites, seasons), self.archive.thermal_grid
        )
        return zonal_mean(weighted, "temperature_c", by=["zone_key", "season_no"])

    def tree_area(self, min_height: float = TREE_HEIGHT_M) -> DataFrame:
        """Compute ``tree_coverage_m2`` for zones that have tree pixels."""
        return zonal_sum(
            self.weigh_canopy([min_height]), "pixel_m2", "tree_coverage_m2"
        )

    def built_areas(
        self, epochs: Sequence[int] = EPOCHS, zones: DataFrame | None = None
    ) -> DataFrame:
        """Compute built area for zones that cover stored pixels, with one column per epoch named after its band."""
        return zonal_sums(self.weigh_built(epochs, zones), map(band_name, epochs))

    def with_trees(self, min_height: float = TREE_HEIGHT_M) -> DataFrame:
        """Return the valid zones with ``tree_coverage_m2`` and ``tree_share``."""
        return _with_tree_share(
            join_zone_values(self.zones, self.tree_area(min_height))
        )

    def with_urbanization_year(
        self, epochs: Sequence[int] = EPOCHS, zones: DataFrame | None = None
    ) -> DataFrame:
        """Add ``urbanization_year``, computed over ``epochs``, to ``zones`` (default: all valid zones)."""
        zone_built_areas = join_zone_values(
            self.zones if zones is None else zones, self.built_areas(epochs, zones)
        )
        return zone_built_areas.selectExpr(
            "*", f"{first_urbanized_epoch(epochs)} AS urbanization_year"
        )

    def indicators(self) -> DataFrame:
        """Return the valid zones with all four metrics at default parameters, ``tree_share`` and ``built_share``."""
        zonal_stats = run_concurrently(
            self.archive.spark, self.temperature, self.tree_area, self.built_areas
        )
        return _with_tree_share(join_zone_values(self.zones, *zonal_stats)).selectExpr(
            "*",
            f"{band_name(CURRENT_EPOCH)} AS urbanized_area_m2",
            f"{band_name(CURRENT_EPOCH)} / area_m2 AS built_share",
            f"{first_urbanized_epoch()} AS urbanization_year",
        )

    def _weigh(
        self,
        load_raster: Callable[[], DataFrame],
        grid: Grid,
        zones: DataFrame | None = None,
    ) -> DataFrame:
        """Join a raster to the zone coverage. Both are built concurrently, since each triggers small Spark jobs."""
        build_coverage = partial(
            compact_coverage, self.zones if zones is None else zones, grid
        )
        return join_coverage(
            *run_concurrently(self.archive.spark, build_coverage, load_raster)
        )


def _with_tree_share(zones: DataFrame) -> DataFrame:
    """Add ``tree_share``. Masked canopy counts as treeless, so zones without tree pixels get 0 rather than null."""
    return zones.fillna({"tree_coverage_m2": 0.0}).selectExpr(
        "*", "tree_coverage_m2 / area_m2 AS tree_share"
    )
