"""Incremental updates of the canopy mosaic and per-zone tree area. Tiles may arrive in any order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.execution import repartition_by_range, materialize, hint_sort_merge_join
from landgauge.functions.expressions import double
from landgauge.functions.grid import Grid, area_partition_columns, tile_indices
from landgauge.incremental.journal import apply_pending_commits
from landgauge.operators.blocks import block_coverage, compute_pixel_weights
from landgauge.operators.pruning import prune_zones
from landgauge.sources.store import Commit, OutputFolder

# Side length, in pixels, of the mosaic's square partitions. A batch reads only the partitions it overlaps.
_AREA_PIXELS = 2**16


class IncrementalCanopyAggregator:
    """Maintains the maximum height per pixel, and the tree area and maximum height per zone.

    Stored heights never decrease, so a pixel adds to the tree area once, when it first reaches the threshold.
    Zone coverage is not persisted; each batch computes it for nearby zones.
    """

    def __init__(
        self, output: OutputFolder, zones: DataFrame, grid: Grid, min_tree_height: float
    ):
        self.zones = zones
        self.grid = grid
        self.min_tree_height = min_tree_height
        self.mosaic = output.table(
            "current_mosaic",
            "px bigint, py bigint, height_m double, previous_m double, area_x bigint, area_y bigint",
            keys=["area_x", "area_y", "px", "py"],
            partition_by=["area_x", "area_y"],
        )
        self.trees = output.table(
            "zone_trees",
            "zone_id string, tree_coverage_m2 double, max_height_m double",
            keys=["zone_id"],
        )

    def merge(self, heights: DataFrame) -> None:
        """Merge a mosaic of new tiles, writing only pixels that are new or exceed their stored height."""
        incoming = materialize(
            heights.selectExpr(
                "px", "py", "height_m", *area_partition_columns(_AREA_PIXELS)
            )
        )
        nearby = self.mosaic.read_near(incoming, tile_indices(256))
        existing = nearby.selectExpr(*self.mosaic.keys, "height_m AS previous_m")
        joined = incoming.join(
            hint_sort_merge_join(existing), list(self.mosaic.keys), "left"
        )
        updated_pixels = joined.filter("previous_m IS NULL OR height_m > previous_m")
        self.mosaic.append(
            repartition_by_range(
                updated_pixels, incoming, *self.mosaic.partition_by, "py"
            )
        )
        apply_pending_commits(self.mosaic, self.trees, self._revised_totals)
        self.mosaic.compact()
        self.trees.compact()

    def _revised_totals(
        self, commit: Commit, _prior_commits: Sequence[Commit]
    ) -> DataFrame:
        threshold = double(self.min_tree_height)
        crosses_threshold = f"height_m >= {threshold} AND (previous_m IS NULL OR previous_m < {threshold})"
        updated_pixels = self.mosaic.read([commit]).selectExpr(
            "px",
            "py",
            "height_m",
            f"if({crosses_threshold}, {self.grid.pixel_area()}, 0D) AS gained_m2",
        )
        blocks = block_coverage(
            prune_zones(self.zones, updated_pixels, self.grid), self.grid, ["zone_id"]
        )
        deltas = (
            compute_pixel_weights(blocks, updated_pixels)
            .groupBy("zone_id")
            .agg(
                expr("sum(weight * gained_m2) AS gained_m2"),
                expr("max(height_m) AS height_m"),
            )
        )
        return self.trees.look_up(deltas).selectExpr(
            "zone_id",
            "coalesce(tree_coverage_m2, 0D) + gained_m2 AS tree_coverage_m2",
            "greatest(max_height_m, height_m) AS max_height_m",
        )
