"""The cleaned raster store: valid, deduplicated pixels on their native grids.

Each raster is a stored table that is partitioned by year or epoch and by area, and sorted by image within
files. Queries for one period or location can therefore prune the other partitions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from landgauge.execution import repartition_by_range, hint_sort_merge_join
from landgauge.functions.grid import area_partition_columns
from landgauge.functions.seasons import utc_date
from landgauge.sources.schemas import SCHEMAS
from landgauge.sources.store import OutputFolder

# An input file is considered loaded only if all of these values are unchanged since it was ingested.
FILE_KEY = ("name", "length", "modified_at")


class _Layout(NamedTuple):
    added_columns: tuple[str, ...]
    partitions: tuple[str, ...]
    area_pixels: int


# Area partitions are squares a few hundred kilometres wide.
_LAYOUTS = {
    "scene_pixels": _Layout(
        ("acquired_on date", "acquired_year int", "grid_id string"),
        ("acquired_year", "grid_id"),
        2**14,
    ),
    "canopy_pixels": _Layout(
        ("acquired_on date", "grid_id string"), ("grid_id",), 2**18
    ),
    "built_pixels": _Layout((), ("epoch_year",), 2**13),
}


def with_image_dates(images: DataFrame) -> DataFrame:
    """Add the UTC acquisition date and year under which an image's pixels are stored."""
    acquired_on = utc_date("acquired_at")
    return images.drop("acquired_on").selectExpr(
        "*", f"{acquired_on} AS acquired_on", f"year({acquired_on}) AS acquired_year"
    )


class StoredRaster:
    """A raster in the store, named after its input table.

    It consists of the pixel ``table``, the ``rejected`` rows and the ``loaded_files`` manifest.
    """

    def __init__(self, store: OutputFolder, name: str):
        layout = _LAYOUTS[name]
        self.area_pixels = layout.area_pixels
        schema = ", ".join(
            [SCHEMAS[name], *layout.added_columns, "area_x bigint, area_y bigint"]
        )
        self.table = store.table(
            name,
            schema,
            partition_by=[*layout.partitions, "area_x", "area_y"],
            holds_pixels=True,
        )
        self.rejected = store.table(
            f"rejected_{name}", f"{SCHEMAS[name]}, reason string", holds_pixels=True
        )
        self.loaded_files = store.table(
            f"loaded_{name}", "name string, length bigint, modified_at timestamp_ltz"
        )

    def add(self, pixels: DataFrame, key: str) -> None:
        """Append the pixels that aren't already stored. ``key`` is the column identifying their image or epoch."""
        pixels_with_area = pixels.selectExpr(
            "*", *area_partition_columns(self.area_pixels)
        )
        existing = self.table.read_near(pixels_with_area, [key])
        new_pixels = pixels_with_area.join(
            hint_sort_merge_join(existing), [key, "px", "py"], "left_anti"
        ).select(existing.columns)
        sort_columns = [*self.table.partition_by, key, "py", "px"]
        self.table.append(
            repartition_by_range(
                new_pixels, pixels, *sort_columns
            ).sortWithinPartitions(*sort_columns)
        )

    def around(self, images: DataFrame) -> DataFrame:
        """Read the pixels in the partitions that overlap the footprints of catalogued images."""

        def explode_area_indices(start: str, end: str) -> str:
            area_size = f"(cell_size * {self.area_pixels})"
            return f"explode(sequence(floor(({start}) / {area_size}), floor(({end}) / {area_size})))"

        return self.table.read_near(
            with_image_dates(images)
            .selectExpr(
                "*", f"{explode_area_indices('xmin - x0', 'xmax - x0')} AS area_x"
            )
            .selectExpr(
                "*", f"{explode_area_indices('y0 - ymax', 'y0 - ymin')} AS area_y"
            )
        )
