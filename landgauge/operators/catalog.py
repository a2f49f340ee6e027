"""Selection of images from the catalog by collection, date and footprint."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.errors import ParameterError
from landgauge.execution import broadcast_if_small
from landgauge.functions.expressions import lookup, is_in
from landgauge.functions.seasons import Season, in_date_range, season_of, utc_date
from landgauge.operators.rectangles import BOUNDS, join_rectangles
from landgauge.operators.zones import envelope_in_degrees

SCENE_COLLECTIONS = {8: "thermal_8", 9: "thermal_9"}
TILE_COLLECTION = "canopy"
MISSIONS = tuple(SCENE_COLLECTIONS)

# The mission used to compute the temperature metric.
MAIN_MISSION = 9

# Each mission revisits the same location every 16 days.
REVISIT_DAYS = 16
MICROS_PER_HOUR = 3600 * 10**6
DELAY_MICROS = "(unix_micros(ingested_at) - unix_micros(acquired_at))"


def scenes(images: DataFrame, missions: Iterable[int] = MISSIONS) -> DataFrame:
    """Return the missions' thermal images, adding ``mission``, the UTC date ``acquired_on`` and its ``season_no``."""
    if not set(missions) <= set(MISSIONS):
        raise ParameterError(f"mission must be one of {MISSIONS}, not {missions!r}.")
    mission_by_collection = {
        SCENE_COLLECTIONS[mission]: mission for mission in missions
    }
    return (
        images.filter(is_in("collection_name", mission_by_collection))
        .selectExpr("*", f"{utc_date('acquired_at')} AS acquired_on")
        .selectExpr(
            "*",
            f"{season_of('acquired_on')} AS season_no",
            f"{lookup('collection_name', mission_by_collection)} AS mission",
        )
    )


def tiles(images: DataFrame) -> DataFrame:
    """Return all canopy images, regardless of date."""
    return images.filter(is_in("collection_name", [TILE_COLLECTION]))


def filter_acquired_between(images: DataFrame, start: date, end: date) -> DataFrame:
    """Return the images acquired between ``start`` (inclusive) and ``end`` (exclusive)."""
    return images.filter(in_date_range("acquired_at", start, end))


def filter_by_seasons(images: DataFrame, seasons: Iterable[Season]) -> DataFrame:
    """Return the images acquired within the date range of any of the seasons."""
    predicates = [
        in_date_range("acquired_at", season.first_day, season.last_day)
        for season in seasons
    ]
    return images.filter(" OR ".join(predicates) or "false")


def is_late() -> str:
    """Build a SQL predicate for scenes ingested more than one revisit cycle after acquisition."""
    return f"({DELAY_MICROS} > {REVISIT_DAYS * 24 * MICROS_PER_HOUR})"


def find_orphan_pixels(pixels: DataFrame, images: DataFrame) -> DataFrame:
    """Return pixels with no matching image. The few orphan ids are found first to avoid shuffling all pixels."""
    orphan_ids = (
        pixels.select("image_id")
        .distinct()
        .join(images, "image_id", "left_anti")
        .toDF("stray_id")
    )
    return pixels.join(
        broadcast_if_small(orphan_ids), expr("image_id <=> stray_id"), "left_semi"
    )


def with_footprints(images: DataFrame) -> DataFrame:
    """Add the footprint bounds, in degrees, to catalog images."""
    bounds = f"inline(array(struct({', '.join(envelope_in_degrees())})))"
    return images.selectExpr("*", bounds)


def count_footprints(
    boxes: DataFrame, footprints: DataFrame, by: Sequence[str], on: Sequence[str] = ()
) -> DataFrame:
    """Count the footprints that intersect a box as ``image_count``, grouped ``by`` columns from either side.

    Groups with no matches are omitted. Satellites revisit the same footprint, so identical footprints are
    pre-aggregated before the join.
    """
    group_cols = dict.fromkeys(
        [*BOUNDS, *on, *(name for name in by if name not in boxes.columns)]
    )
    footprint_counts = footprints.groupBy(*group_cols).agg(
        expr("count(*) AS image_count")
    )
    return (
        join_rectangles(boxes, footprint_counts, on)
        .groupBy(*by)
        .agg(expr("sum(image_count) AS image_count"))
    )
