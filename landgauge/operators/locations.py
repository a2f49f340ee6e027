"""Parsing and validation of locations supplied as GeoJSON FeatureCollections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.functions.crs import KNOWN_CRS
from landgauge.functions.expressions import is_in
from landgauge.operators.zones import reproject_native_zones
from landgauge.sources.geojson import (
    COLLECTION_SCHEMA,
    explode_features,
    parse_document,
)


def parse_location_features(documents: DataFrame) -> DataFrame:
    """Parse the FeatureCollection in ``text`` into features for each ``location_id``; see ``explode_features``.

    Features in UTM or Mollweide are reprojected to longitude and latitude.
    """
    parsed = documents.selectExpr(
        "location_id", f"{parse_document('text', COLLECTION_SCHEMA)} AS collection"
    )
    flagged = parsed.selectExpr("*", "collection IS NULL AS is_malformed")
    return reproject_native_zones(
        explode_features(flagged, "collection", "location_id", ["is_malformed"])
    )


def validate_collections(
    inspected_features: DataFrame, key_cols: Sequence[str], is_malformed: str
) -> DataFrame:
    """Return the ``feature_count``, bounding box and ``location_verdict`` per document, identified by ``key_cols``.

    The verdict is ``ok`` or the first of these errors that applies: ``malformed_json``, ``no_collection``,
    ``bad_crs``, ``bad_id``, ``duplicate_id``, ``not_polygonal``, ``bad_geometry``.
    """
    verdict = f"""CASE
        WHEN any({is_malformed}) THEN 'malformed_json'
        WHEN feature_count IS NULL THEN 'no_collection'
        WHEN NOT {is_in("crs", KNOWN_CRS)} THEN 'bad_crs'
        WHEN count(zone_id) < feature_count THEN 'bad_id'
        WHEN count(DISTINCT zone_id) < feature_count THEN 'duplicate_id'
        WHEN count_if(is_polygonal) < feature_count THEN 'not_polygonal'
        WHEN count_if(reason IS NULL) < feature_count THEN 'bad_geometry'
        ELSE 'ok'
    END"""
    bbox_aggregates = [
        "min(west) AS west",
        "min(south) AS south",
        "max(east) AS east",
        "max(north) AS north",
    ]
    return inspected_features.groupBy(*key_cols, "crs", "feature_count").agg(
        expr(f"{verdict} AS location_verdict"), *map(expr, bbox_aggregates)
    )
