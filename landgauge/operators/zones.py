"""Validation and measurement of zones, the polygons that every metric is reported for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from landgauge.execution import materialize
from landgauge.functions import geometry
from landgauge.functions.crs import EQUAL_AREA, LON_LAT, convert_x, convert_y
from landgauge.functions.expressions import evaluate_once
from landgauge.functions.projections import is_native_crs, native_to_degrees

# Zero-area tolerance: a hole that covers its whole shell leaves a rounding error below 1e-13 of the envelope's area.
_NOISE_M2_PER_SQUARE_DEGREE = "1e-3D"

# Detects geometry changes. Ring sizes are included because hashing nested arrays alone ignores ring boundaries.
SHAPE_HASH = "xxhash64(crs, polygons, string(transform(polygons, part -> transform(part, ring -> size(ring)))))"


def inspect_zones(zones: DataFrame) -> DataFrame:
    """Validate ``crs`` and ``polygons``, adding a failure ``reason`` that is null for valid zones.

    Valid zones also get their ground ``area_m2`` and their envelope in degrees, as ``west``, ``south``,
    ``east`` and ``north``. Malformed polygons are set to null so downstream expressions cannot fail on them,
    even if Catalyst evaluates those expressions before the validity filter.
    """
    vertices = geometry.vertices("polygons")
    has_area = (
        f"area_m2 > {_NOISE_M2_PER_SQUARE_DEGREE} * (east - west) * (north - south)"
    )
    return (
        zones.selectExpr(
            "*", f"{geometry.structural_error_reason('polygons', 'crs')} AS fault"
        )
        .withColumn("polygons", expr("if(fault IS NULL, polygons, NULL)"))
        .selectExpr(
            "*",
            f"{evaluate_once(geometry.reproject('polygons', 'crs', EQUAL_AREA))} AS flat",
            *(
                f"array_{bound}({vertices}.{axis}) AS {axis}{bound}"
                for axis in "xy"
                for bound in ("min", "max")
            ),
        )
        .selectExpr(
            *zones.columns,
            "fault",
            f"{geometry.area('flat')} AS area_m2",
            *envelope_in_degrees(),
        )
        .selectExpr(
            "* EXCEPT (fault)",
            f"coalesce(fault, if({has_area}, NULL, 'zero_area')) AS reason",
        )
    )


def envelope_in_degrees() -> list[str]:
    """Build ``west``, ``south``, ``east`` and ``north`` in degrees from the bounds ``xmin`` to ``ymax`` in ``crs``."""
    return [
        f"{convert_x('xmin', 'crs', LON_LAT)} AS west",
        f"{convert_y('ymin', 'crs', LON_LAT)} AS south",
        f"{convert_x('xmax', 'crs', LON_LAT)} AS east",
        f"{convert_y('ymax', 'crs', LON_LAT)} AS north",
    ]


def reproject_native_zones(zones: DataFrame) -> DataFrame:
    """Reproject UTM and Mollweide zones to longitude/latitude, leaving other zones unchanged."""
    return zones.withColumns(
        {
            "polygons": expr(
                f"if({is_native_crs('crs')}, {native_to_degrees('polygons', 'crs')}, polygons)"
            ),
            "crs": expr(f"if({is_native_crs('crs')}, '{LON_LAT}', crs)"),
        }
    )


def prepare_zones(zones: DataFrame) -> DataFrame:
    """Validate and materialize the zones, adding ``zone_key``, the compact surrogate key used by zonal operators."""
    return materialize(
        inspect_zones(zones).withColumn("zone_key", monotonically_increasing_id())
    )


def valid_zones(inspected_zones: DataFrame) -> DataFrame:
    """Return the zones that passed validation."""
    return inspected_zones.filter("reason IS NULL")


def invalid_zones(inspected_zones: DataFrame) -> DataFrame:
    """Return ``zone_id``, ``location_id`` and ``reason`` for the zones that failed validation."""
    return inspected_zones.filter("reason IS NOT NULL").select(
        "zone_id", "location_id", "reason"
    )


def bounding_boxes(zones: DataFrame, by: Sequence[str] = ("location_id",)) -> DataFrame:
    """Compute ``zone_count`` and the bounding box for each group of valid zones."""
    return zones.groupBy(*by).agg(
        expr("count(*) AS zone_count"),
        expr("min(west) AS west"),
        expr("min(south) AS south"),
        expr("max(east) AS east"),
        expr("max(north) AS north"),
    )


def with_centroids(zones: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` of each valid zone's centroid, computed in the equal-area projection."""
    return (
        zones.selectExpr(
            "*",
            f"{evaluate_once(geometry.reproject('polygons', 'crs', EQUAL_AREA))} AS flat",
        )
        .selectExpr(
            "*",
            *(
                f"{geometry.centroid('flat', axis, 'area_m2')} AS centre_{axis}"
                for axis in "xy"
            ),
        )
        .selectExpr(
            *zones.columns,
            f"{convert_x('centre_x', EQUAL_AREA, LON_LAT)} AS lon",
            f"{convert_y('centre_y', EQUAL_AREA, LON_LAT)} AS lat",
        )
    )


def zone_vertices(zones: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode zones into one row per vertex, with ``polygon_no``, ``ring_no``, ``vertex_no``, ``lon`` and ``lat``."""
    position_cols = ["polygon_no", "ring_no", "vertex_no"]
    return (
        zones.selectExpr(*keep, "crs", "posexplode(polygons) AS (polygon_no, part)")
        .selectExpr(*keep, "crs", "polygon_no", "posexplode(part) AS (ring_no, ring)")
        .selectExpr(
            *keep,
            "crs",
            "polygon_no",
            "ring_no",
            "posexplode(ring) AS (vertex_no, vertex)",
        )
        .selectExpr(
            *keep,
            *position_cols,
            f"{convert_x('vertex.x', 'crs', LON_LAT)} AS lon",
            f"{convert_y('vertex.y', 'crs', LON_LAT)} AS lat",
        )
    )


def zone_edges(
    zones: DataFrame, x: str, y: str, keep: Sequence[str] = ("zone_key",)
) -> DataFrame:
    """Explode zones into one row per edge from ``(x1, y1)`` to ``(x2, y2)``.

    ``x`` and ``y`` are expressions over ``vertex`` that define the output coordinates. Edges are oriented so that
    shells have a positive signed area in those coordinates and holes a negative one: for an edge directed
    towards increasing x, the zone's interior is on the side of increasing y.
    """
    rings = (
        f"flatten({geometry.orient_polygons(geometry.map_vertices('polygons', x, y))})"
    )
    edge = "named_struct('x1', ring[i].x, 'y1', ring[i].y, 'x2', next.x, 'y2', next.y)"
    edges = f"flatten(transform({rings}, ring -> transform(slice(ring, 2, size(ring)), (next, i) -> {edge})))"
    return zones.selectExpr(*keep, f"inline({edges})")
