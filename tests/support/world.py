"""Helpers for building small input tables row by row."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landgauge.sources.schemas import SCHEMAS

LON_LAT = "EPSG:4326"
MERCATOR = "EPSG:3857"
EQUAL_AREA = "EPSG:6933"
GRIDS = {
    "ea30": (EQUAL_AREA, 0.0, 0.0, 30.0),
    "ea30s": (EQUAL_AREA, 15.0, -15.0, 30.0),
    "ea100": (EQUAL_AREA, 0.0, 0.0, 100.0),
    "wm1": (MERCATOR, 0.0, 0.0, 1.0),
    "wm2": (MERCATOR, -1.0, 1.0, 2.0),
    "wm32": (MERCATOR, 0.0, 0.0, 32.0),
    "polar": ("EPSG:3031", 0.0, 0.0, 30.0),
}


def ring(west, south, east, north):
    """Return a closed, counter-clockwise rectangular ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def rectangle(west, south, east, north):
    """Return the polygons of a rectangular zone."""
    return [[ring(west, south, east, north)]]


def parse_utc(text):
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=UTC)


def feature(feature_id, polygons, properties=None):
    """Build a GeoJSON feature, using Polygon for a single polygon and MultiPolygon otherwise."""
    geometry_type, coordinates = (
        ("Polygon", polygons[0]) if len(polygons) == 1 else ("MultiPolygon", polygons)
    )
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return {
        "type": "Feature",
        "id": feature_id,
        "properties": properties,
        "geometry": geometry,
    }


def feature_collection(features, crs=EQUAL_AREA):
    return {
        "type": "FeatureCollection",
        "crs": {"type": "name", "properties": {"name": crs}},
        "features": features,
    }


def request_document(metric, parameters, features, crs=EQUAL_AREA):
    """Build a metric request as a dict, omitting ``parameters`` if it is None."""
    optional_fields = {} if parameters is None else {"parameters": parameters}
    location = {"data_type": "geojson", "value": feature_collection(features, crs)}
    return {"metric": metric, "input": {**optional_fields, "location": location}}


class ArchiveBuilder:
    """Buffers input rows; ``save`` appends those added since the last call as one new Parquet file per table."""

    def __init__(self, path: Path):
        self.path = path
        self.pending = {table: [] for table in SCHEMAS}
        self.pending["grids"] = [
            (grid_id, *definition) for grid_id, definition in GRIDS.items()
        ]
        self.zone_count = 0

    def add(self, table, *rows):
        self.pending[table] += rows

    def zone(
        self,
        zone_id,
        polygons,
        crs=EQUAL_AREA,
        location=1,
        residents=None,
        properties=None,
    ):
        self.zone_count += 1
        self.add(
            "zones",
            (zone_id, location, 10 * self.zone_count, crs, polygons, properties),
        )
        if residents is not None:
            self.add("population", (zone_id, *[residents] * 8))

    def scene(self, image_id, acquired, pixels, mission=9, grid="ea30", delay_days=1):
        """Add a thermal scene. ``pixels`` maps ``(px, py)`` to a digital number (DN) or ``(DN, quality flags)``."""
        self._image(
            image_id,
            f"thermal_{mission}",
            parse_utc(acquired),
            delay_days,
            grid,
            pixels,
        )
        for pixel, value in pixels.items():
            self.add(
                "scene_pixels",
                (
                    image_id,
                    *pixel,
                    *(value if isinstance(value, tuple) else (value, 0)),
                ),
            )

    def tile(self, image_id, heights, grid="wm1"):
        self._image(image_id, "canopy", None, 0, grid, heights)
        self.add(
            "canopy_pixels",
            *((image_id, *pixel, height) for pixel, height in heights.items()),
        )

    def built(self, pixel, surface_by_epoch):
        self.add(
            "built_pixels",
            *((epoch, *pixel, surface) for epoch, surface in surface_by_epoch.items()),
        )

    def request(
        self, request_id, document, requester="planning", submitted="2026-01-01"
    ):
        payload = json.dumps(document) if isinstance(document, dict) else document
        self.add(
            "metric_requests", (request_id, parse_utc(submitted), requester, payload)
        )

    def save(self) -> str:
        for table, rows in self.pending.items():
            table_dir = self.path / f"{table}.parquet"
            if rows or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
                arrow_table = pa.Table.from_pylist(
                    [dict(zip(schema.names, row, strict=True)) for row in rows], schema
                )
                pq.write_table(
                    arrow_table,
                    table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
                )
        self.pending = {table: [] for table in SCHEMAS}
        return str(self.path)

    def _image(self, image_id, collection, acquired, delay_days, grid, pixels):
        _, x0, y0, pixel_size = GRIDS.get(grid, GRIDS["ea30"])
        columns, rows = zip(*pixels, strict=True)
        west = x0 + (min(columns) - 1) * pixel_size
        east = x0 + (max(columns) + 2) * pixel_size
        south = y0 - (max(rows) + 2) * pixel_size
        north = y0 - (min(rows) - 1) * pixel_size
        ingested = (acquired or parse_utc("2021-01-01")) + timedelta(days=delay_days)
        self.add(
            "images",
            (
                image_id,
                collection,
                image_id,
                acquired,
                ingested,
                grid,
                west,
                south,
                east,
                north,
            ),
        )
