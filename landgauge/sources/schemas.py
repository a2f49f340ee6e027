"""Explicit schemas for the input tables. Schemas are never inferred from the files."""

from landgauge.functions.geometry import POLYGONS_TYPE

SCHEMAS = {
    "grids": "grid_id string, crs string, x0 double, y0 double, cell_size double",
    "images": (
        "image_id bigint, collection_name string, image_ord bigint, acquired_at timestamp_ltz, "
        "ingested_at timestamp_ltz, grid_id string, xmin double, ymin double, xmax double, ymax double"
    ),
    "scene_pixels": "image_id bigint, px bigint, py bigint, st_b10 int, qa_pixel int",
    "canopy_pixels": "image_id bigint, px bigint, py bigint, height_m double",
    "built_pixels": "epoch_year int, px bigint, py bigint, built_surface double",
    "zones": (
        f"zone_id string, location_id bigint, zone_ord bigint, crs string, polygons {POLYGONS_TYPE}, props_json string"
    ),
    "metric_requests": "request_id bigint, submitted_at timestamp_ltz, requester string, request_json string",
    "reductions": (
        "location_id bigint, metric string, run_no int, row_pos bigint, zone_id string, "
        "result_column string, result_value double"
    ),
    "population": (
        "zone_id string, pobtot bigint, p_0a2 bigint, p_3a5 bigint, p_6a11 bigint, p_12a14 bigint, "
        "p_15a17 bigint, p_18a24 bigint, pob15_64 bigint"
    ),
    "establishments": (
        "establishment_id bigint, updated_at timestamp_ltz, trade_name string, activity_code string, "
        "staff_bracket string, lon double, lat double"
    ),
    "parks": "park_id bigint, park_name string, lon double, lat double, area_m2 double",
}
