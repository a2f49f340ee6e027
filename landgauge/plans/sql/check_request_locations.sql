-- The verdict on each request's GeoJSON location. With strict, any but ok raises.
-- reads request_shapes as shapes
WITH counted AS (
    SELECT request_shapes.location_id AS request_id, count(feature_id) AS ids,
        count(DISTINCT feature_id) AS distinct_ids,
        count(*) FILTER (kind IN ('Polygon', 'MultiPolygon')) AS polygonal, count(area_m2) AS valid
    FROM request_shapes LEFT JOIN valid_zones USING (zone_id) GROUP BY request_id
), sized AS (
    SELECT *, CASE WHEN (collection ->> 'type') = 'FeatureCollection' AND json_type(collection, 'features') = 'ARRAY'
        THEN json_array_length(collection, 'features')::BIGINT END AS feature_count
    FROM request_documents
)
SELECT request_id, CASE
    WHEN document IS NULL THEN 'malformed_json'
    WHEN feature_count IS NULL THEN 'no_collection'
    WHEN coalesce(collection ->> '$.crs.properties.name', '') NOT IN ('EPSG:4326', 'EPSG:3857', 'EPSG:6933')
        THEN 'bad_crs'
    WHEN ids < feature_count THEN 'bad_id'
    WHEN distinct_ids < feature_count THEN 'duplicate_id'
    WHEN polygonal < feature_count THEN 'not_polygonal'
    WHEN valid < feature_count THEN 'bad_geometry'
    ELSE 'ok'
END AS verdict, feature_count
FROM sized LEFT JOIN counted USING (request_id)
