-- The features of all requests as zones, each request being one location.
WITH features AS (
    SELECT request_id, collection ->> '$.crs.properties.name' AS crs, unnest(collection -> '$.features[*]') AS feature,
        generate_subscripts(collection -> '$.features[*]', 1) - 1 AS zone_ord
    FROM request_documents
), typed AS (
    SELECT *, feature ->> '$.geometry.type' AS kind, feature ->> '$.geometry.coordinates' AS coordinates FROM features
)
SELECT request_id || '/' || zone_ord AS zone_id, request_id AS location_id, zone_ord, crs, kind,
    if(json_type(feature, '$.id') = 'VARCHAR', feature ->> '$.id', NULL) AS feature_id,
    [[[{'x': xy[1], 'y': xy[2]} FOR xy IN ring] FOR ring IN part]
        FOR part IN try_cast(if(kind = 'Polygon', '[' || coordinates || ']',
            coordinates) AS DOUBLE[][][][])] AS polygons
FROM typed
