-- Every vertex of the well-formed zones in degrees, on the equal-area plane (ex, ey) and in Mercator (mx, my).
WITH parts AS (
    SELECT zone_id, crs, unnest(polygons) AS part, generate_subscripts(polygons, 1) - 1 AS polygon_no
    FROM shape_faults WHERE fault IS NULL
), rings AS (
    SELECT * EXCLUDE (part), unnest(part) AS ring, generate_subscripts(part, 1) - 1 AS ring_no FROM parts
), points AS (
    SELECT * EXCLUDE (ring), unnest(ring, recursive := true), generate_subscripts(ring, 1) - 1 AS vertex_no FROM rings
), on_globe AS (
    SELECT *,
        CASE crs WHEN 'EPSG:4326' THEN x WHEN 'EPSG:3857' THEN degrees(x / a) ELSE degrees(x / (a * k)) END AS lon,
        CASE crs WHEN 'EPSG:4326' THEN y WHEN 'EPSG:3857' THEN degrees(atan(sinh(y / a)))
            ELSE degrees(asin(list_reduce([0e0, 0, 0, 0, 0, 0], lambda s, _:
                s - (s / (1 - e2 * s * s) + atanh(e * s) / e - 2 * k * y / a / (1 - e2)) * (1 - e2 * s * s) ^ 2 / 2)))
        END AS lat
    FROM points JOIN wgs84 ON true
)
SELECT zone_id, crs, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, vertex_no::INT AS vertex_no, x, y, lon,
    lat,
    sin(radians(lat)) AS s,
    if(crs = 'EPSG:6933', x, a * k * radians(lon)) AS ex,
    if(crs = 'EPSG:6933', y, a * (1 - e2) * (s / (1 - e2 * s * s) + atanh(e * s) / e) / (2 * k)) AS ey,
    if(crs = 'EPSG:3857', x, a * radians(lon)) AS mx,
    if(crs = 'EPSG:3857', y, a * atanh(s)) AS my
FROM on_globe
