-- The first fault of each zone, short of having no area.
SELECT shapes.*, CASE
    WHEN crs IS NULL OR crs NOT IN ('EPSG:4326', 'EPSG:3857', 'EPSG:6933') THEN 'bad_crs'
    WHEN coalesce(list_min([coalesce(len(part), 0) FOR part IN polygons]), 0) = 0 THEN 'no_geometry'
    WHEN list_min([coalesce(len(ring), 0) FOR ring IN flatten(polygons)]) < 4 THEN 'short_ring'
    WHEN NOT list_bool_and([coalesce(CASE crs
            WHEN 'EPSG:4326' THEN abs(p.x) <= 180 AND abs(p.y) < 90
            WHEN 'EPSG:3857' THEN abs(p.x) <= a * pi() AND isfinite(p.y)
            ELSE abs(p.x) <= a * k * pi() AND abs(p.y) < a * q_pole / (2 * k)
        END, false) FOR p IN flatten(flatten(polygons))]) THEN 'bad_coordinate'
    WHEN list_bool_or([ring[1] != ring[-1] FOR ring IN flatten(polygons)]) THEN 'open_ring'
END AS fault
FROM shapes JOIN wgs84 ON true
