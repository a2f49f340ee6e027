-- The temperature within inner_m of each park against that of the ring from there to outer_m.
WITH distances AS (
    SELECT park_id, temperature_c, 2 * 6371008.8e0 * asin(sqrt(sin((radians(lat) - pixel_lat) / 2) ^ 2
        + cos(radians(lat)) * cos(pixel_lat) * sin((radians(lon) - pixel_lon) / 2) ^ 2)) AS metres,
        metres <= 100 AS is_inner, metres > 100 AND metres <= 300 AS is_outer
    FROM parks LEFT JOIN summer_centres ON true WHERE isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90
)
SELECT park_id, count(*) FILTER (is_inner) AS inner_pixels, count(*) FILTER (is_outer) AS outer_pixels,
    avg(temperature_c) FILTER (is_inner) AS inner_c, avg(temperature_c) FILTER (is_outer) AS outer_c,
    outer_c - inner_c AS cooling_c
FROM distances GROUP BY park_id
