-- Each scene on the 30 m grid: the centres of nearby pixels are tried against the stored pixel.
WITH stored AS (
    SELECT *, x0 + (px + 0.5) * cell_size AS x, y0 - (py + 0.5) * cell_size AS y, tanh(y / a) AS sine
    FROM (SELECT DISTINCT * FROM scene_pixels) JOIN catalogued USING (image_id) JOIN wgs84 ON true
    WHERE collection_name IN ('thermal_8', 'thermal_9')
), nearby AS (
    SELECT * EXCLUDE (px, py), px AS source_px, py AS source_py,
        floor(if(crs = 'EPSG:6933', x, k * x) / 30)::BIGINT + dx AS px,
        floor(-if(crs = 'EPSG:6933', y, a * (1 - e2) * (sine / (1 - e2 * sine * sine) + atanh(e * sine) / e) / (2 * k))
            / 30)::BIGINT + dy AS py
    FROM stored, range(-1, 2) AS across(dx), range(-1, 2) AS down(dy)
), mercator_rows AS (
    SELECT py, a * atanh(list_reduce([0e0, 0, 0, 0, 0, 0], lambda s, _:
        s - (s / (1 - e2 * s * s) + atanh(e * s) / e + 60 * k * (py + 0.5) / a / (1 - e2)) * (1 - e2 * s * s) ^ 2
            / 2)) AS my
    FROM (SELECT DISTINCT py FROM nearby) JOIN wgs84 ON true
)
SELECT image_id, collection_name, acquired_at, acquired_on, delay_us, season_year, season, px, py, source_px, source_py,
    coalesce(qa_pixel & 26 = 0, false) AS qa_clear,
    if(qa_clear AND st_b10 != 0, st_b10 * 0.00341802e0 + 149 - 273.15e0, NULL) AS temperature_c
FROM nearby JOIN mercator_rows USING (py)
WHERE source_px = floor(((px + 0.5e0) * 30 / if(crs = 'EPSG:6933', 1, k) - x0) / cell_size)
  AND source_py = floor((y0 - if(crs = 'EPSG:6933', -(py + 0.5e0) * 30, my)) / cell_size)
