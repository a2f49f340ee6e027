-- Overview levels of the mosaic for maps and coarse analysis, written with one partition per level.
SELECT factor, floor(px / factor)::BIGINT AS cell_x, floor(py / factor)::BIGINT AS cell_y,
    count(*) AS pixel_count, avg(height_m) AS mean_height_m, max(height_m) AS max_height_m
FROM mosaic, (VALUES (4), (16), (64), (256)) AS levels(factor)
GROUP BY ALL
