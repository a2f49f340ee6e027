-- The share of tree pixels in every cell of factor by factor pixels; masked pixels are treeless.
WITH served AS (
    SELECT * FROM boxes WHERE location_id IN (SELECT location_id FROM box_images WHERE collection_name = 'canopy')
), across AS (
    SELECT location_id, floor(px / 30)::BIGINT AS cell_x, least(mx_max, px + 1) - greatest(mx_min, px) AS share,
        count(*) AS n
    FROM (SELECT *, unnest(range(floor(mx_min)::BIGINT, ceil(mx_max)::BIGINT)) AS px FROM served) GROUP BY ALL
), down AS (
    SELECT location_id, floor(py / 30)::BIGINT AS cell_y, least(-my_min, py + 1) - greatest(-my_max, py) AS share,
        count(*) AS n
    FROM (SELECT *, unnest(range(floor(-my_max)::BIGINT, ceil(-my_min)::BIGINT)) AS py FROM served) GROUP BY ALL
), cells AS (
    SELECT location_id, cell_x, cell_y, sum(across.n * down.n)::BIGINT AS pixel_count
    FROM across JOIN down USING (location_id) WHERE across.share * down.share > 1e-6 GROUP BY ALL
), trees AS (
    SELECT location_id, floor(px / 30)::BIGINT AS cell_x, floor(py / 30)::BIGINT AS cell_y, count(*) AS n
    FROM tree_area_raster GROUP BY ALL
)
SELECT cells.*, coalesce(n, 0) AS tree_pixels, tree_pixels / pixel_count AS tree_coverage_fraction
FROM cells LEFT JOIN trees USING (location_id, cell_x, cell_y)
