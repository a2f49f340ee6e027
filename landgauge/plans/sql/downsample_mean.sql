-- A season's temperature raster averaged by area onto the grid of the built surface.
-- Squares of 10 m nest in both grids.
SELECT floor((3 * px + dx) / 10)::BIGINT AS px, floor((3 * py + dy) / 10)::BIGINT AS py,
    avg(temperature_c) AS temperature_c, count(*) / 100 AS observed_share
FROM summer_composite, range(3) AS across(dx), range(3) AS down(dy)
GROUP BY 1, 2
