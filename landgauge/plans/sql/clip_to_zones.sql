-- A season's temperature raster cut to the outlines of each location's zones rather than to its box.
SELECT location_id, px, py, count(*) AS zone_count, temperature_c
FROM weights JOIN summer_composite USING (px, py) JOIN valid_zones USING (zone_id)
WHERE size = 30
GROUP BY location_id, px, py, temperature_c
