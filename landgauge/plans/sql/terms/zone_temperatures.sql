-- Each zone's temperature in the seasons in which it has one.
SELECT zone_id, season_year, season, count(*) AS pixel_count, sum(clear_count)::BIGINT AS clear_count,
    sum(weight * temperature_c) / sum(weight) AS temperature_c
FROM weights JOIN composites USING (px, py) WHERE size = 30
GROUP BY zone_id, season_year, season
