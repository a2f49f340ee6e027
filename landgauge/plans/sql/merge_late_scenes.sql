-- Stores seasonal zone temperatures from the timely scenes, merges in the late ones and reports the revisions.
WITH seen AS (
    SELECT zone_id, season_year, season, px, py, weight, image_id, temperature_c, delay_us > 384 * 3600e6 AS late
    FROM observations JOIN weights USING (px, py) WHERE size = 30 AND collection_name = 'thermal_9'
), timely_pixels AS (
    SELECT zone_id, season_year, season, px, py, weight, avg(temperature_c) AS mean FROM seen WHERE NOT late
    GROUP BY ALL
), timely AS (
    SELECT zone_id, season_year, season, sum(weight * mean) / sum(weight) AS before_c FROM timely_pixels GROUP BY ALL
), revised AS (
    SELECT zone_id, season_year, season, count(DISTINCT image_id) AS late_scenes FROM seen WHERE late GROUP BY ALL
)
SELECT revised.*, before_c, temperature_c AS after_c
FROM revised JOIN zone_temperatures USING (zone_id, season_year, season)
LEFT JOIN timely USING (zone_id, season_year, season)
