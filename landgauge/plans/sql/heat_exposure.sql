-- Per location and summer, the temperature that the average resident had and how many were in hot zones.
SELECT location_id, season_year, sum(pobtot)::BIGINT AS residents,
    coalesce(sum(pobtot) FILTER (temperature_c IS NOT NULL), 0)::BIGINT AS measured_residents,
    coalesce(sum(pobtot) FILTER (temperature_c >= 38), 0)::BIGINT AS exposed_residents,
    sum(pobtot * temperature_c) / measured_residents AS resident_temperature_c
FROM inhabited_zones JOIN seasons ON season = 'summer' LEFT JOIN zone_temperatures USING (zone_id, season_year, season)
GROUP BY location_id, season_year
