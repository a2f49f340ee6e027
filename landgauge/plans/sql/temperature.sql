-- Cloud-free mean land-surface temperature of every zone in a season; null without clear pixels.
SELECT location_id, zone_id, zone_ord, temperature_c
FROM valid_zones
LEFT JOIN (SELECT * FROM zone_temperatures WHERE season_year = 2024 AND season = 'winter') USING (zone_id)
WHERE location_id IN (SELECT location_id FROM select_scenes)
