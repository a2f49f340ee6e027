-- Estimates the residents of every zone from the population grid, for the districts that no census counts.
SELECT zone_id, pobtot AS census_residents, coalesce(sum(weight * residents), 0) AS estimated_residents,
    estimated_residents / area_m2 * 1e6 AS residents_per_km2
FROM valid_zones LEFT JOIN population USING (zone_id)
LEFT JOIN (SELECT * FROM weights JOIN population_grid USING (px, py) WHERE size = 100) USING (zone_id)
GROUP BY zone_id, pobtot, area_m2
