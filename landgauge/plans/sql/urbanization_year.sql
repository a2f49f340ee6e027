-- The first epoch in which a fifth of each zone was built; null if there is none.
SELECT location_id, zone_id, zone_ord,
    min(epoch_year) FILTER (urbanized_area_m2 / area_m2 >= 0.2 - 1e-8) AS urbanization_year
FROM valid_zones LEFT JOIN zone_built USING (zone_id)
GROUP BY location_id, zone_id, zone_ord
