-- Merges a new epoch into the stored urbanization_years, and reports each zone's year before and after.
SELECT zone_id, min(epoch_year) FILTER (urbanized_area_m2 / area_m2 >= 0.2 - 1e-8
    AND epoch_year <= 2020) AS previous_year,
    min(epoch_year) FILTER (urbanized_area_m2 / area_m2 >= 0.2 - 1e-8) AS urbanization_year,
    previous_year IS DISTINCT FROM urbanization_year AS changed
FROM valid_zones LEFT JOIN zone_built USING (zone_id) GROUP BY zone_id
