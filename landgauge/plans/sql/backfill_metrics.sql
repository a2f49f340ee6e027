-- Computes the slices that the store lacks, and returns its whole content.
SELECT zone_id, 'temperature' AS metric, season_year || '-' || season AS slice_name,
    if(scene_count > 0, 'ok', 'no_imagery') AS status, temperature_c AS metric_value
FROM valid_zones JOIN count_scenes USING (location_id) LEFT JOIN zone_temperatures USING (zone_id, season_year, season)
WHERE collection_name = 'thermal_9'
UNION ALL
SELECT zone_id, 'tree_coverage', '3', if(tree_coverage_m2 IS NULL, 'no_imagery', 'ok'), tree_coverage_m2
FROM valid_zones LEFT JOIN tree_coverage USING (zone_id)
UNION ALL
SELECT zone_id, 'urbanized_area', epoch_year::VARCHAR, 'ok', urbanized_area_m2 FROM zonal_sum_by_epoch
UNION ALL
SELECT zone_id, 'urbanization_year', 'all', 'ok', y.urbanization_year FROM urbanization_year AS y
