-- Writes one wide table, with units, of each zone's summer heat, trees, built surface, age and residents.
SELECT zone_id, valid_zones.location_id, area_m2, temperature_c, tree_coverage_m2, urbanized_area_m2,
    tree_coverage_m2 / area_m2 AS tree_share, urbanized_area_m2 / area_m2 AS built_share, y.urbanization_year,
    pobtot AS residents
FROM valid_zones JOIN zone_trees USING (zone_id) JOIN urbanized_area USING (zone_id)
JOIN urbanization_year AS y USING (zone_id)
LEFT JOIN summer_temperatures USING (zone_id) LEFT JOIN population USING (zone_id)
