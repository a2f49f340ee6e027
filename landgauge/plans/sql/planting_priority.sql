-- Where to plant first: the hottest inhabited zones of each location whose tree share is below the limit.
SELECT location_id,
    (row_number() OVER (PARTITION BY location_id ORDER BY round(temperature_c, 6) DESC, zone_ord))::INT AS priority,
    zone_id, temperature_c, tree_coverage_m2 / area_m2 AS tree_share, pobtot AS residents
FROM inhabited_zones JOIN summer_temperatures USING (zone_id) JOIN zone_trees USING (zone_id)
WHERE tree_share < 0.05
QUALIFY priority <= 10
