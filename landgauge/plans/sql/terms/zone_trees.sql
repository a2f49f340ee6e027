-- Every valid zone's tree area at 3 m.
SELECT zone_id, coalesce(sum(weight * pixel_m2) FILTER (height_m >= 3), 0) AS tree_coverage_m2
FROM valid_zones LEFT JOIN zone_canopy USING (zone_id) GROUP BY zone_id
