-- Every zone's tree area at several thresholds at once.
SELECT zone_id, min_tree_height,
    coalesce(sum(weight * pixel_m2) FILTER (height_m >= min_tree_height), 0) AS tree_coverage_m2
FROM valid_zones LEFT JOIN zone_canopy USING (zone_id),
    (VALUES (0), (2), (3), (5), (10), (20)) AS heights(min_tree_height)
GROUP BY zone_id, min_tree_height
