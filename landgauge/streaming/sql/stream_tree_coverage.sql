-- Keeps the canopy mosaic, and each zone's tree area and tallest pixel, current as overlapping tiles arrive.
SELECT zone_id, tree_coverage_m2, max(height_m) AS max_height_m
FROM zone_trees LEFT JOIN zone_canopy USING (zone_id) GROUP BY zone_id, tree_coverage_m2
