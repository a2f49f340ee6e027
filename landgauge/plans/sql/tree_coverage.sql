-- Ground area of every zone under canopy at least that many metres high; 0 where none is known.
SELECT location_id, zone_id, zone_ord, tree_coverage_m2
FROM valid_zones JOIN zone_trees USING (zone_id)
WHERE location_id IN (SELECT location_id FROM box_images WHERE collection_name = 'canopy')
