-- The amenity of each category that is nearest to each zone's centroid, however far, and the walk to it.
SELECT zone_id, category, amenity_id, distance_m, distance_m / 5000 * 60 AS walk_minutes
FROM amenity_distances
QUALIFY row_number() OVER (PARTITION BY zone_id, category ORDER BY distance_m, amenity_id) = 1
