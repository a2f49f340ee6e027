-- Per zone and category, the number and known capacity of the amenities whose radius reaches its centroid.
SELECT zone_id, category, count(amenity_id) AS amenity_count, coalesce(sum(capacity), 0) AS capacity
FROM valid_zones JOIN categories ON true
LEFT JOIN (SELECT * FROM amenity_distances WHERE distance_m <= radius_m) USING (zone_id, category)
GROUP BY zone_id, category
