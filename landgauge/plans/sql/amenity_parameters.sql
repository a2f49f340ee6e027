-- Each amenity with its category's service radius, importance and the time to walk that radius.
SELECT category, amenity_id, radius_m, importance, radius_m / 5000 * 60 AS walk_minutes
FROM amenities JOIN categories USING (category)
