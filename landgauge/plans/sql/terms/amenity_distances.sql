-- The distance from every zone's centroid to every located amenity.
SELECT zone_id, category, amenity_id, capacity, radius_m, importance,
    2 * 6371008.8e0 * asin(sqrt(sin(radians(lat - centroid_lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(centroid_lat)) * sin(radians(lon - centroid_lon) / 2) ^ 2)) AS distance_m
FROM amenities JOIN categories USING (category)
JOIN zone_area ON isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90
