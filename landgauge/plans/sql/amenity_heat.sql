-- The surface temperature around each amenity, to find the schools and clinics that most need shade.
SELECT category, amenity_id, count(temperature_c) AS pixel_count, avg(temperature_c) AS mean_c,
    max(temperature_c) AS max_c
FROM amenities LEFT JOIN summer_centres ON 2 * 6371008.8e0 * asin(sqrt(sin((radians(lat) - pixel_lat) / 2) ^ 2
    + cos(radians(lat)) * cos(pixel_lat) * sin((radians(lon) - pixel_lon) / 2) ^ 2)) <= 100
WHERE isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90
GROUP BY category, amenity_id
