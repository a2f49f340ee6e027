-- Establishments and parks by category.
SELECT category, establishment_id AS amenity_id, activity_code, num_workers * served AS capacity, lon, lat
FROM current_establishments JOIN workers_from_bracket USING (establishment_id)
JOIN categories ON regexp_matches(activity_code, '^(' || pattern || ')')
UNION ALL
SELECT 'recreativo_parque', park_id, NULL, if(isfinite(area_m2) AND area_m2 >= 0, area_m2 / 15, NULL), lon, lat
FROM parks
