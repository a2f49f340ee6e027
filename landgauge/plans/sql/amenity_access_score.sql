-- A two-step floating catchment score for each census zone.
WITH reaching AS (
    SELECT zone_id, category, importance, capacity, sum(demand) OVER (PARTITION BY category, amenity_id) AS total
    FROM amenity_distances JOIN amenity_demand USING (zone_id, category) WHERE distance_m <= radius_m
)
SELECT zone_id, coalesce(sum(importance * capacity / total) FILTER (total > 0), 0) AS access_score,
    count(DISTINCT category) AS categories_reached
FROM valid_zones SEMI JOIN population USING (zone_id) LEFT JOIN reaching USING (zone_id)
GROUP BY zone_id
