-- Each location's box in degrees, on the equal-area plane and in Mercator.
SELECT location_id, count(DISTINCT zone_id) AS zone_count,
    min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north,
    min(ex) AS ex_min, min(ey) AS ey_min, max(ex) AS ex_max, max(ey) AS ey_max,
    min(mx) AS mx_min, min(my) AS my_min, max(mx) AS mx_max, max(my) AS my_max
FROM vertices JOIN valid_zones USING (zone_id)
GROUP BY location_id
