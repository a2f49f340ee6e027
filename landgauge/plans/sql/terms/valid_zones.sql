-- The valid zones with their area and their centroid on the equal-area plane.
SELECT zone_id, location_id, zone_ord, crs, sum(turn * triangle) AS area_m2,
    sum(turn * triangle * (ex0 + ex + ex2) / 3) / area_m2 AS centre_x,
    sum(turn * triangle * (ey0 + ey + ey2) / 3) / area_m2 AS centre_y
FROM edges JOIN shapes USING (zone_id)
GROUP BY zone_id, location_id, zone_ord, crs
HAVING area_m2 > 1e-9
