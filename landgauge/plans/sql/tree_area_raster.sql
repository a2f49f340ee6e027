-- The ground area of every tree pixel in each box.
SELECT location_id, px, py, pixel_m2 AS tree_coverage_m2
FROM mosaic JOIN boxes
    ON greatest(least(mx_max, px + 1) - greatest(mx_min, px), 0)
     * greatest(least(-my_min, py + 1) - greatest(-my_max, py), 0) > 1e-6
WHERE height_m >= 3
