-- Whether each zone is large enough for the thermal and the built grid.
SELECT zone_id, grid_id, count(*) AS pixel_count, count(*) FILTER (weight >= 1 - 1e-9) AS whole_pixels,
    sum(weight ^ 2) / sum(weight) AS purity, sum(weight) ^ 2 / sum(weight ^ 2) AS effective_pixels
FROM zone_pixel_join GROUP BY zone_id, grid_id
