-- Per location, the first canopy tile in the catalog that meets its box, whose grid suits a local mosaic.
SELECT location_id, count(image_id) AS tile_count, count(DISTINCT grid_id) AS grid_count,
    first(image_id ORDER BY image_ord, image_id) AS image_id, first(grid_id ORDER BY image_ord, image_id) AS grid_id,
    first(crs ORDER BY image_ord, image_id) AS crs, first(cell_size ORDER BY image_ord, image_id) AS cell_size
FROM boxes LEFT JOIN (SELECT * FROM box_images WHERE collection_name = 'canopy') USING (location_id)
GROUP BY location_id
