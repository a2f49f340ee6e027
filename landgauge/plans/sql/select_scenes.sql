-- Per location, the scenes of a mission from start up to but excluding end that meet its box.
SELECT location_id, image_id, grid_id, acquired_on FROM box_images
WHERE collection_name = 'thermal_9' AND acquired_on >= DATE '2023-12-01' AND acquired_on < DATE '2024-02-29'
