-- The usable heights of each tile on the 1 m grid.
SELECT DISTINCT image_id, height_m, (x0 + px * cell_size)::BIGINT + dx AS px, (py * cell_size - y0)::BIGINT + dy AS py
FROM canopy_pixels JOIN catalogued USING (image_id), range(2) AS across(dx), range(2) AS down(dy)
WHERE collection_name = 'canopy' AND isfinite(height_m) AND dx < cell_size AND dy < cell_size
