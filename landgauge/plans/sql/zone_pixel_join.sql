-- Writes the coverage table: the exact weight of every pixel that a zone covers, partitioned by grid.
SELECT zone_id, 'ea' || size AS grid_id, px, py, weight FROM weights
