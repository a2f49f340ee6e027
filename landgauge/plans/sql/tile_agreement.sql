-- How each canopy tile differs from the others where they overlap.
WITH compared AS (
    SELECT this.image_id, this.height_m - avg(other.height_m) AS excess_m,
        this.height_m >= 3 AND max(other.height_m) < 3 AS lone
    FROM tile_heights AS this JOIN tile_heights AS other USING (px, py)
    WHERE this.image_id != other.image_id GROUP BY this.image_id, this.height_m, px, py
)
SELECT image_id, count(excess_m) AS shared_pixels, count(*) FILTER (lone) AS lone_tree_pixels,
    avg(excess_m) AS bias_m, sqrt(avg(excess_m ^ 2)) AS rms_m
FROM catalogued LEFT JOIN compared USING (image_id) WHERE collection_name = 'canopy' GROUP BY image_id
