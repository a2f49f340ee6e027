-- The mosaic pixels that each zone covers, with their weights.
WITH terms AS (
    SELECT *, v1 - py + least(va, vb) AS lo, v1 - py + greatest(va, vb) AS hi, greatest(lo, 0) AS lo_in,
        least(hi, 1) AS hi_in
    FROM column_edges JOIN mosaic USING (px) WHERE size = 1
)
SELECT zone_id, px, py, height_m, pixel_m2,
    sum(width * CASE WHEN hi <= 0 THEN 0 WHEN lo >= 1 THEN 1 WHEN lo = hi THEN lo
    ELSE ((hi_in - lo_in) * (hi_in + lo_in) / 2 + (hi - hi_in)) / (hi - lo) END) AS weight
FROM terms GROUP BY zone_id, px, py, height_m, pixel_m2 HAVING weight > 1e-9
