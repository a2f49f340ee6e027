-- The share of each 30 m and 100 m pixel in each zone, summed over all edges in the pixel's column.
WITH spanned AS (
    SELECT zone_id, size, px, floor(min(v1 + least(va, vb)))::BIGINT AS top,
        ceil(max(v1 + greatest(va, vb)))::BIGINT AS bottom
    FROM column_edges WHERE size > 1 GROUP BY zone_id, size, px
), terms AS (
    SELECT *, v1 - py + least(va, vb) AS lo, v1 - py + greatest(va, vb) AS hi, greatest(lo, 0) AS lo_in,
        least(hi, 1) AS hi_in
    FROM (SELECT zone_id, size, px, unnest(range(top, bottom)) AS py FROM spanned)
    JOIN column_edges USING (zone_id, size, px)
)
SELECT zone_id, size, px, py, least(sum(width * CASE WHEN hi <= 0 THEN 0 WHEN lo >= 1 THEN 1 WHEN lo = hi THEN lo
    ELSE ((hi_in - lo_in) * (hi_in + lo_in) / 2 + (hi - hi_in)) / (hi - lo) END), 1) AS weight
FROM terms GROUP BY zone_id, size, px, py HAVING weight > 1e-9
