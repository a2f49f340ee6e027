-- The greatest height per 1 m pixel, with the pixel's ground area.
WITH merged AS (
    SELECT px, py, max(height_m) AS height_m, count(*) AS tile_count FROM tile_heights GROUP BY px, py
)
SELECT merged.*, [s / (1 - e2 * s * s) + atanh(e * s) / e FOR s IN [tanh(-py / a), tanh(-(py + 1) / a)]] AS q,
    a * (1 - e2) * (q[1] - q[2]) / 2 AS pixel_m2
FROM merged JOIN wgs84 ON true
