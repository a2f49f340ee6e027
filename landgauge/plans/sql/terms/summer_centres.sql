-- The pixels of the summer composite with their centres in radians.
SELECT temperature_c, (px + 0.5) * 30 / (a * k) AS pixel_lon, -60 * k * (py + 0.5) / a / (1 - e2) AS goal,
    asin(list_reduce([0e0, 0, 0, 0, 0, 0], lambda s, _:
        s - (s / (1 - e2 * s * s) + atanh(e * s) / e - goal) * (1 - e2 * s * s) ^ 2 / 2)) AS pixel_lat
FROM summer_composite JOIN wgs84 ON true
