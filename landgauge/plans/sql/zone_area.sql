-- Ground area and centroid of every valid zone, whatever its CRS.
SELECT zone_id, area_m2, degrees(centre_x / (a * k)) AS centroid_lon,
    degrees(asin(list_reduce([0e0, 0, 0, 0, 0, 0], lambda s, _:
        s - (s / (1 - e2 * s * s) + atanh(e * s) / e - 2 * k * centre_y / a / (1 - e2)) * (1 - e2 * s * s) ^ 2
            / 2))) AS centroid_lat
FROM valid_zones JOIN wgs84 ON true
