-- The number and known capacity of the amenities that stand in each zone or on its border, per category.
-- A ray to the east crosses the outline an odd number of times from inside.
WITH placed AS (
    SELECT category, amenity_id, capacity, a * k * radians(lon) AS x, sin(radians(lat)) AS s,
        a * (1 - e2) * (s / (1 - e2 * s * s) + atanh(e * s) / e) / (2 * k) AS y
    FROM amenities JOIN wgs84 ON isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90
), inside AS (
    SELECT zone_id, category, capacity
    FROM edges SEMI JOIN valid_zones USING (zone_id) JOIN placed ON y >= least(ey, ey2) AND y <= greatest(ey, ey2)
    GROUP BY zone_id, category, amenity_id, capacity
    HAVING count(*) FILTER ((ey > y) != (ey2 > y) AND x < ex + (y - ey) / (ey2 - ey) * (ex2 - ex)) % 2 = 1
        OR bool_or((ex2 - ex) * (y - ey) = (ey2 - ey) * (x - ex) AND x BETWEEN least(ex, ex2) AND greatest(ex, ex2))
)
SELECT zone_id, category, count(*) AS amenity_count, coalesce(sum(capacity), 0) AS capacity FROM inside GROUP BY ALL
