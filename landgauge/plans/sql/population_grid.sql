-- Residents per pixel: each zone's census total spread by built surface, or by area if it has none.
WITH parts AS (
    SELECT px, py, weight * coalesce(built_surface, 0) AS part, pobtot * if(sum(part) OVER whole > 0,
        part / sum(part) OVER whole, weight / sum(weight) OVER whole) AS given
    FROM inhabited_zones JOIN weights USING (zone_id)
    LEFT JOIN (SELECT * FROM built WHERE epoch_year = 2020) USING (px, py)
    WHERE size = 100 WINDOW whole AS (PARTITION BY zone_id)
)
SELECT px, py, sum(given) AS residents, count(*) AS zone_count FROM parts WHERE given > 0 GROUP BY px, py
