-- How regularly each zone is seen: the days on which most of it was clear, and the longest wait between two.
WITH days AS (
    SELECT zone_id, acquired_on, acquired_on - lag(acquired_on) OVER (PARTITION BY zone_id ORDER BY acquired_on) AS wait
    FROM (SELECT DISTINCT acquired_on, px, py FROM observations)
    JOIN weights USING (px, py) JOIN valid_zones USING (zone_id)
    WHERE size = 30
    GROUP BY zone_id, area_m2, acquired_on HAVING sum(weight) * 900 / area_m2 >= 0.5 - 1e-8
)
SELECT zone_id, count(acquired_on) AS clear_days, min(acquired_on) AS first_day, max(acquired_on) AS last_day,
    max(wait)::INT AS longest_gap_days
FROM valid_zones LEFT JOIN days USING (zone_id) GROUP BY zone_id
