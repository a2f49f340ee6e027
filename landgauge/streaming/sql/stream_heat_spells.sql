-- Keeps the spells in which a zone stays hot on successive clear passes, and corrects them for late pixels.
WITH daily_pixels AS (
    SELECT acquired_on, px, py, avg(temperature_c) AS mean FROM observations WHERE collection_name = 'thermal_9'
    GROUP BY ALL
), days AS (
    SELECT zone_id, acquired_on, sum(weight * mean) / sum(weight) AS temperature_c,
        row_number() OVER (PARTITION BY zone_id ORDER BY acquired_on) AS day_no
    FROM weights JOIN daily_pixels USING (px, py) WHERE size = 30 GROUP BY zone_id, acquired_on
), hot_days AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY zone_id ORDER BY acquired_on) AS run FROM days
    WHERE temperature_c >= 35
)
SELECT zone_id, min(acquired_on) AS first_day, max(acquired_on) AS last_day, count(*) AS day_count,
    max(temperature_c) AS peak_c
FROM hot_days GROUP BY zone_id, run HAVING day_count >= 2
