-- The spread of temperature inside each zone: extremes, and weighted mean, deviation and median.
WITH ranked AS (
    SELECT zone_id, weight, temperature_c AS t, sum(weight * temperature_c) OVER whole / sum(weight) OVER whole AS mean,
        sum(weight) OVER (PARTITION BY zone_id ORDER BY temperature_c) / sum(weight) OVER whole AS share_up_to
    FROM weights JOIN summer_composite USING (px, py) WHERE size = 30
    WINDOW whole AS (PARTITION BY zone_id)
)
SELECT zone_id, count(t) AS pixel_count, min(t) AS min_c, max(t) AS max_c, max(mean) AS mean_c,
    if(min_c = max_c, 0, sqrt(sum(weight * (t - mean) ^ 2) / sum(weight))) AS stddev_c,
    min(t) FILTER (share_up_to >= 0.499999) AS median_c
FROM valid_zones LEFT JOIN ranked USING (zone_id) GROUP BY zone_id
