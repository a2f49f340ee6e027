-- The land-change matrix: pixels per epoch by their class, unbuilt to urban, then and one epoch earlier.
WITH classed AS (
    SELECT px, py, epoch_year, CASE WHEN built_surface = 0 THEN 'unbuilt' WHEN built_surface < 2000 THEN 'sparse'
        WHEN built_surface >= 2000 THEN 'urban' ELSE 'unknown' END AS class
    FROM (SELECT px, py, unnest(range(1975, 2026, 5))::INT AS epoch_year FROM stack_epochs)
    LEFT JOIN built USING (px, py, epoch_year)
)
SELECT later.epoch_year, earlier.class AS from_class, later.class AS to_class, count(*) AS pixel_count
FROM classed AS earlier JOIN classed AS later USING (px, py)
WHERE later.epoch_year = earlier.epoch_year + 5 GROUP BY ALL
