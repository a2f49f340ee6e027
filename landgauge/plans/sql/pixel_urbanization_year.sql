-- The first epoch in which each pixel was urban, and whether it was seen below that level afterwards.
WITH dated AS (
    SELECT *, min(epoch_year) FILTER (built_surface >= 2000) OVER (PARTITION BY px, py) AS urbanization_year FROM built
)
SELECT px, py, count(*) AS epoch_count, urbanization_year,
    count(*) FILTER (epoch_year > urbanization_year AND built_surface < 2000) > 0 AS fell_back
FROM dated GROUP BY px, py, urbanization_year
