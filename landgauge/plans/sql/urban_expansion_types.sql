-- Classes each newly urban pixel as leapfrog, extension or infill by the urban neighbours it had before.
WITH around AS (
    SELECT epoch_year + 5 AS epoch_year, px + dx AS px, py + dy AS py, count(*) AS n
    FROM built, range(-1, 2) AS across(dx), range(-1, 2) AS down(dy) WHERE built_surface >= 2000 GROUP BY 1, 2, 3
)
SELECT epoch_year, px, py, coalesce(n, 0)::INT AS urban_neighbours,
    CASE WHEN urban_neighbours = 0 THEN 'leapfrog' WHEN urban_neighbours <= 4
        THEN 'extension' ELSE 'infill' END AS growth_type
FROM built SEMI JOIN (SELECT epoch_year + 5 AS epoch_year, px, py FROM built
WHERE built_surface < 2000) USING (epoch_year, px, py)
LEFT JOIN around USING (epoch_year, px, py)
WHERE built_surface >= 2000
