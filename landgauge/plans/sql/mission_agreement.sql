-- Per season, how the composites of the two missions differ on the pixels that both have.
WITH pixels AS (
    SELECT season_year, season, avg(temperature_c) FILTER (collection_name = 'thermal_8') AS c8,
        avg(temperature_c) FILTER (collection_name = 'thermal_9') AS c9
    FROM observations GROUP BY season_year, season, px, py HAVING c8 IS NOT NULL AND c9 IS NOT NULL
)
SELECT season_year, season, count(c8) AS pixel_count, avg(c8) AS mean_8_c, avg(c9) AS mean_9_c,
    sqrt(avg((c8 - c9) ^ 2)) AS rms_difference_c
FROM seasons LEFT JOIN pixels USING (season_year, season) GROUP BY season_year, season
