-- The mean of each pixel in each season.
SELECT season_year, season, px, py, count(*) AS clear_count, avg(temperature_c) AS temperature_c
FROM observations WHERE collection_name = 'thermal_9' AND season IS NOT NULL
GROUP BY season_year, season, px, py
