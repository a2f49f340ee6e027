-- Per year and pixel, from both missions: the median, which missed clouds hardly move, and the hottest day.
SELECT year(acquired_on)::INT AS acquired_year, px, py, count(*) AS clear_count, median(temperature_c) AS median_c,
    max(temperature_c) AS max_c, first(acquired_on ORDER BY temperature_c DESC, acquired_on) AS hottest_on
FROM observations GROUP BY ALL
