-- The supported seasons with their first and last days.
SELECT season_year::INT AS season_year, season,
    (make_date(season_year, 3, 1) + to_months(shift))::DATE AS start_date,
    last_day(start_date + to_months(2)) AS end_date
FROM range(2022, 2026) AS years(season_year),
    (VALUES ('spring', 0), ('summer', 3), ('autumn', 6), ('winter', -3)) AS names(season, shift)
