-- The composite of the summer of 2024.
SELECT px, py, temperature_c FROM composites WHERE season_year = 2024 AND season = 'summer'
