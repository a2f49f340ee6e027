-- The zones' temperatures in the summer of 2024.
SELECT zone_id, temperature_c FROM zone_temperatures WHERE season_year = 2024 AND season = 'summer'
