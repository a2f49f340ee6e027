-- Keeps every zone's seasonal temperatures, and the observations behind them, current as pixels arrive.
SELECT zone_id, season_year, season, pixel_count, clear_count, temperature_c FROM zone_temperatures
