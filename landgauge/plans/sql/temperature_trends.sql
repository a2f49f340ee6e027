-- How fast each zone is warming: the median slope between like seasons of different years.
WITH slopes AS (
    SELECT zone_id, (later.temperature_c - earlier.temperature_c) / (later.season_year - earlier.season_year) AS slope
    FROM zone_temperatures AS earlier JOIN zone_temperatures AS later USING (zone_id, season)
    WHERE earlier.season_year < later.season_year
)
SELECT zone_id, count(*) AS comparisons, count(*) FILTER (slope > 1e-9) AS warmer, median(slope) AS trend_c_per_year
FROM slopes GROUP BY zone_id
