-- Each zone's seasonal temperatures against the same season of the other years and of the year before.
SELECT zone_id, this.season_year, season, this.temperature_c,
    avg(other.temperature_c) FILTER (other.season_year != this.season_year) AS baseline_c,
    if(abs(this.temperature_c - baseline_c) < 1e-9, 0, this.temperature_c - baseline_c) AS anomaly_c,
    max(other.temperature_c) FILTER (other.season_year = this.season_year - 1) AS previous_year_c
FROM zone_temperatures AS this JOIN zone_temperatures AS other USING (zone_id, season)
GROUP BY zone_id, this.season_year, season, this.temperature_c
