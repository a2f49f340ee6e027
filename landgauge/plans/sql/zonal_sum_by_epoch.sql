-- Every zone's built area in each epoch, as a share of the zone and as a multiple of the epoch before.
SELECT zone_id, epoch_year, urbanized_area_m2, urbanized_area_m2 / area_m2 AS built_share,
    urbanized_area_m2 / nullif(lag(urbanized_area_m2) OVER (PARTITION BY zone_id ORDER BY epoch_year),
        0) AS growth_factor
FROM (SELECT *, unnest(range(1975, 2026, 5))::INT AS epoch_year FROM valid_zones)
LEFT JOIN zone_built USING (zone_id, epoch_year)
