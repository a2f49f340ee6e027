-- The share of each zone that each raster really observed, which tells what its zeros and means are worth.
SELECT zone_id,
    (SELECT coalesce(sum(weight), 0) FROM weights AS w JOIN summer_composite USING (px, py)
        WHERE w.zone_id = z.zone_id AND size = 30) * 900 / area_m2 AS thermal_share,
    (SELECT coalesce(sum(weight * pixel_m2), 0) FROM zone_canopy AS c WHERE c.zone_id = z.zone_id)
        / area_m2 AS canopy_share,
    (SELECT coalesce(sum(observed_pixels), 0) FROM zone_built AS b
        WHERE b.zone_id = z.zone_id AND epoch_year = 2020) * 10000 / area_m2 AS built_data_share,
    (SELECT count(*) FROM zone_built AS b WHERE b.zone_id = z.zone_id) AS epochs_observed
FROM valid_zones AS z
