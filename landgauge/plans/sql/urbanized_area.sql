-- Built surface of every zone in an epoch; null without usable pixels.
SELECT location_id, zone_id, zone_ord, urbanized_area_m2
FROM valid_zones LEFT JOIN (SELECT * FROM zone_built WHERE epoch_year = 2020) USING (zone_id)
