-- Each zone's built area in the epochs in which it has usable pixels.
SELECT zone_id, epoch_year, sum(weight * built_surface) AS urbanized_area_m2, sum(weight) AS observed_pixels
FROM weights JOIN built USING (px, py) WHERE size = 100
GROUP BY zone_id, epoch_year
