-- How many pixels each scene loses to missing data and to each cloud flag, and the mean of the rest.
WITH stored AS (
    SELECT DISTINCT *, coalesce(st_b10 != 0, false) AND qa_pixel IS NOT NULL AS usable FROM scene_pixels
)
SELECT image_id, count(px) AS pixel_count, count(*) FILTER (NOT usable) AS no_data_pixels,
    count(*) FILTER (usable AND qa_pixel & 2 != 0) AS dilated_pixels,
    count(*) FILTER (usable AND qa_pixel & 8 != 0) AS cloud_pixels,
    count(*) FILTER (usable AND qa_pixel & 16 != 0) AS shadow_pixels,
    count(*) FILTER (usable AND qa_pixel & 26 = 0) AS clear_pixels,
    avg(st_b10 * 0.00341802e0 + 149 - 273.15e0) FILTER (usable AND qa_pixel & 26 = 0) AS clear_mean_c
FROM catalogued LEFT JOIN stored USING (image_id)
WHERE collection_name IN ('thermal_8', 'thermal_9')
GROUP BY image_id
