-- Adds the delivered pixels to the raster store and accounts, per image or epoch, for every delivered row.
WITH delivered AS (
    SELECT 'scene_pixels' AS source_table, image_id AS source_key, px, py,
        image_id IN (SELECT image_id FROM catalogued WHERE collection_name IN ('thermal_8', 'thermal_9')) AS accepted,
        st_b10 != 0 AND qa_pixel IS NOT NULL AS usable
    FROM scene_pixels
    UNION ALL
    SELECT 'canopy_pixels', image_id, px, py,
        image_id IN (SELECT image_id FROM catalogued WHERE collection_name = 'canopy'), isfinite(height_m)
    FROM canopy_pixels
    UNION ALL
    SELECT 'built_pixels', epoch_year, px, py,
        epoch_year IN (SELECT * FROM range(1975, 2026, 5)), built_surface BETWEEN 0 AND 10000
    FROM built_pixels
)
SELECT source_table, source_key, count(*) AS delivered_rows, count(*) - count(DISTINCT (px, py)) AS repeated_rows,
    count(DISTINCT (px, py)) FILTER (NOT accepted) AS rejected_rows,
    count(DISTINCT (px, py)) FILTER (accepted AND usable IS NOT TRUE) AS masked_rows,
    count(DISTINCT (px, py)) FILTER (accepted AND usable) AS stored_rows
FROM delivered GROUP BY source_table, source_key
