-- The imagery calendar: per location, mission and supported season, its dates and number of scenes.
WITH calendar AS (
    SELECT location_id, unnest(['thermal_8', 'thermal_9']) AS collection_name, seasons.* FROM boxes JOIN seasons ON true
)
SELECT calendar.*, count(image_id) AS scene_count
FROM calendar LEFT JOIN box_images USING (location_id, collection_name, season_year, season)
GROUP BY ALL
