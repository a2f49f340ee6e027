-- Validates all requests and computes each one's metric over its features.
-- reads request_shapes as shapes
WITH asked AS (
    SELECT request_id, zone_id AS shape_id, zone_ord, feature_id, document ->> 'metric' AS metric,
        try_cast(document ->> '$.input.parameters.year' AS INT) AS asked_year,
        document ->> '$.input.parameters.season' AS asked_season,
        try_cast(document ->> '$.input.parameters.min_tree_height' AS DOUBLE) AS lowest
    FROM request_outcomes JOIN request_documents USING (request_id) JOIN request_shapes ON location_id = request_id
    WHERE outcome = 'runnable'
)
SELECT request_id, zone_ord, feature_id AS zone_id, metric,
    CASE metric WHEN 'temperature' THEN 'degC' WHEN 'urbanization_year' THEN 'calendar_year' ELSE 'm2' END AS unit,
    CASE metric
        WHEN 'temperature' THEN (SELECT temperature_c FROM zone_temperatures AS t
            WHERE t.zone_id = shape_id AND season_year = asked_year AND season = asked_season)
        WHEN 'tree_coverage' THEN (SELECT coalesce(sum(weight * pixel_m2), 0) FROM zone_canopy AS c
            WHERE c.zone_id = shape_id AND height_m >= lowest)
        WHEN 'urbanized_area' THEN (SELECT urbanized_area_m2 FROM zone_built AS b
            WHERE b.zone_id = shape_id AND epoch_year = asked_year)
        ELSE (SELECT y.urbanization_year FROM urbanization_year AS y WHERE y.zone_id = shape_id)
    END AS metric_value
FROM asked
