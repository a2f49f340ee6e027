-- Tells from the catalog alone whether each request is rejected, is empty, lacks imagery or can run.
-- reads request_shapes as shapes
WITH validated AS (
    SELECT request_id, requester, metric, document -> '$.input.parameters' AS given, CASE
        WHEN p.verdict != 'ok' THEN 'rejected_parameters'
        WHEN l.verdict != 'ok' THEN 'rejected_location'
        WHEN feature_count = 0 THEN 'empty'
    END AS early
    FROM request_documents
    JOIN check_request_parameters AS p USING (request_id) JOIN check_request_locations AS l USING (request_id)
), counted AS (
    SELECT request_id, requester, early, CASE WHEN early IS NULL THEN CASE metric
        WHEN 'tree_coverage' THEN count(*) FILTER (collection_name = 'canopy')
        WHEN 'temperature' THEN count(*) FILTER (collection_name = 'thermal_9'
            AND season_year::VARCHAR = (given ->> 'year') AND season = (given ->> 'season'))
    END END AS image_count
    FROM validated LEFT JOIN box_images ON location_id = request_id
    GROUP BY request_id, requester, early, metric
)
SELECT request_id, requester, coalesce(early, if(image_count = 0, 'no_imagery', 'runnable')) AS outcome, image_count
FROM counted
