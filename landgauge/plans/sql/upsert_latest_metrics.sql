-- Answers the requests and upserts them, a period at a time, into latest_metrics; returns its content.
-- reads request_shapes as shapes
WITH versions AS (
    SELECT *, document -> '$.input.parameters' AS given, CASE metric
        WHEN 'temperature' THEN (given ->> 'year') || '-' || (given ->> 'season')
        WHEN 'tree_coverage' THEN given ->> 'min_tree_height'
        WHEN 'urbanized_area' THEN given ->> 'year'
        ELSE 'all' END AS slice_name
    FROM run_metric_requests JOIN request_documents USING (request_id)
)
SELECT requester, metric, slice_name, zone_id, last(request_id ORDER BY submitted_at, request_id) AS request_id,
    last(metric_value ORDER BY submitted_at, request_id) AS metric_value, count(*) AS version_count
FROM versions GROUP BY requester, metric, slice_name, zone_id
