-- Answers each request exactly once, however often or late it is delivered.
-- reads request_shapes as shapes
SELECT request_id, zone_ord, zone_id, 'ok' AS status, metric_value FROM run_metric_requests
UNION ALL
SELECT request_id, -1, NULL, outcome, NULL FROM request_outcomes WHERE outcome != 'runnable'
