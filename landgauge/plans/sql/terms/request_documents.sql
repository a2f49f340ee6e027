-- The distinct requests; document is null unless the text is a JSON object.
SELECT request_id, requester, submitted_at,
    CASE WHEN json_valid(request_json) THEN if(json_type(request_json) = 'OBJECT', request_json, NULL) END AS document,
    document -> '$.input.location.value' AS collection
FROM (SELECT DISTINCT * FROM metric_requests)
