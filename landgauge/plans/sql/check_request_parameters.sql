-- The verdict on each request's metric and parameters. With strict, any but ok raises.
WITH parsed AS (
    SELECT request_id, document, if(json_type(document, '$.metric') = 'VARCHAR', document ->> '$.metric',
        NULL) AS metric,
        json_type(document, '$.input.parameters') AS given_type, document -> '$.input.parameters' AS given,
        coalesce(json_keys(given), []) AS names,
        CASE metric WHEN 'temperature' THEN ['year', 'season'] WHEN 'tree_coverage' THEN ['min_tree_height']
            WHEN 'urbanized_area' THEN ['year'] WHEN 'urbanization_year' THEN [] END AS required
    FROM request_documents
)
SELECT request_id, metric, CASE
    WHEN document IS NULL THEN 'malformed_json'
    WHEN required IS NULL THEN 'unknown_metric'
    WHEN given_type != 'OBJECT' OR (given_type IS NOT NULL AND metric = 'urbanization_year') THEN 'bad_parameters'
    WHEN NOT list_has_all(names, required) THEN 'missing_parameter'
    WHEN len(names) > len(required) THEN 'extra_parameter'
    WHEN (CASE metric
        WHEN 'temperature' THEN (given -> 'year')::VARCHAR SIMILAR TO '202[2-5]'
            AND (given ->> 'season') IN ('spring', 'summer', 'autumn', 'winter')
        WHEN 'tree_coverage' THEN (given -> 'min_tree_height')::VARCHAR SIMILAR TO '-?[0-9]+'
        WHEN 'urbanized_area' THEN (given -> 'year')::VARCHAR SIMILAR TO '1975|19[89][05]|20[012][05]'
        ELSE true END) IS NOT TRUE THEN 'bad_value'
    ELSE 'ok'
END AS verdict
FROM parsed
