-- Returned urbanization years as integers or null. A value that is no epoch is flagged, never rounded.
SELECT location_id, run_no, row_pos, zone_id, CASE
    WHEN result_value IS NULL OR isnan(result_value) THEN 'missing'
    WHEN list_contains(range(1975, 2026, 5)::DOUBLE[], result_value) THEN 'ok'
    ELSE 'invalid'
END AS verdict, if(verdict = 'ok', try_cast(result_value AS INT), NULL) AS urbanization_year
FROM reductions WHERE metric = 'urbanization_year'
