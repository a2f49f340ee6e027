-- Whether each run has its metric's column name, its location's zones in order, and no infinite value.
WITH expected AS (
    SELECT location_id, list(zone_id ORDER BY zone_ord) AS expected_ids FROM zones GROUP BY location_id
), runs AS (
    SELECT location_id, metric, run_no, list(zone_id ORDER BY row_pos) AS ids,
        count(*) FILTER ((result_column = CASE metric
            WHEN 'temperature' THEN 'temperature_c' WHEN 'tree_coverage' THEN 'tree_coverage_m2'
            WHEN 'urbanized_area' THEN 'urbanized_area_m2' WHEN 'urbanization_year' THEN 'urbanization_year'
        END) IS NOT TRUE) AS wrong_column_rows,
        count(*) FILTER (isinf(result_value)) AS infinite_rows
    FROM reductions GROUP BY location_id, metric, run_no
)
SELECT location_id, metric, run_no, wrong_column_rows, infinite_rows, ids IS NOT DISTINCT FROM expected_ids AS in_order,
    wrong_column_rows = 0 AND infinite_rows = 0 AND in_order AS passed
FROM runs LEFT JOIN expected USING (location_id)
