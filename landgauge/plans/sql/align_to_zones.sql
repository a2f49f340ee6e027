-- Matches returned values to their zones by id and puts them back in the order of the input.
WITH numbered AS (
    SELECT zone_id, row_number() OVER (PARTITION BY location_id ORDER BY zone_ord) - 1 AS out_pos FROM zones
)
SELECT location_id, metric, run_no, zone_id, out_pos, if(isnan(result_value), NULL, result_value) AS metric_value
FROM reductions JOIN numbered USING (zone_id) JOIN check_result_values USING (location_id, metric, run_no)
ANTI JOIN check_result_ids USING (location_id, metric, run_no)
WHERE infinite_rows = 0
