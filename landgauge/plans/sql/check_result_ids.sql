-- The zone ids that a run lacks, has without their belonging to its location, or has more than once.
WITH returned AS (
    SELECT location_id, metric, run_no, zone_id, count(*) AS row_count FROM reductions GROUP BY ALL
)
SELECT location_id, metric, run_no, zone_id, 'missing' AS problem, 0::BIGINT AS row_count
FROM (SELECT DISTINCT location_id, metric, run_no FROM reductions) JOIN zones USING (location_id)
ANTI JOIN returned USING (location_id, metric, run_no, zone_id)
UNION ALL
SELECT location_id, metric, run_no, zone_id, 'extra', row_count FROM returned
ANTI JOIN zones USING (location_id, zone_id)
UNION ALL
SELECT location_id, metric, run_no, zone_id, 'duplicate', row_count FROM returned
WHERE row_count > 1 AND zone_id IS NOT NULL
