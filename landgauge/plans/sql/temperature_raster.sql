-- The cloud-free mean temperature of a mission from start up to but excluding end, in each box.
WITH composite AS (
    SELECT px, py, count(*) AS clear_count, avg(temperature_c) AS temperature_c FROM observations
    WHERE collection_name = 'thermal_8' AND acquired_on >= DATE '2024-03-01' AND acquired_on < DATE '2024-09-01'
    GROUP BY px, py
)
SELECT location_id, composite.*
FROM composite JOIN boxes
    ON greatest(least(ex_max / 30, px + 1) - greatest(ex_min / 30, px), 0)
     * greatest(least(-ey_min / 30, py + 1) - greatest(-ey_max / 30, py), 0) > 1e-6
