-- Tree area per resident of each location, and the Gini coefficient of how it is shared.
WITH homes AS (
    SELECT location_id, pobtot, tree_coverage_m2 / pobtot AS per_head FROM inhabited_zones
    JOIN zone_trees USING (zone_id)
), differences AS (
    SELECT location_id, sum(one.pobtot * other.pobtot * abs(one.per_head - other.per_head)) AS total
    FROM homes AS one JOIN homes AS other USING (location_id) GROUP BY location_id
), measured AS (
    SELECT location_id, sum(pobtot)::BIGINT AS residents, sum(pobtot * per_head) / residents AS tree_m2_per_resident,
        max(total) / residents / residents / nullif(2 * tree_m2_per_resident, 0) AS gini
    FROM homes JOIN differences USING (location_id) GROUP BY location_id
)
SELECT * REPLACE (if(gini < 1e-9, 0, gini) AS gini) FROM measured
