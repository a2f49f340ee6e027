-- Old and new neighbourhoods compared: residents, trees and heat per location and urbanization year.
SELECT location_id, urbanization_year, count(*) AS zone_count, sum(area_m2) AS area_m2,
    sum(residents)::BIGINT AS residents,
    sum(tree_coverage_m2) / sum(area_m2) AS tree_share,
    sum(area_m2 * temperature_c) / sum(area_m2) FILTER (temperature_c IS NOT NULL) AS temperature_c
FROM zone_indicators GROUP BY location_id, urbanization_year
