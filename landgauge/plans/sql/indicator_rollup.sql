-- Indicators summed up to municipalities, regions and layers; group_depth counts the levels kept.
WITH named AS (
    SELECT zone_id, if(json_valid(props_json), props_json, NULL) AS props,
        if(json_type(props, 'layer') = 'VARCHAR', props ->> 'layer', NULL) AS layer,
        if(json_type(props, 'region') = 'VARCHAR', props ->> 'region', NULL) AS region,
        if(json_type(props, 'municipality') = 'VARCHAR', props ->> 'municipality', NULL) AS municipality
    FROM zones
)
SELECT (3 - grouping(region) - grouping(municipality))::INT AS group_depth, layer, region, municipality,
    count(*) AS zone_count, sum(area_m2) AS area_m2, sum(tree_coverage_m2) AS tree_coverage_m2,
    sum(urbanized_area_m2) AS urbanized_area_m2,
    sum(area_m2 * temperature_c) / sum(area_m2) FILTER (temperature_c IS NOT NULL) AS temperature_c
FROM zone_indicators JOIN named USING (zone_id)
GROUP BY layer, ROLLUP (region, municipality)
