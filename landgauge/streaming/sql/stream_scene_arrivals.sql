-- Watches the imagery feed: scenes, late scenes and the worst delay per mission and revisit cycle.
SELECT collection_name, DATE '1970-01-01' + 16 * floor((acquired_on - DATE '1970-01-01') / 16)::INT AS window_start,
    count(*) AS scene_count, count(*) FILTER (delay_us > 384 * 3600e6) AS late_count,
    floor(max(delay_us) / 3600e6)::BIGINT AS max_delay_hours
FROM catalogued WHERE collection_name IN ('thermal_8', 'thermal_9') AND acquired_at IS NOT NULL
GROUP BY ALL
