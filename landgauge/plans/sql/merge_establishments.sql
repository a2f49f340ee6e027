-- Merges the directory entries, a period at a time, into the stored directory and returns its content.
SELECT establishment_id, make_timestamp(epoch_us(updated_at))::DATE AS updated_on, trade_name, activity_code,
    staff_bracket, lon, lat
FROM current_establishments
