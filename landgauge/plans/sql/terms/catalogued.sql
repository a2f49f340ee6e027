-- The images on known grids, with their UTC date and the season that they count for.
SELECT images.*, grids.* EXCLUDE (grid_id), make_timestamp(epoch_us(acquired_at))::DATE AS acquired_on,
    epoch_us(ingested_at) - epoch_us(acquired_at) AS delay_us, season_year, season
FROM images JOIN grids USING (grid_id)
LEFT JOIN seasons ON epoch_us(acquired_at) >= epoch_us(start_date) AND epoch_us(acquired_at) < epoch_us(end_date)
