-- The clear observations of both missions.
SELECT * FROM aligned_pixels WHERE temperature_c IS NOT NULL AND acquired_at IS NOT NULL
