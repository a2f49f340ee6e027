-- The usable built surface of the epochs.
SELECT DISTINCT * FROM built_pixels
WHERE epoch_year IN (SELECT * FROM range(1975, 2026, 5)) AND built_surface BETWEEN 0 AND 10000
