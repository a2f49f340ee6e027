-- The built surface as one raster with a band per epoch, null where an epoch is masked.
SELECT px, py,
    max(built_surface) FILTER (epoch_year = 1975) AS built_surface_1975,
    max(built_surface) FILTER (epoch_year = 1980) AS built_surface_1980,
    max(built_surface) FILTER (epoch_year = 1985) AS built_surface_1985,
    max(built_surface) FILTER (epoch_year = 1990) AS built_surface_1990,
    max(built_surface) FILTER (epoch_year = 1995) AS built_surface_1995,
    max(built_surface) FILTER (epoch_year = 2000) AS built_surface_2000,
    max(built_surface) FILTER (epoch_year = 2005) AS built_surface_2005,
    max(built_surface) FILTER (epoch_year = 2010) AS built_surface_2010,
    max(built_surface) FILTER (epoch_year = 2015) AS built_surface_2015,
    max(built_surface) FILTER (epoch_year = 2020) AS built_surface_2020,
    max(built_surface) FILTER (epoch_year = 2025) AS built_surface_2025
FROM (SELECT DISTINCT px, py FROM built_pixels WHERE epoch_year IN (SELECT * FROM range(1975, 2026, 5)))
LEFT JOIN built USING (px, py)
GROUP BY px, py
