-- The amenity catalog: code pattern, people served per worker, radius in metres and importance.
SELECT category, pattern, served::DOUBLE AS served, radius_m::DOUBLE AS radius_m, importance::DOUBLE AS importance
FROM (VALUES
    ('salud_hospital', '622', 20, 5000, 0.1),
    ('salud_consultorio', '621', 16, 2000, 0.05),
    ('salud_farmacia', '46411', 120, 1000, 0.05),
    ('recreativo_parque', NULL, NULL, 3000, 0.05),
    ('recreativo_club', '71391|71394', 50, 2000, 0.05),
    ('recreativo_cine', '51213', 25, 5000, 0.03),
    ('recreativo_otro', '71399|712|713', 200 / 7, 3000, 0.02),
    ('educacion_guarderia', '6244', 8, 3000, 0.05),
    ('educacion_preescolar', '61111', 20, 3000, 0.15),
    ('educacion_primaria', '61112', 30, 3000, 0.15),
    ('educacion_secundaria', '61113|61114', 30, 3000, 0.15),
    ('educacion_media_superior', '61115|61116', 30, 3000, 0.15),
    ('educacion_superior', '6112|6113', 40, 3000, 0.15)
) AS rules(category, pattern, served, radius_m, importance)
