-- Each location with the images whose footprints meet its box.
SELECT location_id, catalogued.*
FROM boxes JOIN catalogued ON CASE crs
    WHEN 'EPSG:6933' THEN xmin <= ex_max AND xmax >= ex_min AND ymin <= ey_max AND ymax >= ey_min
    WHEN 'EPSG:3857' THEN xmin <= mx_max AND xmax >= mx_min AND ymin <= my_max AND ymax >= my_min
END
