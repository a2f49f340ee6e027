-- How much hotter the urban pixels in each location's box are than its rural ones.
WITH classed AS (
    SELECT location_id, temperature_c, built_surface >= 2000 AS urban
    FROM summer_composite AS c
    JOIN built AS b ON b.px = floor((30 * c.px + 15) / 100) AND b.py = floor((30 * c.py + 15) / 100)
        AND epoch_year = 2020
    JOIN boxes ON greatest(least(ex_max / 30, c.px + 1) - greatest(ex_min / 30, c.px), 0)
        * greatest(least(-ey_min / 30, c.py + 1) - greatest(-ey_max / 30, c.py), 0) > 1e-6
)
SELECT location_id, count(*) FILTER (urban) AS urban_pixels, count(*) FILTER (NOT urban) AS rural_pixels,
    avg(temperature_c) FILTER (urban) AS urban_c, avg(temperature_c) FILTER (NOT urban) AS rural_c,
    urban_c - rural_c AS intensity_c
FROM boxes LEFT JOIN classed USING (location_id) GROUP BY location_id
