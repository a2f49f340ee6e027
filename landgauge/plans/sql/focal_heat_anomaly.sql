-- Compares each pixel with the mean of the others up to reach away; it is hot from margin_c above.
WITH around AS (
    SELECT px + dx AS px, py + dy AS py, count(*) AS n, avg(temperature_c) AS surround_c
    FROM summer_composite, range(-3, 4) AS across(dx), range(-3, 4) AS down(dy)
    WHERE dx != 0 OR dy != 0 GROUP BY 1, 2
)
SELECT px, py, temperature_c, coalesce(n, 0) AS neighbour_count, surround_c,
    coalesce(temperature_c >= surround_c + 2, false) AS is_hot
FROM summer_composite LEFT JOIN around USING (px, py)
