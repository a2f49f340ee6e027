-- Each edge on both planes. turn is 1 if its ring winds as it should: shells counter-clockwise, holes clockwise.
WITH paired AS (
    SELECT zone_id, polygon_no, ring_no, ex, ey, mx, my,
        lead(ex) OVER ring AS ex2, lead(ey) OVER ring AS ey2, lead(mx) OVER ring AS mx2, lead(my) OVER ring AS my2,
        first(ex) OVER ring AS ex0, first(ey) OVER ring AS ey0
    FROM vertices
    WINDOW ring AS (PARTITION BY zone_id, polygon_no, ring_no ORDER BY vertex_no)
)
SELECT *, ((ex - ex0) * (ey2 - ey0) - (ex2 - ex0) * (ey - ey0)) / 2 AS triangle,
    if(ring_no = 0, 1, -1) * sign(sum(triangle) OVER (PARTITION BY zone_id, polygon_no, ring_no)) AS turn
FROM paired WHERE ex2 IS NOT NULL
