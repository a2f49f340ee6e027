-- Each edge cut to the pixel columns that it crosses, on the 30 m, 100 m and 1 m grids, in pixel units.
WITH scaled AS (
    SELECT zone_id, size, turn, if(size = 1, mx, ex / size) AS u1, if(size = 1, mx2, ex2 / size) AS u2,
        -if(size = 1, my, ey / size) AS v1, -if(size = 1, my2, ey2 / size) AS v2
    FROM edges SEMI JOIN valid_zones USING (zone_id), (VALUES (1), (30), (100)) AS sizes(size)
), crossing AS (
    SELECT *, unnest(range(floor(least(u1, u2))::BIGINT, ceil(greatest(u1, u2))::BIGINT)) AS px FROM scaled
    WHERE u1 != u2
)
SELECT zone_id, size, px, v1,
    least(greatest(u1, px), px + 1) AS ua, least(greatest(u2, px), px + 1) AS ub, turn * (ub - ua) AS width,
    (ua - u1) / (u2 - u1) * (v2 - v1) AS va, (ub - u1) / (u2 - u1) * (v2 - v1) AS vb
FROM crossing
