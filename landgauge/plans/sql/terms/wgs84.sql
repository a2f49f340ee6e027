-- The ellipsoid, and the scale k of the equal-area cylinder.
SELECT 6378137e0 AS a, 1 / 298.257223563e0 AS f, f * (2 - f) AS e2, sqrt(e2) AS e,
       cos(radians(30)) / sqrt(1 - e2 / 4) AS k, 1 + (1 - e2) * atanh(e) / e AS q_pole
