-- The positions that are on the inner side of all 32 edges of the quarter-degree buffer around the study point.
SELECT x, y
FROM (SELECT DISTINCT x, y FROM _located WHERE abs(x + 73.96969) < 1 AND abs(y - 40.749244) < 1),
    (
        SELECT
            -73.96969e0 + 0.25 * cos(k * pi() / 16) AS x1,
            40.749244e0 + 0.25 * sin(k * pi() / 16) AS y1,
            -73.96969e0 + 0.25 * cos((k + 1) % 32 * pi() / 16) AS x2,
            40.749244e0 + 0.25 * sin((k + 1) % 32 * pi() / 16) AS y2
        FROM range(32) AS corners (k)
    )
GROUP BY x, y
HAVING bool_and((x2 - x1) * (y - y1) >= (y2 - y1) * (x - x1))
