SELECT
    geohash,
    count(*) AS num,
    count(*) FILTER (in_window) AS in_window,
    count(is_buffered) AS in_buffer,
    count(*) FILTER (y > 30 AND y - 30 < x + 120 AND y - 30 < -80 - x) AS in_triangle
FROM _geohashed
LEFT JOIN (SELECT *, true AS is_buffered FROM _buffered_positions) USING (x, y)
GROUP BY geohash
