SELECT
    left(geohash, 2) AS geohash,
    count(*) AS num,
    min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
    count(*) FILTER (in_window) AS in_window
FROM observations
LEFT JOIN (SELECT DISTINCT observation_id, x, y, in_window, geohash FROM _geohashed) USING (observation_id)
GROUP BY 1
