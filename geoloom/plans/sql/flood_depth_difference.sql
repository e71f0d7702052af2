WITH placed AS (SELECT path, period, round(x0 / dx) + col AS i, round(y0 / dy) + line AS j, value FROM _pixels)
SELECT
    path,
    count(deep) AS wet_pixels,
    count(deep) FILTER (shallow IS NULL) AS newly_wet,
    max(deep - coalesce(shallow, 0)) AS max_rise,
    avg(deep - coalesce(shallow, 0)) AS mean_rise
FROM (SELECT path, i, j, value AS deep FROM placed WHERE period = 'RP100')
LEFT JOIN (SELECT i, j, value AS shallow FROM placed WHERE period = 'RP10') USING (i, j)
GROUP BY path
