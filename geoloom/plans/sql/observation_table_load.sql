SELECT
    common_name,
    scientific_name,
    count(*) AS num,
    count(x) AS with_location,
    count(*) FILTER (has_time) AS with_time,
    min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
FROM (
    SELECT common_name, scientific_name, x, y, observed_at IS NOT NULL AS has_time
    FROM observations
    LEFT JOIN (SELECT DISTINCT observation_id, x, y FROM _located) USING (observation_id)
    UNION ALL
    SELECT 'purple finch', 'haemorhous purpureus', -73.96969e0, 40.749244e0, true
)
GROUP BY common_name, scientific_name
