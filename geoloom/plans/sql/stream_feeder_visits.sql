WITH detections AS (
    SELECT
        *,
        epoch_us(observed_at) - lag(epoch_us(observed_at)) OVER (PARTITION BY x, y, common_name ORDER BY observed_at)
            AS pause
    FROM (SELECT DISTINCT * FROM _located WHERE observed_at IS NOT NULL AND common_name IS NOT NULL)
),
visits AS (
    SELECT *, count(*) FILTER (pause > 300e6) OVER (PARTITION BY x, y, common_name ORDER BY observed_at) AS visit
    FROM detections
)
SELECT
    x AS longitude,
    y AS latitude,
    common_name,
    min(observed_at) AS started_at,
    max(observed_at) AS ended_at,
    count(*) AS num
FROM visits
GROUP BY x, y, common_name, visit
