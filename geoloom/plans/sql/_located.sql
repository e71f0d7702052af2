-- The observations that are on the globe, and whether each is strictly inside the study window.
SELECT
    observation_id,
    anonymized_longitude AS x,
    anonymized_latitude AS y,
    observed_at,
    common_name,
    scientific_name,
    x > -112.473156e0 AND x < -111.502991e0 AND y > 33.179649e0 AND y < 33.868652e0 AS in_window
FROM observations
WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90
