WITH cells AS (
    SELECT
        depth,
        least(floor(x / (360 / 2 ** depth)) + 2 ** (depth - 1), 2 ** depth - 1)::BIGINT AS i,
        least(floor(y / (180 / 2 ** depth)) + 2 ** (depth - 1), 2 ** depth - 1)::BIGINT AS j,
        count(*) AS num
    FROM _located, range(1, 17) AS depths (depth)
    GROUP BY ALL
)
SELECT
    array_to_string([((i >> b) & 1) + 2 * ((j >> b) & 1) FOR b IN range(depth - 1, -1, -1)], '') AS quadkey,
    depth::INTEGER AS depth,
    num,
    i * 360 / 2 ** depth - 180 AS xmin,
    j * 180 / 2 ** depth - 90 AS ymin,
    (i + 1) * 360 / 2 ** depth - 180 AS xmax,
    (j + 1) * 180 / 2 ** depth - 90 AS ymax
FROM cells
QUALIFY 64 * sum(num) OVER (PARTITION BY depth, i // 2, j // 2) > sum(num) OVER (PARTITION BY depth)
    AND (64 * num <= sum(num) OVER (PARTITION BY depth) OR depth = 16)
