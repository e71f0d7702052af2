-- Located observations with their three-character geohash: 8 bits of longitude interleaved with 7 of latitude.
SELECT
    *,
    array_to_string(
        [substr('0123456789bcdefghjkmnpqrstuvwxyz', ((bits >> shift) & 31) + 1, 1) FOR shift IN [10, 5, 0]], ''
    ) AS geohash
FROM (
    SELECT *, list_sum([(((i >> b) & 1) + 2 * ((j >> b) & 1)) << (2 * b) FOR b IN range(8)])::BIGINT AS bits
    FROM (
        SELECT *, least(floor(x / 1.40625) + 128, 255)::BIGINT AS i, least(floor(y / 1.40625) + 64, 127)::BIGINT AS j
        FROM _located
    )
)
