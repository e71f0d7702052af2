SELECT observation_id, x AS longitude, y AS latitude, observed_at, common_name, scientific_name
FROM _located
JOIN _buffered_positions USING (x, y)
