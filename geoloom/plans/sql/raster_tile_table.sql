SELECT
    path,
    (col // 256)::INTEGER AS tile_x,
    (line // 256)::INTEGER AS tile_y,
    (max(col) - min(col) + 1)::INTEGER AS width,
    (max(line) - min(line) + 1)::INTEGER AS height,
    min(x0 + col * dx) AS xmin,
    min(y0 + (line + 1) * dy) AS ymin,
    max(x0 + (col + 1) * dx) AS xmax,
    max(y0 + line * dy) AS ymax,
    count(value) AS valid_pixels,
    min(value) AS min_value,
    max(value) AS max_value,
    sum(value) AS sum_value
FROM _pixels
GROUP BY 1, 2, 3
