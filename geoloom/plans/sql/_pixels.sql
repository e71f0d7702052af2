-- Every pixel of every hazard sheet, with a null value if it is not valid.
SELECT
    path, width, height, x0, y0, dx, dy,
    IF(path LIKE 'flood/%', split_part(split_part(path, '/', -1), '_', 2), NULL) AS period,
    place % width AS col,
    place // width AS line,
    IF(isnan(pixel) OR pixel = nodata OR (pixel = 0 AND path LIKE 'landslide/%'), NULL, pixel) AS value
FROM (SELECT * EXCLUDE (pixels), unnest(pixels) AS pixel, unnest(range(len(pixels))) AS place FROM hazard_rasters)
