import itertools
from datetime import date

import numpy as np

from geoloom.sources.files import has_inline_content, list_files
from geoloom.sources.geotiff import catalog_rasters, read_tiles
from geoloom.sources.shapefile import SUFFIXES, read_shapefiles
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shapes import Shape
from tests.support.writers import build_shapefile_set, encode_geotiff


def read_shapefile_rows(spark, deliver, shapefiles, *columns):
    root = deliver(
        {
            stem + suffix: content
            for stem, files in shapefiles.items()
            for suffix, content in files.items()
        }
    )
    df = read_shapefiles(list_files(spark, root, suffixes=SUFFIXES)).select(
        *columns, "geometry"
    )
    return [(*row[:-1], Shape.from_row(row[-1])) for row in collect_rows(df)]


def test_holes_are_assigned_to_innermost_enclosing_shell(spark, deliver):
    outer_shell, outer_hole, inner_shell, inner_hole = (
        Shape.box(inset, inset, 10 - inset, 10 - inset).vertices for inset in range(4)
    )
    corner_hole = [(0, 0), (0.75, 0.25), (0.25, 0.75), (0, 0)]
    rings = [inner_hole, outer_hole, inner_shell[::-1], outer_shell[::-1], corner_hole]
    shapefiles = {"map": build_shapefile_set(5, [rings], [("n", "N", 1, 0)], [["1"]])}
    assert read_shapefile_rows(spark, deliver, shapefiles) == [
        (
            Shape(
                6,
                [
                    [inner_shell[::-1], inner_hole],
                    [outer_shell[::-1], outer_hole, corner_hole],
                ],
            ),
        )
    ]


def test_shape_types_attribute_types_and_corrupt_shapefiles(spark, deliver):
    fields = [
        ("name", "C", 8, 0),
        ("count", "N", 5, 0),
        ("share", "N", 5, 2),
        ("open", "L", 1, 0),
        ("since", "D", 8, 0),
    ]
    full_row = ["Zoë", "12", "0.25", "T", "20250303"]
    blank_row = ["", "", "", "?", ""]
    vertices = [(0, 0), (1, 2)]
    shapefiles = {
        "points": build_shapefile_set(
            11,
            [[[(1, 2)]], [[(3, 4)]], None],
            fields,
            [full_row, full_row, blank_row],
            "ISO-8859-1",
            deleted=[2],
        ),
        "lines": build_shapefile_set(
            3, [[vertices], [vertices, vertices]], fields, [full_row, full_row]
        ),
        "dots": build_shapefile_set(8, [[vertices]], fields, [full_row]),
        "empty": build_shapefile_set(5, [], fields, []),
    }
    # Deliberately invalid shapefiles: one is truncated and one has no sidecar files.
    shapefiles |= {
        "cut": shapefiles["lines"] | {".shp": shapefiles["lines"][".shp"][:-1]},
        "lone": {".shp": shapefiles["lines"][".shp"]},
    }
    values = "Zoë", 12, 0.25, True, date(2025, 3, 3)
    expected = [
        ("points.shp", 1, "ok", *values, Shape.point(1, 2)),
        ("points.shp", 3, "ok", *[None] * 6),
        ("lines.shp", 1, "ok", *values, Shape.line(vertices)),
        ("lines.shp", 2, "ok", *values, Shape(5, [[vertices], [vertices]])),
        ("dots.shp", 1, "ok", *values, Shape(4, [[[vertex]] for vertex in vertices])),
        *((f"{stem}.shp", None, "unreadable", *[None] * 6) for stem in ("cut", "lone")),
    ]
    assert_same_rows(
        read_shapefile_rows(
            spark, deliver, shapefiles, "path", "record_no", "status", "properties.*"
        ),
        expected,
    )


def test_large_shapefile_is_read_in_splits(spark, deliver):
    record_numbers = range(1, 20_010)
    shapefiles = {
        "many": build_shapefile_set(
            1,
            [[[(n, 0)]] for n in record_numbers],
            [("n", "N", 6, 0)],
            [[str(n)] for n in record_numbers],
        )
    }
    actual = read_shapefile_rows(
        spark, deliver, shapefiles, "record_no", "properties.n"
    )
    assert sorted(actual) == [(n, n, Shape.point(n, 0)) for n in record_numbers]


def test_all_tiff_layouts_decode_to_same_pixels(spark, deliver):
    noise = np.random.default_rng(8).integers(-100, 30_000, (3, 37, 90))
    images, files = {}, {}
    sample_types = [("u1", 1), ("u2", 2), ("i4", 2), ("f4", 3), ("f8", 1)]
    for i, ((dtype, predictor), *layout) in enumerate(
        itertools.product(sample_types, "<>", (None, 16), (1, 2), (1, 5, 8))
    ):
        path = f"deep/{i % 3}/{i}.tif"
        images[path] = noise.astype(dtype)
        files[path] = encode_geotiff(
            images[path], (4, 53), 0.5, *layout, predictor, big=i % 5 == 0
        )

    tiles = collect_rows(
        read_tiles(catalog_rasters(list_files(spark, deliver(files))), size=32).select(
            "pixel_type", "tile_x", "tile_y", "raster"
        )
    )
    assert len(tiles) == 6 * len(files)
    for pixel_type, x, y, raster in tiles:
        window = images[raster["path"]][:, 32 * y : 32 * y + 32, 32 * x : 32 * x + 32]
        assert (pixel_type, raster["bands"]) == (
            window.dtype.name,
            window.reshape(3, -1).tolist(),
        )
        assert [raster[name] for name in ("srid", "x0", "y0", "dx", "dy")] == [
            4326,
            4,
            53,
            0.5,
            -0.5,
        ]


def test_read_tiles_prunes_files_and_splits_without_requested_tiles(spark, deliver):
    image = encode_geotiff(np.zeros((1, 4, 80), "u1"))
    files_df = list_files(spark, deliver({"a.tif": image, "b.tif": image}))
    requested_df = spark.createDataFrame(
        [("a.tif", 35, 1)], "path string, tile_x int, tile_y int"
    )
    result_df = read_tiles(
        catalog_rasters(files_df), size=2, wanted=requested_df
    ).select("path", "tile_x", "tile_y")
    whole_file = (range(40), range(2))
    single_split = (range(32, 40), [1])
    assert_same_rows(
        result_df,
        itertools.product(
            ["a.tif"], *(whole_file if has_inline_content(files_df) else single_split)
        ),
    )


def test_unreadable_tiffs_are_reported_and_skipped(spark, deliver):
    depths = np.array([[[1.5, -9999.9]]], "f4")
    valid_tiff = encode_geotiff(depths, nodata=-9999.9)
    # All files except a.tif are deliberately unreadable.
    files = {
        "a.tif": valid_tiff,
        "cut.tif": valid_tiff[:-9],
        "text.tif": b"failed",
        "jpeg.tif": encode_geotiff(depths, compression=7),
    }
    catalog_df = catalog_rasters(
        list_files(spark, deliver(files | {"a.tif.bak": valid_tiff}), suffixes=[".tif"])
    )
    expected_errors = [
        None,
        "The file is cut off",
        "The file is not a TIFF",
        "Compression 7 is not supported",
    ]
    assert_same_rows(
        catalog_df.selectExpr("path", "substring_index(problem, ': ', -1)"),
        zip(files, expected_errors),
    )
    assert_same_rows(
        read_tiles(catalog_df).select("path", "raster.bands"),
        [("a.tif", [[1.5, None]])],
    )


def test_file_with_corrupt_block_is_skipped_entirely(spark, deliver):
    pixels = np.random.default_rng(2).integers(0, 9, (1, 40, 30), "u1")
    files = {"sound.tif": encode_geotiff(pixels, compression=5)}
    for compression in (5, 8):
        # Corrupt the first strip, leaving the header and the other strips intact.
        content = encode_geotiff(pixels, compression=compression)
        files[f"damaged-{compression}.tif"] = content[:9] + b"\x7f" * 8 + content[17:]
    catalog_df = catalog_rasters(list_files(spark, deliver(files)))
    for size, tile_count in ((4, 80), (64, 1)):
        assert_same_rows(
            read_tiles(catalog_df, size=size).groupBy("path").count(),
            [("sound.tif", tile_count)],
        )


def test_lzw_across_table_resets_and_long_runs(spark, deliver):
    noise = np.random.default_rng(3).integers(0, 256, (7, 3000), "u1")
    pixels = np.hstack([noise, np.zeros((7, 9000), "u1"), noise % 3])[None]
    catalog_df = catalog_rasters(
        list_files(spark, deliver({"wide.tif": encode_geotiff(pixels, compression=5)}))
    )
    assert collect_rows(read_tiles(catalog_df, size=15_000).select("raster.bands")) == [
        ([pixels.ravel().tolist()],)
    ]
