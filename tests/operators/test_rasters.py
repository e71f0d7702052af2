import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoloom.functions.raster import map_algebra
from geoloom.operators import zonal
from geoloom.operators.patches import connected_patches
from geoloom.operators.tiling import explode_tiles, overviews, stack_rasters
from geoloom.plans.hazard_maps import HazardMaps
from tests.support.compare import (
    assert_same_rows,
    max_non_null,
    least,
    get_physical_plan,
    collect_rows,
)
from tests.support.rasters import RasterTile, rasters_to_df, find_connected_patches
from tests.support.shapes import shapes_to_df, random_shapes


def make_random_raster(path, origin, size, valid_fraction=0.6, pixel=1.0):
    rng = np.random.default_rng(list(path.encode()))
    values = rng.integers(1, 99, (1, *size[::-1])).astype(float)
    return RasterTile(
        path,
        *map(float, origin),
        pixel,
        -pixel,
        np.where(rng.random(values.shape) < valid_fraction, values, np.nan)
    )


@pytest.mark.parametrize("size", [5, 256])
@pytest.mark.parametrize(
    "shift", [0, 0.5], ids=["vertices on pixel corners", "vertices on pixel centres"]
)
def test_zonal_stats_do_not_depend_on_tiling(spark, size, shift):
    rasters = [
        make_random_raster("west", (shift, 14 + shift), (8, 13)),
        make_random_raster("east", (8 + shift, 16 + shift), (9, 17)),
    ]
    zones = random_shapes(
        random.Random(15), 150, side=9, kinds=(1, 2, 3, 5, 6), spread=9
    )
    rasters_df = rasters_to_df(spark, rasters)
    matches_df = zonal.match_tiles(
        shapes_to_df(spark, [*zones, None]),
        "geometry",
        zonal.tile_footprints(rasters_df, size),
    )
    result_df = zonal.zonal_stats(
        matches_df, "geometry", explode_tiles(rasters_df, size, size), ["id"]
    ).filter("n_pixels > 0")

    def get_zone_pixels(raster, zone):
        if zone.kind == 1:
            return raster.under(*zone.vertices[0])
        return raster.along(zone) if zone.kind % 3 else raster.inside(zone)

    zone_values = [
        [value for raster in rasters for value in get_zone_pixels(raster, zone)]
        for zone in zones
    ]
    assert_same_rows(
        result_df,
        [
            (n, len(values), least(values), max_non_null(values), sum(values))
            for n, values in enumerate(zone_values)
            if values
        ],
    )


def test_zone_pixels_splits_skewed_tile_and_deduplicates_pixels_per_zone(
    spark, either_scale
):
    raster = make_random_raster("only", (0, 6), (6, 6))
    shapes = random_shapes(random.Random(16), 400, kinds=[3])
    zones_df = shapes_to_df(spark, shapes).withColumn("id", F.expr("id div 2"))
    rasters_df = rasters_to_df(spark, [raster])
    matches_df = zonal.match_tiles(
        zones_df, "geometry", zonal.tile_footprints(rasters_df)
    )
    expected = [
        (n, value)
        for n in range(200)
        for value in raster.inside(*shapes[2 * n : 2 * n + 2])
    ]
    assert_same_rows(
        zonal.zone_pixels(matches_df, "geometry", explode_tiles(rasters_df), ["id"]),
        expected,
    )


def test_tile_footprints_do_not_read_pixels(run):
    assert "pixels" not in get_physical_plan(
        zonal.tile_footprints(run(HazardMaps.stored).rasters)
    )


def test_tile_footprints_reject_projected_raster(spark):
    rasters_df = rasters_to_df(spark, [make_random_raster("metres", (0, 2), (2, 2))])
    projected_df = rasters_df.withColumn(
        "raster", F.col("raster").withField("srid", F.lit(32631))
    )
    with pytest.raises(Exception, match="metres is not in EPSG:4326"):
        zonal.tile_footprints(projected_df).collect()


def test_connected_patches_merge_across_tiles_and_rasters(spark, either_scale):
    rasters = [
        make_random_raster(name, origin, (21, 17), pixel=0.25)
        for name, origin in (("a", (-3, 2)), ("b", (2.25, 1)), ("c", (0, -3.25)))
    ]
    assert_same_rows(
        connected_patches(explode_tiles(rasters_to_df(spark, rasters), 6, 4)),
        find_connected_patches(rasters),
    )


def test_stack_rasters_aligns_pixels_by_position(spark):
    base = make_random_raster("base", (-5, 7), (11, 9))
    others = [
        make_random_raster("west", (-9, 3), (8, 9)),
        make_random_raster("east", (1, 9), (3, 4)),
    ]
    stacked_df = stack_rasters(
        rasters_to_df(spark, [base]), rasters_to_df(spark, others), size=4
    )
    actual = {}
    for (tile,) in collect_rows(
        stacked_df.select(
            map_algebra(
                "raster",
                lambda base_value, other_value: 100 * base_value
                + F.coalesce(other_value, F.lit(0)),
            )
        )
    ):
        pixels = np.array(tile["bands"], float).reshape(
            1, tile["height"], tile["width"]
        )
        actual |= RasterTile(
            "",
            tile["x0"] + tile["col_off"],
            tile["y0"] - tile["row_off"],
            1,
            -1,
            pixels,
        ).on_grid()
    other_pixels = others[0].on_grid() | others[1].on_grid()
    assert actual == {
        position: 100 * value + other_pixels.get(position, 0)
        for position, value in base.on_grid().items()
    }


def test_overviews_of_partial_constant_and_nodata_bands(spark):
    bands = np.array(
        [[[0, 2, 10], [np.nan, 4, np.nan]], [[7] * 3] * 2, [[np.nan] * 3] * 2]
    )
    tiles_df = explode_tiles(
        rasters_to_df(spark, [RasterTile("a", 0.0, 2.0, 1.0, -1.0, bands)]), 1, 2
    )
    expected = [
        (0, 0, 3, 51.0),
        (0, 1, 1, 255.0),
        (1, 0, 4, 0.0),
        (1, 1, 2, 0.0),
        (2, 0, 0, None),
        (2, 1, 0, None),
    ]
    assert_same_rows(
        overviews(tiles_df, 2).select("band", "block_x", "valid_pixels", "shade"),
        expected,
    )
