from statistics import fmean

import numpy as np

from geoloom.plans import hazards, imagery, inputs
from tests.support import readers
from tests.support.compare import (
    assert_same_rows,
    max_non_null,
    group_by_key,
    least,
    collect_rows,
)
from tests.support.rasters import find_connected_patches


def mean(values):
    return fmean(values) if values else None


def select_photos(sample, bands=1, srid=None):
    images = (
        image
        for path, image in sample.images.items()
        if image and path.startswith("ortho/")
    )
    return [
        sheet
        for sheet, _, image_srid, _ in images
        if len(sheet.bands) >= bands and srid in (None, image_srid)
    ]


def depths_by_area(sample, subtype):
    areas = sample.areas(subtype)
    flood_sheets = [sheet for sheet in sample.sheets if sheet.period]
    return group_by_key(
        ((area_id, sheet.period), depth)
        for sheet in flood_sheets
        for area_id, shape in areas.near(sheet.footprint)
        for depth in sheet.inside(shape)
    )


def test_raster_catalog(run, sample):
    def expected_metadata(sheet, *header):
        return "ok", *sheet.size, len(sheet.bands), *header, *sheet.footprint.bounds

    sizes = {
        path: len(content) for path, content in sample.files("raster_files").items()
    }
    expected = [
        (
            path,
            path.split("/")[-1],
            sizes[path],
            *(expected_metadata(*image) if image else ["unreadable", *[None] * 10]),
        )
        for path, image in sample.images.items()
    ]
    assert_same_rows(run(imagery.raster_catalog), expected)


def test_ortho_band_index(spark, run, sample, tmp_path):
    tiles = [
        tile
        for photo in select_photos(sample, bands=2)
        for tile in photo.green_red_index().tiles()
    ]
    expected = [
        (
            t.path,
            x,
            y,
            *t.size,
            len(t.valid),
            least(t.valid),
            max_non_null(t.valid),
            mean(t.valid),
        )
        for x, y, t in tiles
    ]
    assert_same_rows(
        run(imagery.ortho_band_index, output=str(tmp_path)), expected, absolute=1e-12
    )
    origin_exprs = "x0 + col_off * dx AS west", "y0 + row_off * dy AS north"
    stored = (
        spark.read.parquet(str(tmp_path))
        .select("raster.*")
        .selectExpr("path", "num_bands", *origin_exprs)
    )
    assert_same_rows(stored, [(tile.path, 1, tile.x0, tile.y0) for _, _, tile in tiles])


def test_raster_overviews(run, sample):
    expected = []
    for photo in select_photos(sample):
        for band, pixels in enumerate(photo.bands):
            low = np.fmin.reduce(pixels, None)
            high = np.fmax.reduce(pixels, None)
            for x, y, block in photo.tiles(8):
                valid = block.bands[band][~np.isnan(block.bands[band])]
                scaled_mean = (
                    float(255 * (valid.mean() - low) / (high - low or 1))
                    if len(valid)
                    else None
                )
                expected.append((photo.path, band, x, y, len(valid), scaled_mean))
    assert_same_rows(run(imagery.raster_overviews), expected)


def test_parcel_greenness(run, sample):
    shapes_by_parcel = group_by_key(
        (properties["parcel_id"], shape)
        for content in sample.files("parcel_files", "geoparquet/", ".parquet").values()
        for properties, shape in readers.read_geoparquet_features(content) or ()
        if properties["parcel_id"] is not None
    )
    index_rasters = [
        photo.green_red_index() for photo in select_photos(sample, bands=2, srid=4326)
    ]

    def expected_row(parcel_id):
        values_by_photo = [
            raster.inside(*shapes_by_parcel[parcel_id]) for raster in index_rasters
        ]
        values = [value for photo_values in values_by_photo for value in photo_values]
        return parcel_id, len(values), sum(map(bool, values_by_photo)), mean(values)

    assert_same_rows(
        run(imagery.parcel_greenness),
        map(expected_row, shapes_by_parcel),
        absolute=1e-12,
    )


def test_hazard_tile_ingest(spark, run, sample):
    wgs84_sheets = [
        sheet
        for sheet, _, srid, _ in filter(None, sample.images.values())
        if srid == 4326
    ]
    expected = [
        (
            tile.path,
            x,
            y,
            tile.path.split("/")[-1],
            tile.period,
            *tile.size,
            *tile.footprint.bounds,
            max_non_null(tile.valid),
        )
        for sheet in wgs84_sheets
        if (sheet.path.startswith("landslide/") or sheet.period in (10, 50, 100))
        and sample.country.meeting(sheet.footprint)
        for x, y, tile in sheet.tiles()
    ]
    assert_same_rows(run(hazards.hazard_tile_ingest), expected)
    assert spark.table("flood_tiles").count() == sum(
        row[4] is not None for row in expected
    )
    assert spark.table("landslide_tiles").count() == sum(
        row[4] is None for row in expected
    )


def test_raster_tile_table_overwrites_output(run, sample, tmp_path):
    def compute_stats(values):
        return (
            len(values),
            least(values),
            max_non_null(values),
            sum(values) if values else None,
        )

    tiles = [tile for sheet in sample.sheets for tile in sheet.tiles()]
    expected = [
        (
            tile.path,
            x,
            y,
            *tile.size,
            *tile.footprint.bounds,
            *compute_stats(tile.valid),
        )
        for x, y, tile in tiles
    ]
    for _ in range(2):
        assert_same_rows(run(hazards.raster_tile_table, output=str(tmp_path)), expected)


def test_county_flood_zonal_stats(run, sample):
    depths = depths_by_area(sample, "county")
    expected = [
        (*key, len(values), min(values), max(values), sum(values), fmean(values))
        for key, values in depths.items()
    ]
    assert_same_rows(run(hazards.county_flood_zonal_stats), expected)


def test_flood_depth_quantiles_are_within_rank_tolerance(run, sample):
    depths = depths_by_area(sample, "region")
    actual = collect_rows(run(hazards.approx_flood_depth_quantiles))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(values)) for key, values in depths.items()],
    )
    for region, period, _, *estimates in actual:
        values = np.array(depths[region, period])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.005 and (
                values <= estimate
            ).mean() >= quantile - 0.005


def test_building_flood_depth(run, sample):
    sheets = {
        period: [sheet for sheet in sample.sheets if sheet.period == period]
        for period in (10, 50, 100)
    }

    def expected_row(home):
        centroids = [home.shape.centroid] if home.shape and home.shape.vertices else []
        depths = {
            rp: max_non_null(
                depth
                for xy in centroids
                for sheet in sheets[rp]
                for depth in sheet.under(*xy)
            )
            for rp in sheets
        }
        return (
            home.id,
            *depths.values(),
            least(period for period, depth in depths.items() if depth is not None),
        )

    homes = [
        building
        for building in sample.layer("building")
        if building.kind in inputs.HOME_CLASSES
    ]
    assert_same_rows(run(hazards.building_flood_depth), map(expected_row, homes))


def test_motorway_landslide_exposure(run, sample):
    def expected_row(road):
        classes = [
            int(value)
            for sheet in sample.landslide_sheets
            for value in sheet.along(road.shape)
        ]
        return (
            road.id,
            len(classes),
            sum(value >= 4 for value in classes),
            max_non_null(classes),
        )

    motorways = [road for road in sample.layer("road") if road.kind == "motorway"]
    assert_same_rows(
        run(hazards.motorway_landslide_exposure), map(expected_row, motorways)
    )


def test_flood_depth_difference(run, sample):
    rp10_depths = {
        cell: depth
        for sheet in sample.sheets
        if sheet.period == 10
        for cell, depth in sheet.on_grid().items()
    }

    def expected_row(sheet):
        depths = sheet.on_grid()
        diffs = [depth - rp10_depths.get(cell, 0) for cell, depth in depths.items()]
        return (
            sheet.path,
            len(diffs),
            len(depths.keys() - rp10_depths.keys()),
            max_non_null(diffs),
            mean(diffs),
        )

    assert_same_rows(
        run(hazards.flood_depth_difference),
        [expected_row(sheet) for sheet in sample.sheets if sheet.period == 100],
    )


def test_contiguous_flood_zones(run, sample):
    sheets = [sheet for sheet in sample.sheets if sheet.period == 100]
    assert_same_rows(
        run(hazards.contiguous_flood_zones), find_connected_patches(sheets)
    )
