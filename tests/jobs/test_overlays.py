"""Tests for spatial overlay jobs: watershed and parcel overlays with counties, and orthophoto mosaics."""

import numpy as np

from geoloom.plans import imagery, regions
from tests.support import readers
from tests.support.compare import assert_same_rows, group_by_key
from tests.support.shapes import Shape


def test_watershed_county_overlay(run, sample):
    watersheds = {
        ((properties or {}).get("huc6"), shape)
        for properties, shape in sample.watersheds
    }
    basins = group_by_key(
        (code, shape) for code, shape in watersheds if code is not None and shape
    )
    counties = sample.areas("county")
    intersection_areas = group_by_key(
        ((code, county_id, county.area), shape.java.intersection(county.java).getArea())
        for code, shapes in basins.items()
        for shape in shapes
        for county_id, county in counties.near(shape)
    )
    expected = [
        (
            code,
            county_id,
            sum(areas),
            sum(areas) / sum(shape.area for shape in basins[code]),
            sum(areas) / county_area,
        )
        for (code, county_id, county_area), areas in intersection_areas.items()
        if sum(areas) > 1e-8
    ]
    assert expected
    assert_same_rows(run(regions.watershed_county_overlay), expected, absolute=1e-12)


def test_parcel_land_use_from_deliveries_and_from_a_folder(
    spark, run, sample, tmp_path
):
    counties, parcels = sample.areas("county"), []
    for i, content in enumerate(
        sample.files("parcel_files", "geoparquet/", ".parquet").values()
    ):
        (tmp_path / f"{i}.parquet").write_bytes(content)
        parcels += readers.read_geoparquet_features(content) or []
    parcel_groups = group_by_key(
        (
            (county, fields.get("land_use")),
            (fields.get("parcel_id"), shape.area if shape else 0.0),
        )
        for fields, shape in parcels
        for county in (
            shape
            and shape.vertices
            and counties.containing(Shape.point(*shape.centroid))
        )
        or [None]
    )
    expected = [
        (
            *key,
            len(group),
            len({parcel_id for parcel_id, _ in group} - {None}),
            sum(area for _, area in group),
        )
        for key, group in parcel_groups.items()
    ]
    for folder in (None, str(tmp_path)):
        assert_same_rows(
            run(regions.parcel_land_use_by_county, parcels=folder), expected, rel=1e-7
        )
    assert spark.table("parcels").count() == len(parcels)


def expected_mosaic_tiles(sample):
    """Composite photos from oldest to newest, returning each tile's RGB bands and a 1-based source photo index band."""
    tiles = {}
    for i, file in enumerate(
        sorted(
            sample.rows("raster_files"), key=lambda file: (file.modified_at, file.path)
        )
    ):
        sheet, pixel_type, srid, _ = sample.images.get(file.path) or [None] * 4
        if not file.path.startswith("ortho/") or srid != 4326 or len(sheet.bands) < 3:
            continue
        west, south, east, north = (
            int(32768 * bound) for bound in sheet.footprint.bounds
        )
        x, y = np.mgrid[west - 2 : east + 2, south - 2 : north + 2].reshape(2, -1)
        column = np.floor(((x + 0.5) / 32768 - sheet.x0) / sheet.dx).astype(int)
        row = np.floor(((y + 0.5) / 32768 - sheet.y0) / sheet.dy).astype(int)
        in_bounds = (
            (column >= 0)
            & (column < sheet.size[0])
            & (row >= 0)
            & (row < sheet.size[1])
        )
        rgb = sheet.bands[:3, row[in_bounds], column[in_bounds]] // (
            257 if pixel_type == "uint16" else 1
        )
        valid = ~np.isnan(rgb).any(axis=0)
        x = x[in_bounds][valid] + 180 * 32768
        y = 90 * 32768 - 1 - y[in_bounds][valid]
        rgb = rgb[:, valid]
        for key in set(zip((x // 256).tolist(), (y // 256).tolist())):
            mask = (x // 256 == key[0]) & (y // 256 == key[1])
            tile = tiles.setdefault(key, np.zeros((4, 256, 256), int))
            (
                tile[:3, y[mask] % 256, x[mask] % 256],
                tile[3, y[mask] % 256, x[mask] % 256],
            ) = (rgb[:, mask], i + 1)
    return tiles


def test_ortho_mosaic_rows_and_files_after_rerun(run, sample, tmp_path):
    tiles = expected_mosaic_tiles(sample)
    expected = [
        (
            *key,
            int(np.count_nonzero(tile[3])),
            len(set(tile[3].ravel()) - {0}),
            *tile[:3].sum(axis=(1, 2)).tolist(),
        )
        for key, tile in tiles.items()
    ]
    for _ in range(2):
        assert_same_rows(run(imagery.ortho_mosaic, output=str(tmp_path)), expected)
    assert len(list(tmp_path.glob("*.tif"))) == len(tiles) > 0
    for file in tmp_path.glob("*.tif"):
        sheet, _, srid, _ = readers.read_tiff_image(file.name, file.read_bytes())
        tile = tiles[round((sheet.x0 + 180) * 128), round((90 - sheet.y0) * 128)]
        assert srid == 4326 and sheet.dx == 1 / 32768
        assert (sheet.bands[:3] == tile[:3]).all() and (
            sheet.bands[3] == 255 * (tile[3] > 0)
        ).all()
