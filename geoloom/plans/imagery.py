"""Jobs that catalog GeoTIFF deliveries and process orthophotos."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import get_bounds_columns
from geoloom.functions.raster import TILE_SIZE, WGS84_SRID, footprint
from geoloom.operators.mosaic import build_mosaic
from geoloom.operators.tiling import TILE_KEY, overviews
from geoloom.operators.zonal import match_tiles, tile_footprints, zonal_stats
from geoloom.plans import formats, inputs
from geoloom.runtime.staging import checkpoint
from geoloom.runtime.storage import resolve_output_folder
from geoloom.sources.files import file_name
from geoloom.sources.geotiff import read_tiles
from geoloom.sources.geotiff_writer import write_geotiffs
from geoloom.sources.tile_table import store_tiles


def green_red_index(red: np.ndarray, green: np.ndarray) -> np.ndarray:
    """Compute the normalised green-red difference index (NGRDI). Positive values indicate vegetation."""
    return (green - red) / np.where(green + red == 0, np.nan, green + red)


def raster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, band count, SRID and footprint of every delivered GeoTIFF, flagging unreadable files."""
    return (
        inputs.read_tiff_catalog(spark, data_dir)
        .withColumn("footprint", footprint("raster"))
        .select(
            "path",
            file_name("path").alias("file_name"),
            "n_bytes",
            F.expr("IF(problem IS NULL, 'ok', 'unreadable') AS status"),
            "raster.width",
            "raster.height",
            F.col("raster.num_bands").alias("n_bands"),
            "pixel_type",
            "raster.srid",
            F.get("raster.nodata", 0).alias("nodata"),
            *get_bounds_columns("footprint"),
        )
    )


def ortho_band_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the green-red index of every colour orthophoto as georeferenced tiles, and return per-tile statistics."""
    tiles = read_tiles(
        _read_colour_orthophotos(spark, data_dir),
        bands=2,
        band_math=green_red_index,
        summary_as="band",
    )
    return store_tiles(
        tiles, resolve_output_folder(spark, output, "green-red-index")
    ).selectExpr(
        *TILE_KEY,
        "raster.width",
        "raster.height",
        "band.n_pixels AS valid_pixels",
        "band.min AS min_index",
        "band.max AS max_index",
        "try_divide(band.sum, band.n_pixels) AS mean_index",
    )


def raster_overviews(spark: SparkSession, data_dir: str, factor: int = 8) -> DataFrame:
    """Build a downsampled overview of each band of every orthophoto, scaled to 0-255 for display."""
    return overviews(read_tiles(_read_orthophotos(spark, data_dir)), factor, TILE_SIZE)


def parcel_greenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean green-red index of each land parcel across all orthophotos that overlap it."""
    parcel_records = formats.read_geoparquet_parcels(spark, data_dir).filter(
        "parcel_id IS NOT NULL"
    )
    parcels = checkpoint(parcel_records.select("parcel_id", "geometry").distinct())
    photos = _read_colour_orthophotos(spark, data_dir).filter(
        F.col("raster.srid") == WGS84_SRID
    )
    matches = match_tiles(parcels, "geometry", tile_footprints(photos.drop("file")))
    stats = (
        zonal_stats(
            matches,
            "geometry",
            lambda requested: _read_index_tiles(photos, requested),
            ["parcel_id", "path"],
        )
        .groupBy("parcel_id")
        .agg(
            F.expr("sum(n_pixels) AS n_pixels"),
            F.expr("count_if(n_pixels > 0) AS n_photos"),
            F.expr("try_divide(sum(sum), sum(n_pixels)) AS mean_index"),
        )
    )
    return (
        parcels.select("parcel_id")
        .distinct()
        .join(stats, "parcel_id", "left")
        .fillna(0, ["n_pixels", "n_photos"])
    )


def ortho_mosaic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pixels_per_degree: int = 32_768,
) -> DataFrame:
    """Mosaic the colour orthophotos, write the result as GeoTIFF tiles, and return per-tile statistics.

    Where orthophotos overlap, the most recently modified one takes precedence.
    """
    photos = inputs.read_tiff_catalog(spark, data_dir, "ortho")
    photos = photos.filter(f"raster.srid = {WGS84_SRID} AND raster.num_bands >= 3")
    tiles = read_tiles(
        photos.select("path", "modified_at", "pixel_type", "file", "raster"), bands=3
    )
    mosaic = build_mosaic(tiles, ["modified_at", "path"], pixels_per_degree)
    named_tiles = mosaic.withColumn(
        "name", F.format_string("%06d-%06d", "tile_x", "tile_y")
    )
    written_tiles = write_geotiffs(
        named_tiles, resolve_output_folder(spark, output, "mosaic")
    )
    band_sums = (f"sums[{band}] AS sum_b{band}" for band in range(3))
    return written_tiles.selectExpr(
        "tile_x", "tile_y", "filled_pixels", "n_images AS n_photos", *band_sums
    )


def _read_orthophotos(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_tiff_catalog(spark, data_dir, "ortho").select(
        "path", "file", "raster"
    )


def _read_colour_orthophotos(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_orthophotos(spark, data_dir).filter("raster.num_bands >= 2")


def _read_index_tiles(
    photos: DataFrame, requested_tiles: DataFrame | None = None
) -> DataFrame:
    return read_tiles(
        photos, bands=2, wanted=requested_tiles, band_math=green_red_index
    )
