"""Readers and writers for vector and raster files, and versioned output directories."""

from geoloom.sources.csv_records import read_point_csv
from geoloom.sources.datasets import Dataset
from geoloom.sources.files import list_files
from geoloom.sources.geojson import read_geojson
from geoloom.sources.geoparquet import (
    audit_footers,
    file_extents,
    read_geoparquet,
    read_geoparquet_files,
)
from geoloom.sources.geoparquet_writer import append_geoparquet, write_geoparquet
from geoloom.sources.geotiff import catalog_rasters, read_tiles
from geoloom.sources.shapefile import read_shapefiles
from geoloom.sources.snapshots import Snapshots
from geoloom.sources.tile_table import store_tiles

__all__ = [
    "Dataset",
    "Snapshots",
    "append_geoparquet",
    "audit_footers",
    "catalog_rasters",
    "file_extents",
    "list_files",
    "read_geojson",
    "read_geoparquet",
    "read_geoparquet_files",
    "read_point_csv",
    "read_shapefiles",
    "read_tiles",
    "store_tiles",
    "write_geoparquet",
]
