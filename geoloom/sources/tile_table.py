"""Raster tiles stored as a Parquet table, with their pixels and georeferencing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoloom.sources.datasets import Dataset
from geoloom.sources.pixel_scan import scan_pixels

# Pixels compress so well that a row group sized by bytes would not fit in memory when it is read as one batch.
_TILES_PER_ROW_GROUP = 64


def store_tiles(tiles_df: DataFrame, root: str) -> DataFrame:
    """Overwrite the tile table at `root` and return a DataFrame that reads from it."""
    dataset = Dataset(tiles_df.sparkSession, root)
    stored_df = dataset.save(
        tiles_df, **{"parquet.block.row.count.limit": _TILES_PER_ROW_GROUP}
    )
    return scan_pixels(dataset.spark, dataset.root, stored_df.schema)
