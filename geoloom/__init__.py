"""Geospatial analytics on stock PySpark: vector and raster data as ordinary DataFrames."""

__version__ = "0.1.0"
