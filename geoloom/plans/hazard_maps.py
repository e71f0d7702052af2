"""Read and filter flood and landslide maps from a raster table or from GeoTIFF files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import Box
from geoloom.functions.raster import (
    TILE_SIZE,
    WGS84_SRID,
    build_raster_sql,
    without_pixels,
)
from geoloom.operators.tiling import explode_tiles
from geoloom.plans import inputs
from geoloom.runtime.staging import repartition_small_scan
from geoloom.sources.geotiff import read_tiles
from geoloom.sources.pixel_scan import scan_pixels

# Larger tiles reduce tiling overhead when results do not depend on the tile size.
_COARSE_TILE_SIZE = 512

# A file under flood/ has return period n if the second `_`-separated token of its name is RPn.
_RETURN_PERIOD_SQL = r"""IF(startswith(path, 'flood/'),
    try_cast(regexp_extract(substring_index(path, '/', -1), r'\A[^_]*_RP([1-9]\d*)(_|\z)', 1) AS int), NULL)"""

# Landslide maps use class 0 as a nodata value.
_EXTRA_NODATA_SQL = "IF(startswith(path, 'landslide/'), array(0D), array())"


@dataclass(frozen=True)
class HazardMaps:
    """A set of hazard maps, as `(path, return_period, raster)` rows, and the tile size used to split them."""

    rasters: DataFrame
    tile_size: int = _COARSE_TILE_SIZE

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> HazardMaps:
        """Read the rasters in the `hazard_rasters` table."""
        source_fields = {
            name: name for name in ("path", "x0", "y0", "dx", "dy", "width", "height")
        }
        nodata_sql = f"array_compact(array(nodata)) || {_EXTRA_NODATA_SQL}"
        raster_sql = build_raster_sql(
            srid=WGS84_SRID,
            num_bands=1,
            col_off=0,
            row_off=0,
            nodata=nodata_sql,
            bands="array(pixels)",
            **source_fields,
        )
        rasters = scan_pixels(
            spark,
            inputs.table_path(data_dir, "hazard_rasters"),
            inputs.SCHEMAS["hazard_rasters"],
        )
        return cls(
            rasters.selectExpr(
                "path",
                f"{_RETURN_PERIOD_SQL} AS return_period",
                f"{raster_sql} AS raster",
            )
        )

    @classmethod
    def delivered(cls, spark: SparkSession, data_dir: str) -> HazardMaps:
        """Load the readable WGS84 GeoTIFFs in `raster_files`, with their declared nodata values."""
        images = inputs.read_tiff_catalog(spark, data_dir).filter(
            F.col("raster.srid") == WGS84_SRID
        )
        return cls(
            images.selectExpr(
                "path", f"{_RETURN_PERIOD_SQL} AS return_period", "raster", "file"
            )
        )

    def without_class_zero(self) -> HazardMaps:
        """Return a copy that treats landslide class 0 as nodata, as maps from `stored` already do."""
        raster = F.expr(
            build_raster_sql("raster", nodata=f"raster.nodata || {_EXTRA_NODATA_SQL}")
        )
        return replace(self, rasters=self.rasters.withColumn("raster", raster))

    def floods(self, periods: Sequence[int] | None = None) -> HazardMaps:
        """Filter to flood maps with the given return periods, or with any return period if `periods` is None."""
        period = F.col("return_period")
        period_filter = period.isNotNull() if periods is None else period.isin(*periods)
        return replace(
            self,
            rasters=self.rasters.filter(
                F.col("path").startswith("flood/") & period_filter
            ),
        )

    def landslides(self) -> HazardMaps:
        return replace(
            self, rasters=self.rasters.filter(F.col("path").startswith("landslide/"))
        )

    def near(self, bbox: Box) -> HazardMaps:
        """Filter to maps whose footprint intersects `bbox`. Table scans use the raster corners for data skipping."""
        raster = F.col("raster")
        east = raster.x0 + raster.width * raster.dx
        south = raster.y0 + raster.height * raster.dy
        intersects = (
            (raster.x0 <= bbox.xmax)
            & (raster.y0 >= bbox.ymin)
            & (east >= bbox.xmin)
            & (south <= bbox.ymax)
        )
        return replace(self, rasters=self.rasters.filter(intersects))

    def in_standard_tiles(self) -> HazardMaps:
        """Return a copy that uses the standard `TILE_SIZE`, for per-tile results that depend on the tile size."""
        return replace(self, tile_size=TILE_SIZE)

    def headers(self) -> DataFrame:
        """Return the raster metadata without pixel data."""
        return self.rasters.select(
            "path", "return_period", without_pixels("raster").alias("raster")
        )

    def tiles(self, requested_tiles: DataFrame | None = None) -> DataFrame:
        """Return tiles with pixel data. If `requested_tiles` is given, only maps containing one of them are tiled."""
        if "file" in self.rasters.columns:
            return read_tiles(
                self.rasters, bands=1, size=self.tile_size, wanted=requested_tiles
            )
        rasters = repartition_small_scan(self.rasters, "path")
        rasters = (
            rasters
            if requested_tiles is None
            else rasters.join(requested_tiles, "path", "semi")
        )
        return explode_tiles(rasters, self.tile_size, self.tile_size)
