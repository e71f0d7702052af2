"""Jobs that process flood and landslide rasters and measure the exposure of map features to these hazards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import get_bounds_columns, point
from geoloom.functions.raster import band_summary, footprint, map_algebra
from geoloom.operators.joins import stage_shapes
from geoloom.operators.patches import connected_patches
from geoloom.operators.tiling import TILE_KEY, stack_rasters
from geoloom.operators.zonal import (
    match_tiles,
    tile_footprints,
    zonal_stats,
    zone_pixels,
)
from geoloom.plans import inputs
from geoloom.plans.assets import CountryFilter
from geoloom.plans.hazard_maps import HazardMaps
from geoloom.runtime.staging import StagedFrame, repartition_small_scan
from geoloom.runtime.storage import resolve_output_folder
from geoloom.sources.geotiff import read_tiles
from geoloom.sources.tile_table import store_tiles

COMMON_PERIODS = (10, 50, 100)
HIGH_LANDSLIDE_CLASS = 4

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def hazard_tile_ingest(
    spark: SparkSession,
    data_dir: str,
    country: str = "NL",
    periods: tuple[int, ...] = COMMON_PERIODS,
) -> DataFrame:
    """Tile the flood and landslide GeoTIFFs that intersect a country, and return each tile's maximum value.

    The raster tiles are also registered as the temp views `flood_tiles` and `landslide_tiles`.
    """
    is_hazard = F.col("path").startswith("landslide/") | F.col("return_period").isin(
        *periods
    )
    rasters = HazardMaps.delivered(spark, data_dir).rasters.filter(is_hazard)
    tiles = read_tiles(
        CountryFilter(spark, data_dir, country).touching_rasters(rasters),
        bands=1,
        summary_as="band",
    )
    for hazard in ("flood", "landslide"):
        tiles.filter(F.col("path").startswith(f"{hazard}/")).createOrReplaceTempView(
            f"{hazard}_tiles"
        )
    return tiles.withColumn("footprint", footprint("raster")).selectExpr(
        *TILE_KEY,
        "substring_index(path, '/', -1) AS file_name",
        "return_period",
        "raster.width",
        "raster.height",
        *get_bounds_columns("footprint"),
        "band.max AS max_value",
    )


def raster_tile_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all hazard rasters to a tile table, and return the footprint and statistics of each stored tile."""
    tiles = HazardMaps.stored(spark, data_dir).in_standard_tiles().tiles()
    stored_tiles = store_tiles(
        tiles, resolve_output_folder(spark, output, "hazard-tiles")
    )
    stat_columns = (
        f"band.{statistic} AS {statistic}_value" for statistic in ("min", "max", "sum")
    )
    return stored_tiles.withColumns(
        {"footprint": footprint("raster"), "band": band_summary("raster", 0)}
    ).selectExpr(
        *TILE_KEY,
        "raster.width",
        "raster.height",
        *get_bounds_columns("footprint"),
        "band.n_pixels AS valid_pixels",
        *stat_columns,
    )


def county_flood_zonal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flooded pixel count and depth statistics per county and return period."""
    counties = inputs.read_divisions(spark, data_dir, "county")
    maps = HazardMaps.stored(spark, data_dir).floods()
    group_keys = ["county_id", "return_period"]
    depth_stats = zonal_stats(
        _matches(counties, maps), "geometry", maps.tiles, group_keys
    ).filter("n_pixels > 0")
    stat_columns = (
        f"{statistic} AS {statistic}_depth" for statistic in ("min", "max", "sum")
    )
    return depth_stats.selectExpr(
        *group_keys, "n_pixels", *stat_columns, "sum / n_pixels AS mean_depth"
    )


def approx_flood_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 flood depth per region and return period, using mergeable sketches."""
    regions = inputs.read_divisions(spark, data_dir, "region")
    maps = HazardMaps.stored(spark, data_dir).floods()
    group_keys = ["region_id", "return_period"]
    percentiles = (50, 90, 99)
    depths = zone_pixels(_matches(regions, maps), "geometry", maps.tiles, group_keys)
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    summaries = depths.groupBy(*group_keys).agg(
        F.count("*").alias("n_pixels"), quantiles.alias("depths")
    )
    return summaries.selectExpr(
        *group_keys,
        "n_pixels",
        *(f"depths[{i}] AS p{p}" for i, p in enumerate(percentiles)),
    )


def building_flood_depth(
    spark: SparkSession, data_dir: str, periods: tuple[int, ...] = COMMON_PERIODS
) -> DataFrame:
    """Compute each home's flood depth for the given return periods, and the shortest period at which it floods."""
    homes = stage_shapes(
        inputs.homes(spark, data_dir).select("id", point("x", "y").alias("geometry"))
    )
    maps = HazardMaps.stored(spark, data_dir).floods(periods)
    depths = zone_pixels(
        _matches(homes, maps), "geometry", maps.tiles, ["id", "return_period"]
    )
    return (
        depths.unionByName(homes.frame.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *(
                F.expr(
                    f"max(value) FILTER (WHERE return_period = {period}) AS depth_{period}"
                )
                for period in periods
            ),
            F.min("return_period").alias("first_period"),
        )
    )


def motorway_landslide_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and high-class landslide pixels each motorway segment crosses, and report the maximum class."""
    segments = (
        inputs.table(spark, data_dir, "road_segments")
        .filter("class = 'motorway'")
        .select("id", "geometry")
    )
    maps = HazardMaps.stored(spark, data_dir).landslides()
    pixel_classes = zone_pixels(
        _matches(inputs.decode_features(segments), maps), "geometry", maps.tiles, ["id"]
    )
    return (
        pixel_classes.unionByName(segments.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.count("value").alias("n_pixels"),
            F.count_if(F.col("value") >= HIGH_LANDSLIDE_CLASS).alias("n_high"),
            F.max("value").cast("int").alias("max_class"),
        )
    )


def flood_depth_difference(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rare: int = 100,
    frequent: int = 10,
) -> DataFrame:
    """Compute the depth increase from the `frequent` to the `rare` return period, summarised per `rare` raster.

    The difference is written as georeferenced tiles. Their second band flags pixels flooded only in the rare event.
    """
    maps = HazardMaps.stored(spark, data_dir)
    stacked = stack_rasters(
        *(
            repartition_small_scan(maps.floods([period]).rasters, "path")
            for period in (rare, frequent)
        )
    )
    depth_diff = map_algebra(
        "raster",
        lambda rare_depth, frequent_depth: rare_depth
        - F.coalesce(frequent_depth, F.lit(0.0)),
        lambda rare_depth, frequent_depth: F.when(
            rare_depth.isNotNull() & frequent_depth.isNull(), 1
        ),
    )
    tiles = store_tiles(
        stacked.select("path", depth_diff.alias("raster")),
        resolve_output_folder(spark, output, "flood-rise"),
    )
    summaries = tiles.select(
        "path",
        band_summary("raster", 0).alias("rise"),
        band_summary("raster", 1).alias("new"),
    )
    return summaries.groupBy("path").agg(
        F.expr("sum(rise.n_pixels) AS wet_pixels"),
        F.expr("sum(new.n_pixels) AS newly_wet"),
        F.expr("max(rise.max) AS max_rise"),
        F.expr("try_divide(sum(rise.sum), sum(rise.n_pixels)) AS mean_rise"),
    )


def contiguous_flood_zones(
    spark: SparkSession, data_dir: str, period: int = 100
) -> DataFrame:
    """Find the connected components of flooded pixels for one return period, across raster boundaries."""
    zones = connected_patches(
        HazardMaps.stored(spark, data_dir).floods([period]).tiles()
    )
    return zones.withColumnsRenamed({"n_images": "n_sheets", "max_value": "max_depth"})


def _matches(zones: DataFrame | StagedFrame, maps: HazardMaps) -> DataFrame:
    return match_tiles(
        zones, "geometry", tile_footprints(maps.headers(), maps.tile_size)
    )
