"""Raster tiling and per-tile operations."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.pixels import Tile, bands_to_arrow
from geoloom.functions.raster import (
    TILE_SIZE,
    cut_tiles,
    grid_column,
    grid_row,
    build_raster_sql,
)
from geoloom.operators.keyed import balanced_join
from geoloom.runtime.settings import PIXELS_PER_TASK
from geoloom.runtime.staging import checkpoint, stage, estimate_task_count
from geoloom.runtime.tasks import (
    Batches,
    batch_function,
    map_batches,
    use_small_batches,
)

TILE_KEY = ("path", "tile_x", "tile_y")

_BLOCK_SCHEMA = "path string, band int, block_x int, block_y int, count bigint, sum double, min double, max double"


def explode_tiles(
    rasters: DataFrame, width: int = TILE_SIZE, height: int = TILE_SIZE
) -> DataFrame:
    """Return one row per tile, replacing `raster` with the tile and adding zero-based `tile_x` and `tile_y`."""
    tiles_sql = f"inline({cut_tiles.sql('raster', width, height)})"
    return rasters.selectExpr("* EXCEPT (raster)", tiles_sql).withColumnRenamed(
        "tile", "raster"
    )


def estimate_raster_tasks(rasters: DataFrame) -> int:
    """Estimate the number of shuffle tasks for these rasters, reading only their widths and heights."""
    total_pixels = rasters.selectExpr(
        "sum(bigint(raster.width) * raster.height)"
    ).first()[0]
    return estimate_task_count(rasters.sparkSession, total_pixels or 0, PIXELS_PER_TASK)


def stack_rasters(
    base: DataFrame, other: DataFrame, size: int = TILE_SIZE
) -> DataFrame:
    """Return tiles of `base` with the aligned pixels of `other` as a second band, null where `other` has no data.

    Both inputs must have the same pixel size, with corners at integer multiples of it, and the rasters in `other` must
    not overlap. Both are tiled on the same global grid, so a task processes one block of pixels at a time. Raster
    dimensions are read first to give each task a fixed share of the pixels.
    """
    use_small_batches(base.sparkSession)
    num_partitions = estimate_raster_tasks(
        base.select("raster").union(other.select("raster"))
    )

    def partition_by_block(rasters: DataFrame) -> DataFrame:
        offsets = (
            f"int(pmod({grid_index.sql('raster')}, {size}))"
            for grid_index in (grid_column, grid_row)
        )
        tiles = rasters.withColumn(
            "raster", F.explode(cut_tiles("raster", size, size, *offsets).tile)
        )
        block_coords = f"floor({grid_column.sql('raster')} / {size}), floor({grid_row.sql('raster')} / {size})"
        # Cast to string: Spark normalises keys that contain doubles, which would trigger a second shuffle.
        block_key = f"struct(string(raster.dx) AS dx, string(raster.dy) AS dy, {block_coords}) AS _block"
        return tiles.selectExpr("*", block_key).repartition(num_partitions, "_block")

    other_blocks = (
        partition_by_block(other)
        .groupBy("_block")
        .agg(F.collect_list("raster").alias("_beneath"))
    )
    stacked = F.expr(
        build_raster_sql("raster", num_bands=2, nodata="array()", bands="NULL")
    )
    joined = partition_by_block(base).join(other_blocks.hint("merge"), "_block", "left")
    return joined.withColumn(
        "raster", stacked.withField("bands", _stack("raster", "_beneath"))
    ).select(*base.columns)


@batch_function("array<array<double>>")
def _stack(rasters: pa.Array, beneath: pa.Array) -> pa.Array:
    stacks = []
    for raster, other_rasters in zip(rasters, beneath):
        base_tile = Tile.from_arrow(raster)
        mosaic = np.full(base_tile.values.shape, np.nan)
        for other_tile in map(
            Tile.from_arrow, other_rasters if other_rasters.is_valid else ()
        ):
            offset = np.subtract(other_tile.grid_origin, base_tile.grid_origin)
            start = np.maximum(offset, 0)
            stop = np.minimum(offset + other_tile.values.shape, mosaic.shape)
            if (start < stop).all():
                mosaic[tuple(map(slice, start, stop))] = other_tile.values[
                    tuple(map(slice, start - offset, stop - offset))
                ]
        stacks.append(np.stack([base_tile.values, mosaic]))
    return bands_to_arrow(stacks)


def overviews(tiles: DataFrame, factor: int, tile_size: int = 1) -> DataFrame:
    """Downsample each image to one row per band and block of `factor` by `factor` pixels.

    `shade` is the block mean, min-max scaled to 0-255 over the band's valid pixels in the whole image. It is null if
    the block has no valid pixels, and 0 if the band is constant. If `tile_size` is given and is a multiple of
    `factor`, no block crosses a tile boundary, so the shuffle that merges partial blocks is skipped.
    """
    use_small_batches(tiles.sparkSession)
    blocks = map_batches(
        tiles.select("raster"),
        functools.partial(_reduce_blocks, factor=factor),
        _BLOCK_SCHEMA,
    )
    if tile_size % factor:
        agg_exprs = (
            "sum(count) AS count",
            "sum(sum) AS sum",
            "min(min) AS min",
            "max(max) AS max",
        )
        blocks = blocks.groupBy("path", "band", "block_x", "block_y").agg(
            *map(F.expr, agg_exprs)
        )
    blocks = checkpoint(
        blocks.selectExpr("* EXCEPT (sum)", "try_divide(sum, count) AS mean")
    )
    ranges = stage(
        blocks.groupBy("path", "band").agg(
            F.min("min").alias("low"), F.max("max").alias("high")
        )
    )
    shade = "CASE WHEN count = 0 THEN NULL WHEN high = low THEN 0 ELSE 255 * (mean - low) / (high - low) END AS shade"
    with_range = balanced_join(blocks, ranges, ["path", "band"])
    return with_range.selectExpr(
        "path", "band", "block_x", "block_y", "int(count) AS valid_pixels", shade
    )


def _reduce_blocks(batches: Batches, factor: int) -> Batches:
    """Yield per-tile partial aggregates for each block."""
    for raster in (raster for batch in batches for raster in batch["raster"]):
        for band in range(len(raster["bands"])):
            tile = Tile.from_arrow(raster, band)
            height, width = tile.values.shape
            block_y, row_starts = np.unique(
                (tile.row_off + np.arange(height)) // factor, return_index=True
            )
            block_x, column_starts = np.unique(
                (tile.col_off + np.arange(width)) // factor, return_index=True
            )
            keys = [
                key.ravel().astype(np.int32)
                for key in np.broadcast_arrays(band, block_x, block_y[:, None])
            ]
            is_valid = ~np.isnan(tile.values)
            sum_reductions = (np.add, is_valid.astype(np.int64)), (
                np.add,
                np.where(is_valid, tile.values, 0),
            )
            aggregates = [
                pa.array(
                    ufunc.reduceat(
                        ufunc.reduceat(values, row_starts), column_starts, 1
                    ).ravel(),
                    from_pandas=True,
                )
                for ufunc, values in (
                    *sum_reductions,
                    (np.fmin, tile.values),
                    (np.fmax, tile.values),
                )
            ]
            names = [column.split()[0] for column in _BLOCK_SCHEMA.split(",")]
            yield pa.record_batch(
                [pa.repeat(raster["path"], len(keys[0])), *keys, *aggregates], names
            )
