"""Connected-component labelling of valid pixels across tile and image boundaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.arrays import counts_to_offsets
from geoloom.functions.pixels import Tile
from geoloom.operators.components import connected_components, label_local_components
from geoloom.runtime.staging import checkpoint, stage
from geoloom.runtime.tasks import Batches, map_batches, use_small_batches

_FRAGMENT_SCHEMA = """path string, fragment bigint, anchor_x double, anchor_y double, n_pixels bigint, max_value double,
    xmin double, ymin double, xmax double, ymax double, open_sides array<bigint>"""

# A pixel's global ID is row * _GRID_WIDTH + column, which sorts north to south and then west to east.
_GRID_WIDTH = 1 << 31


def connected_patches(tiles: DataFrame) -> DataFrame:
    """Return one row per patch, a 4-connected component of valid pixels.

    The tiles must share one pixel grid and must not overlap. Each tile is labelled independently into *fragments*,
    which are then merged where they share a pixel side on a tile boundary. `(anchor_x, anchor_y)` is the centre of the
    westernmost pixel in a patch's northernmost row, and `n_images` is the number of images the patch spans.
    """
    use_small_batches(tiles.sparkSession)
    fragments = checkpoint(
        map_batches(tiles.select("raster"), _label_tiles, _FRAGMENT_SCHEMA)
    )
    boundary_sides = fragments.selectExpr("fragment", "explode(open_sides) AS side")
    adjacent_pairs = (
        boundary_sides.groupBy("side")
        .agg(F.min("fragment").alias("a"), F.max("fragment").alias("b"))
        .filter("a != b")
    )
    components = stage(
        connected_components(adjacent_pairs).withColumnRenamed("node", "fragment")
    )
    agg_exprs = (
        "min_by(anchor_x, fragment) AS anchor_x",
        "min_by(anchor_y, fragment) AS anchor_y",
        "sum(n_pixels) AS n_pixels",
        "count(DISTINCT path) AS n_images",
        "max(max_value) AS max_value",
        *(
            f"{bound}({axis}{bound}) AS {axis}{bound}"
            for bound in ("min", "max")
            for axis in "xy"
        ),
    )
    labelled = fragments.join(components.join_side(), "fragment", "left")
    return (
        labelled.groupBy(F.coalesce("component", "fragment").alias("patch"))
        .agg(*map(F.expr, agg_exprs))
        .drop("patch")
    )


def _label_tiles(batches: Batches) -> Batches:
    for batch in batches:
        for raster in batch["raster"]:
            tile = Tile.from_arrow(raster)
            if not np.isnan(tile.values).all():
                yield _extract_fragments(raster["path"], tile)


def _extract_fragments(path: pa.Scalar, tile: Tile) -> pa.RecordBatch:
    is_valid = ~np.isnan(tile.values)
    is_run_start = is_valid & ~np.pad(is_valid, ((0, 0), (1, 0)))[:, :-1]
    run_ids = np.cumsum(is_run_start).reshape(is_valid.shape) - 1
    connects_below = (
        is_valid[:-1] & is_valid[1:] & (is_run_start[:-1] | is_run_start[1:])
    )
    root_run_ids = label_local_components(
        is_run_start.sum(), run_ids[:-1][connects_below], run_ids[1:][connects_below]
    )
    labels = np.unique(root_run_ids, return_inverse=True)[1][run_ids[is_valid]]

    order = np.argsort(labels, kind="stable")
    labels, (row, column) = labels[order], (
        index[order] for index in np.nonzero(is_valid)
    )
    sizes = np.bincount(labels)
    starts = counts_to_offsets(sizes)[:-1]
    top, left = tile.grid_origin
    pixel_ids = (top + row) * _GRID_WIDTH + left + column

    # A side's ID is derived from the pixel south or east of it, so adjacent tiles compute the same ID.
    height, width = is_valid.shape
    on_boundary = np.stack(
        [row == 0, row == height - 1, column == 0, column == width - 1], axis=1
    )
    boundary_indices, direction = np.nonzero(on_boundary)
    side_ids = (
        2 * pixel_ids[boundary_indices]
        + np.array([0, 2 * _GRID_WIDTH, 1, 3])[direction]
    )
    side_offsets = pa.array(
        counts_to_offsets(np.bincount(labels[boundary_indices], minlength=len(sizes))),
        pa.int32(),
    )
    return pa.record_batch(
        {
            "path": pa.repeat(path, len(sizes)),
            "fragment": pixel_ids[starts],
            "anchor_x": tile.x_at(column[starts] + 0.5),
            "anchor_y": tile.y_at(row[starts] + 0.5),
            "n_pixels": sizes,
            "max_value": np.maximum.reduceat(tile.values[row, column], starts),
            "xmin": tile.x_at(np.minimum.reduceat(column, starts)),
            "ymin": tile.y_at(np.maximum.reduceat(row, starts) + 1),
            "xmax": tile.x_at(np.maximum.reduceat(column, starts) + 1),
            "ymax": tile.y_at(row[starts]),
            "open_sides": pa.ListArray.from_arrays(side_offsets, side_ids),
        }
    )
