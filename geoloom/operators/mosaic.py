"""Mosaicking of RGB images of any resolution onto a single global grid."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.pixels import Tile
from geoloom.functions.raster import TILE_SIZE
from geoloom.runtime.tasks import Batches, map_batches

_RESAMPLED_SCHEMA = "tile_x int, tile_y int, left int, top int, width int, rgba binary"
_TILES_SCHEMA = "tile_x int, tile_y int, filled_pixels bigint, n_images bigint, sums array<bigint>, rgba binary"


def build_mosaic(
    tiles: DataFrame, precedence: Sequence[str], pixels_per_degree: int
) -> DataFrame:
    """Mosaic loaded three-band lon/lat tiles, each with a `pixel_type`, onto a grid with its origin at 180 W, 90 N.

    Each output pixel is sampled at its centre (nearest neighbour) from the highest-precedence image that is valid there
    in all three bands. The `precedence` columns must uniquely identify an image. 16-bit values are scaled to 8 bits.

    Each non-empty output tile has its position, `rgba` bytes, `filled_pixels` count, number of contributing images
    (`n_images`) and per-band `sums`. Images are composited one at a time, so any number of them may overlap.
    """
    source_tiles = tiles.select(
        "raster", "pixel_type", F.struct(*precedence).alias("image")
    )
    resample_fn = functools.partial(_resample, pixels_per_degree=pixels_per_degree)
    patches = map_batches(
        source_tiles,
        resample_fn,
        f"image {source_tiles.schema['image'].dataType.simpleString()}, {_RESAMPLED_SCHEMA}",
    )
    sorted_patches = patches.repartition("tile_x", "tile_y").sortWithinPartitions(
        "tile_x", "tile_y", F.desc("image")
    )
    return map_batches(sorted_patches, _composite_tiles, _TILES_SCHEMA).selectExpr(
        "*",
        f"tile_x * {TILE_SIZE} / {pixels_per_degree} - 180 AS x0",
        f"90 - tile_y * {TILE_SIZE} / {pixels_per_degree} AS y0",
        f"1 / {pixels_per_degree} AS pixel_size",
        f"{TILE_SIZE} AS width",
        f"{TILE_SIZE} AS height",
    )


def _resample(batches: Batches, pixels_per_degree: int) -> Batches:
    for batch in batches:
        for row, (raster, pixel_type) in enumerate(
            zip(batch["raster"], batch["pixel_type"].to_pylist())
        ):
            bands = [Tile.from_arrow(raster, band) for band in range(3)]
            rgb = np.dstack([band.values for band in bands]) // (
                257 if pixel_type == "uint16" else 1
            )
            valid = ~np.isnan(rgb).any(axis=2, keepdims=True)
            rgba = np.dstack([np.where(valid, rgb, 0), 255 * valid]).astype(np.uint8)
            source = bands[0]
            x_overlaps = _iter_axis_overlaps(
                source.x0,
                source.dx,
                source.col_off,
                rgba.shape[1],
                -180,
                pixels_per_degree,
            )
            y_overlaps = _iter_axis_overlaps(
                source.y0,
                source.dy,
                source.row_off,
                rgba.shape[0],
                90,
                -pixels_per_degree,
            )
            for (tile_x, left, columns), (tile_y, top, rows) in product(
                x_overlaps, y_overlaps
            ):
                position = {
                    "tile_x": tile_x,
                    "tile_y": tile_y,
                    "left": left,
                    "top": top,
                    "width": len(columns),
                }
                position_arrays = {
                    name: pa.array([value], pa.int32())
                    for name, value in position.items()
                }
                pixels = rgba[np.ix_(rows, columns)].tobytes()
                yield pa.record_batch(
                    {
                        "image": batch["image"].take([row]),
                        **position_arrays,
                        "rgba": [pixels],
                    }
                )


def _iter_axis_overlaps(
    src_origin: float,
    src_step: float,
    offset: int,
    size: int,
    dst_origin: int,
    pixels_per_degree: int,
) -> Iterator[tuple]:
    """Yield `(tile index, offset in tile, source pixel indices)` for each tile a source window overlaps on one axis."""
    low, high = (
        (src_origin + edge * src_step - dst_origin) * pixels_per_degree
        for edge in (offset, offset + size)
    )
    dst_indices = np.arange(math.floor(low) - 1, math.ceil(high) + 1)
    src_indices = (
        np.floor(
            (dst_origin + (dst_indices + 0.5) / pixels_per_degree - src_origin)
            / src_step
        ).astype(np.int64)
        - offset
    )
    in_window = (src_indices >= 0) & (src_indices < size)
    for tile in np.unique(dst_indices[in_window] // TILE_SIZE):
        in_tile = in_window & (dst_indices // TILE_SIZE == tile)
        yield tile, dst_indices[in_tile][0] % TILE_SIZE, src_indices[in_tile]


def _composite_tiles(batches: Batches) -> Batches:
    patches = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for (tile_x, tile_y), tile_patches in groupby(
        patches, lambda patch: (patch["tile_x"], patch["tile_y"])
    ):
        canvas = np.zeros((TILE_SIZE, TILE_SIZE, 4), np.uint8)
        visible_images = set()
        for patch in tile_patches:
            pixels = np.frombuffer(patch["rgba"], np.uint8).reshape(
                -1, patch["width"], 4
            )
            window = canvas[patch["top"] :, patch["left"] :][
                : len(pixels), : patch["width"]
            ]
            if (fill_mask := pixels[..., 3] > window[..., 3]).any():
                window[fill_mask] = pixels[fill_mask]
                visible_images.add(tuple(patch["image"].values()))
        if visible_images:
            *band_sums, alpha_sum = canvas.sum(axis=(0, 1)).tolist()
            position = {
                "tile_x": pa.array([tile_x], pa.int32()),
                "tile_y": pa.array([tile_y], pa.int32()),
            }
            stats = {
                "filled_pixels": [alpha_sum // 255],
                "n_images": [len(visible_images)],
                "sums": [band_sums],
            }
            yield pa.record_batch({**position, **stats, "rgba": [canvas.tobytes()]})
