"""GeoTIFF reader: catalogs headers first, then loads pixels only for the rasters that remain after filtering."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from geoloom.functions.pixels import bands_to_arrow
from geoloom.functions.raster import TILE_SIZE, cut_tiles, build_raster_sql
from geoloom.runtime.staging import checkpoint, repartition_for_compute, stage
from geoloom.runtime.tasks import (
    Batches,
    batch_function,
    map_batches,
    use_small_batches,
    with_column_once,
)
from geoloom.sources.files import has_inline_content, open_file
from geoloom.sources.tiff import CORRUPT_FILE_ERRORS, TiffImage

log = logging.getLogger(__name__)

_HEADER_TYPE = pa.struct(
    {
        **dict.fromkeys(("problem", "pixel_type"), pa.string()),
        **dict.fromkeys(("srid", "num_bands", "width", "height"), pa.int32()),
        **dict.fromkeys(("x0", "y0", "dx", "dy", "nodata"), pa.float64()),
    }
)

# Number of horizontally adjacent tiles per split, for files without inline content.
_TILES_PER_READ = 32

_SUMMARY_TYPE = pa.struct(
    {"n_pixels": pa.int64(), **dict.fromkeys(("min", "max", "sum"), pa.float64())}
)


def catalog_rasters(files: DataFrame) -> DataFrame:
    """Add `raster` (metadata only) and `pixel_type` to a file listing, or the error in `problem` if unreadable."""
    use_small_batches(files.sparkSession)
    headers = with_column_once(files, "_header", read_header("file"))
    raster_expr = f"IF(_header.problem IS NULL, {header_raster_sql('_header', 'path')}, NULL) AS raster"
    return headers.selectExpr(
        "* EXCEPT (_header)", "_header.problem", "_header.pixel_type", raster_expr
    )


def header_raster_sql(header: str, path: str) -> str:
    """Return the SQL expression for the full-image raster described by a `read_header` result."""
    nodata = f"IF({header}.nodata IS NULL, array(), array({header}.nodata))"
    return build_raster_sql(
        header, path=path, col_off=0, row_off=0, nodata=nodata, bands="NULL"
    )


def read_tiles(
    catalog: DataFrame,
    bands: int | None = None,
    size: int = TILE_SIZE,
    wanted: DataFrame | None = None,
    band_math: Callable[..., np.ndarray] | None = None,
    summary_as: str | None = None,
) -> DataFrame:
    """Return one row per tile of each readable raster, with `tile_x`, `tile_y` and pixels for the first `bands` bands.

    Files without inline content are divided into splits of adjacent tiles, so large images are read in parallel and each
    task fetches only the byte ranges it needs. If `wanted` is given as a `(path, tile_x, tile_y)` DataFrame, files and
    splits containing none of those tiles are pruned. The `file` column is dropped. Files with corrupt pixel data are
    logged and skipped entirely.

    `band_math` combines the bands into one at decode time. It receives one array per band, with NaN for invalid pixels.
    `summary_as` names an additional column holding the `band_summary` of the first band.
    """
    rasters = catalog.where("raster IS NOT NULL")
    if bands is not None:
        band_limit_expr = build_raster_sql(
            "raster", num_bands=f"least(raster.num_bands, {bands})"
        )
        rasters = rasters.withColumn("raster", F.expr(band_limit_expr))
    if has_inline_content(catalog):
        rasters = rasters if wanted is None else rasters.join(wanted, "path", "semi")
    else:
        is_split = F.expr(
            f"raster.height > {size} OR raster.width > {size * _TILES_PER_READ}"
        )
        splits = rasters.withColumn("_is_split", is_split)
        splits = splits.withColumn(
            "raster", F.explode(cut_tiles("raster", size * _TILES_PER_READ, size).tile)
        )
        if wanted is not None:
            split_offsets = (
                f"tile_y * {size}, (tile_x - tile_x % {_TILES_PER_READ}) * {size}"
            )
            contains_tile = F.expr(
                f"path = wanted_path AND array(raster.row_off, raster.col_off) = array({split_offsets})"
            )
            splits = splits.join(
                wanted.withColumnRenamed("path", "wanted_path"), contains_tile, "semi"
            )
        splits = checkpoint(
            repartition_for_compute(splits, "path", "raster.row_off", "raster.col_off")
        )
        split_tiles = splits.where("_is_split").select(
            "path", "file", cut_tiles("raster", size, size).tile.alias("tiles")
        )
        corrupt_files = stage(
            map_batches(split_tiles, _find_corrupt_files, "path string")
        )
        rasters = splits.drop("_is_split").join(
            corrupt_files.join_side(), "path", "anti"
        )

    passthrough = F.struct(
        *(name for name in rasters.columns if name not in ("file", "raster"))
    )
    tiles = rasters.select(
        "file",
        passthrough.alias("row"),
        cut_tiles("raster", size, size).tile.alias("tiles"),
    )
    schema = tiles.selectExpr(
        "row", "tiles[0] AS tile", "tiles[0].bands AS bands"
    ).schema
    task = functools.partial(
        _load_tiles, band_math=band_math, summarise=summary_as is not None
    )
    overrides = {"num_bands": 1, "nodata": "array()"} if band_math else {}
    return map_batches(
        tiles, task, schema.add("summary", from_arrow_type(_SUMMARY_TYPE))
    ).selectExpr(
        "row.*",
        f"int(tile.col_off div {size}) AS tile_x",
        f"int(tile.row_off div {size}) AS tile_y",
        f"{build_raster_sql('tile', bands='bands', **overrides)} AS raster",
        *([f"summary AS {summary_as}"] if summary_as else []),
    )


@batch_function(from_arrow_type(_HEADER_TYPE).simpleString())
def read_header(files: pa.Array) -> pa.Array:
    """Read the TIFF header of each listed file."""

    def parse_header(file: pa.StructScalar) -> dict:
        with open_file(file) as handle:
            try:
                return TiffImage(handle).header()
            except CORRUPT_FILE_ERRORS as exc:
                return {"problem": f"{type(exc).__name__}: {exc}"}

    return pa.array([parse_header(file) for file in files], _HEADER_TYPE)


def read_window(image: TiffImage, raster: pa.StructScalar) -> np.ndarray:
    """Read the pixels of `image` in the window defined by `raster`. Runs on executors."""
    return image.read(
        *(
            raster[name].as_py()
            for name in ("col_off", "row_off", "width", "height", "num_bands")
        )
    )


def _try_read_tiles(
    image: TiffImage, tiles: pa.StructArray
) -> Iterable[np.ndarray] | None:
    """Return the pixels of each tile, or None if any tile is corrupt.

    To bound memory use, more than `_TILES_PER_READ` tiles are validated first and then re-read lazily.
    """
    try:
        if len(tiles) <= _TILES_PER_READ:
            return [read_window(image, tile) for tile in tiles]
        for tile in tiles:
            read_window(image, tile)
        return (read_window(image, tile) for tile in tiles)
    except CORRUPT_FILE_ERRORS as exc:
        log.warning("%s is set aside: %s", tiles[0]["path"], exc)
        return None


def _find_corrupt_files(batches: Batches) -> Batches:
    for batch in batches:
        for row_idx, (file, tiles) in enumerate(zip(batch["file"], batch["tiles"])):
            with open_file(file) as handle:
                if _try_read_tiles(TiffImage(handle), tiles.values) is None:
                    yield batch.select(["path"]).slice(row_idx, 1)


def _load_tiles(
    batches: Batches, band_math: Callable[..., np.ndarray] | None, summarise: bool
) -> Batches:
    for batch in batches:
        for row_idx, (file, tiles) in enumerate(zip(batch["file"], batch["tiles"])):
            with open_file(file) as handle:
                passthrough, nodata = (
                    batch["row"].take([row_idx]),
                    tiles[0]["nodata"].as_py(),
                )
                for tile_idx, pixels in enumerate(
                    _try_read_tiles(TiffImage(handle), tiles.values) or ()
                ):
                    masked = (
                        np.where(np.isin(pixels, nodata), np.nan, pixels)
                        if band_math or summarise
                        else None
                    )
                    if band_math:
                        pixels = masked = band_math(*masked)[None]
                    yield pa.record_batch(
                        {
                            "row": passthrough,
                            "tile": tiles.values.take([tile_idx]),
                            "bands": bands_to_arrow([pixels]),
                            "summary": pa.array(
                                [_summarise_band(masked[0]) if summarise else None],
                                _SUMMARY_TYPE,
                            ),
                        }
                    )


def _summarise_band(band: np.ndarray) -> tuple:
    values = band[~np.isnan(band)]
    return (
        (len(values), values.min(), values.max(), values.sum())
        if len(values)
        else (0, None, None, None)
    )
