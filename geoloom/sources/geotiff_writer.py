"""GeoTIFF writer: stores RGBA tiles in WGS 84, with an alpha band that masks nodata pixels."""

from __future__ import annotations

import functools
import struct
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame

from geoloom.functions.raster import WGS84_SRID
from geoloom.runtime import storage
from geoloom.runtime.tasks import Batches, map_batches
from geoloom.sources.datasets import Dataset

# Maps `struct` format characters to TIFF field type codes.
_FIELD_TYPES = {"H": 3, "I": 4, "d": 12}

# GeoKey directory: version and key count, geographic model type, PixelIsArea raster type, and EPSG code.
_GEO_KEYS = (1, 1, 0, 3, 1024, 0, 1, 2, 1025, 0, 1, 1, 2048, 0, 1, WGS84_SRID)

_HEADER_BYTES = 8


def write_geotiffs(tiles: DataFrame, root: str) -> DataFrame:
    """Overwrite the dataset at `root` with one GeoTIFF per `(name, x0, y0, pixel_size, width, height, rgba)` row.

    Returns the input rows with `rgba` replaced by the name of the output `file`.
    """
    metadata_df = tiles.drop("rgba")
    dataset = Dataset(tiles.sparkSession, root)
    schema = metadata_df.selectExpr("*", "name AS file").schema
    dataset.publish(
        metadata_df,
        lambda folder: map_batches(
            tiles, functools.partial(_write_files, folder=folder), schema
        ),
    )
    return dataset.files()


def _write_files(batches: Batches, folder: str) -> Batches:
    filesystem, root = storage.get_arrow_filesystem(folder)
    filesystem.create_dir(root)
    for batch in batches:
        # Filenames are unique per task attempt, and only files from the attempt that Spark accepts are committed.
        filenames = [
            f"{name}-{storage.unique_token()}.tif" for name in batch["name"].to_pylist()
        ]
        for row_idx, filename in enumerate(filenames):
            with filesystem.open_output_stream(f"{root}/{filename}") as stream:
                stream.write(_encode_tiff(*batch.slice(row_idx, 1).to_pylist()))
        yield batch.drop_columns("rgba").append_column(
            "file", pa.array(filenames, pa.string())
        )


def _encode_tiff(tile: dict) -> bytes:
    """Encode a tile as a little-endian classic TIFF: one Deflate strip, then out-of-line tag values and the IFD."""
    strip = zlib.compress(tile["rgba"])
    tags = {
        256: ("I", [tile["width"]]),
        257: ("I", [tile["height"]]),
        258: ("H", [8, 8, 8, 8]),  # BitsPerSample
        259: ("H", [8]),  # Compression: Deflate
        262: ("H", [2]),  # PhotometricInterpretation: RGB
        273: ("I", [_HEADER_BYTES]),  # StripOffsets
        277: ("H", [4]),  # SamplesPerPixel
        278: ("I", [tile["height"]]),  # RowsPerStrip
        279: ("I", [len(strip)]),
        338: ("H", [2]),  # ExtraSamples: unassociated alpha
        33550: ("d", [tile["pixel_size"], tile["pixel_size"], 0]),
        33922: (
            "d",
            [0, 0, 0, tile["x0"], tile["y0"], 0],
        ),  # ModelTiepoint: upper-left corner
        34735: ("H", _GEO_KEYS),
    }
    body = bytearray(strip + bytes(len(strip) % 2))
    entries = []
    for tag, (format_char, values) in tags.items():
        value = struct.pack(f"<{len(values)}{format_char}", *values)
        if len(value) > 4:
            value, payload = struct.pack("<I", _HEADER_BYTES + len(body)), value
            body += payload
        entries.append(
            struct.pack("<HHI4s", tag, _FIELD_TYPES[format_char], len(values), value)
        )
    ifd = struct.pack("<H", len(entries)) + b"".join(entries) + bytes(4)
    return b"II*\0" + struct.pack("<I", _HEADER_BYTES + len(body)) + body + ifd
