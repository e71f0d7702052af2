"""Executor-side reader for GeoTIFF headers and pixel windows.

Supports classic TIFF and BigTIFF in either byte order, with a single north-up image. The image may use strips or
tiles, pixel or band interleaving, Deflate, LZW or no compression, and any predictor.
"""

from __future__ import annotations

import functools
import math
import struct
import weakref
import zlib

import numpy as np
import pyarrow as pa

from geoloom.functions.arrays import counts_to_offsets, unaligned_view
from geoloom.functions.raster import TILE_SIZE
from geoloom.sources.files import read_exactly

# IDs of the TIFF and GeoTIFF tags this reader uses.
_TAGS = {
    256: "width",
    257: "height",
    258: "bits",
    259: "compression",
    273: "offsets",
    277: "bands",
    278: "strip_height",
    279: "byte_counts",
    284: "planar",
    317: "predictor",
    322: "tile_width",
    323: "tile_height",
    324: "offsets",
    325: "byte_counts",
    339: "sample_format",
    33550: "pixel_scale",
    33922: "tie_point",
    34735: "geo_keys",
    42113: "nodata",
}
_FIELD_TYPES = {1: "u1", 2: "u1", 3: "u2", 4: "u4", 11: "f4", 12: "f8", 16: "u8"}
_SAMPLE_FORMATS = {1: "u", 2: "i", 3: "f"}
_PROJECTED_CRS_KEY = 3072
_GEOGRAPHIC_CRS_KEY = 2048

# Maps a file's magic bytes to the `struct` format of its offsets.
_OFFSET_FORMATS = {b"II*\0": "<I", b"MM\0*": ">I", b"II+\0": "<Q", b"MM\0+": ">Q"}

# Exceptions that indicate a bad file rather than a storage failure.
CORRUPT_FILE_ERRORS = ValueError, LookupError, TypeError, ArithmeticError, zlib.error

# LZW control codes, and the bit width and bit offset of each code after a table reset.
_CLEAR, _END = 256, 257
_CODE_BITS = np.array([min((_END + 1 + i).bit_length(), 12) for i in range(4096)])
_CODE_STARTS = counts_to_offsets(_CODE_BITS)


class TiffImage:
    """Reader for the first image of an open TIFF file. A *block* is either a strip or a tile."""

    def __init__(self, handle: pa.NativeFile):
        self._handle = handle
        byte_order, self._tags = _read_tags(handle)
        get_tag = self._number
        self._width = get_tag("width")
        self._height = get_tag("height")
        self._bands = get_tag("bands", 1)
        self._dtype = np.dtype(
            f"{byte_order}{_SAMPLE_FORMATS[get_tag('sample_format', 1)]}{get_tag('bits') / 8:g}"
        )
        self._block_width = get_tag("tile_width", self._width)
        self._block_height = get_tag(
            "tile_height", min(get_tag("strip_height", self._height), self._height)
        )
        self._block_bands = 1 if get_tag("planar", 1) == 2 else self._bands
        self._inflate = _CODECS.get(get_tag("compression", 1))
        if self._inflate is None:
            raise ValueError(f"Compression {get_tag('compression')} is not supported")
        if (
            self._tags["offsets"].astype(np.int64)
            + self._tags["byte_counts"].astype(np.int64)
        ).max() > handle.size():
            raise ValueError("The file is cut off")
        blocks_per_tile = (
            self._bands
            * (TILE_SIZE // self._block_height + 2)
            * (TILE_SIZE // self._block_width + 2)
        )
        # Use a weak reference: a reference cycle would keep cached blocks and file bytes in memory long after use.
        self._block = functools.lru_cache(blocks_per_tile)(
            functools.partial(TiffImage._decode_block, weakref.proxy(self))
        )

    def header(self) -> dict:
        dx, dy = self._tags["pixel_scale"][:2].tolist()
        column, row, _, x, y, _ = self._tags["tie_point"][:6].tolist()
        geo_keys = {
            key: value
            for key, _, _, value in self._tags.get("geo_keys", np.empty(0))
            .reshape(-1, 4)[1:]
            .tolist()
        }
        return {
            "pixel_type": self._dtype.name,
            "srid": geo_keys.get(_PROJECTED_CRS_KEY, geo_keys.get(_GEOGRAPHIC_CRS_KEY)),
            "num_bands": self._bands,
            "width": self._width,
            "height": self._height,
            "x0": x - column * dx,
            "y0": y + row * dy,
            "dx": dx,
            "dy": -dy,
            "nodata": self._nodata(),
        }

    def read(
        self, left: int, top: int, width: int, height: int, num_bands: int
    ) -> np.ndarray:
        """Read a window of the first `num_bands` bands as a float64 array indexed by (band, row, column)."""
        pixels = np.empty((num_bands, height, width))
        for band in range(num_bands):
            plane, sample = divmod(band, self._block_bands)
            for y in range(
                top - top % self._block_height, top + height, self._block_height
            ):
                for x in range(
                    left - left % self._block_width, left + width, self._block_width
                ):
                    block = self._block(
                        plane, y // self._block_height, x // self._block_width
                    )
                    overlap = block[
                        max(top - y, 0) : top + height - y,
                        max(left - x, 0) : left + width - x,
                        sample,
                    ]
                    row, column = max(y - top, 0), max(x - left, 0)
                    pixels[
                        band,
                        row : row + overlap.shape[0],
                        column : column + overlap.shape[1],
                    ] = overlap
        if self._dtype.kind == "f" and self._nodata() is not None:
            # Compare at the pixel type's precision: nodata is decimal text, which a narrow float only approximates.
            with np.errstate(over="ignore"):
                pixels[pixels == self._dtype.type(self._nodata())] = np.nan
        return pixels

    def _number(self, tag: str, default: int | None = None) -> int:
        return (
            default
            if tag not in self._tags and default is not None
            else int(self._tags[tag][0])
        )

    def _nodata(self) -> float | None:
        text = (
            self._tags["nodata"].tobytes().strip(b"\0 ")
            if "nodata" in self._tags
            else b""
        )
        return float(text) if text else None

    def _decode_block(self, plane: int, block_row: int, block_col: int) -> np.ndarray:
        num_block_rows = math.ceil(self._height / self._block_height)
        num_block_cols = math.ceil(self._width / self._block_width)
        block_idx = (plane * num_block_rows + block_row) * num_block_cols + block_col
        offset = int(self._tags["offsets"][block_idx])
        size = int(self._tags["byte_counts"][block_idx])
        shape = (
            min(self._block_height, self._height - block_row * self._block_height),
            self._block_width,
            self._block_bands,
        )
        if size == 0:
            return np.full(shape, self._nodata() or 0.0)
        data = self._inflate(read_exactly(self._handle, offset, size))
        block = np.frombuffer(data, self._dtype, math.prod(shape)).reshape(shape)
        predictor = self._number("predictor", 1)
        if predictor == 2:
            uint_dtype = np.dtype(f"{self._dtype.byteorder}u{self._dtype.itemsize}")
            return (
                np.cumsum(block.view(uint_dtype), axis=1)
                .astype(uint_dtype)
                .view(self._dtype)
            )
        if predictor == 3:
            byte_planes = np.cumsum(
                block.view(np.uint8).reshape(shape[0], -1, shape[2]),
                axis=1,
                dtype=np.uint8,
            )
            sample_bytes = byte_planes.reshape(
                shape[0], self._dtype.itemsize, -1
            ).transpose(0, 2, 1)
            return (
                np.ascontiguousarray(sample_bytes)
                .view(self._dtype.newbyteorder(">"))
                .reshape(shape)
            )
        return block


def _read_tags(handle: pa.NativeFile) -> tuple[str, dict[str, np.ndarray]]:
    """Return a TIFF file's byte order and the known tags in its first image file directory (IFD)."""
    offset_format = _OFFSET_FORMATS.get(read_exactly(handle, 0, 4))
    if offset_format is None:
        raise ValueError("The file is not a TIFF")
    byte_order = offset_format[0]
    offset_size = struct.calcsize(offset_format)
    count_struct = struct.Struct(
        offset_format if offset_size == 8 else f"{byte_order}H"
    )
    entry_struct = struct.Struct(f"{byte_order}HH{offset_format[1]}{offset_size}s")
    (ifd_offset,) = struct.unpack(
        offset_format, read_exactly(handle, offset_size, offset_size)
    )
    (num_entries,) = count_struct.unpack(
        read_exactly(handle, ifd_offset, count_struct.size)
    )
    entry_data = read_exactly(
        handle, ifd_offset + count_struct.size, num_entries * entry_struct.size
    )

    tags = {}
    for tag, field_type, count, value in entry_struct.iter_unpack(entry_data):
        if tag in _TAGS:
            dtype = np.dtype(byte_order + _FIELD_TYPES[field_type])
            if count * dtype.itemsize > offset_size:
                value = read_exactly(
                    handle, *struct.unpack(offset_format, value), count * dtype.itemsize
                )
            tags[_TAGS[tag]] = np.frombuffer(value, dtype, count)
    return byte_order, tags


def _decompress_lzw(data: bytes) -> bytes:
    """Decompress TIFF LZW data: 9- to 12-bit codes, MSB first, with the code width increasing one code early."""
    words = unaligned_view(data + bytes(4), ">u4")
    bit_offset = 0
    chunks = []
    while True:
        count = np.searchsorted(_CODE_STARTS[1:], 8 * len(data) - bit_offset, "right")
        starts = bit_offset + _CODE_STARTS[:count]
        widths = _CODE_BITS[:count]
        codes = words[starts >> 3] >> (32 - widths - (starts & 7)) & (1 << widths) - 1
        num_data_codes = np.append((codes == _CLEAR) | (codes == _END), True).argmax()
        chunks.append(_expand_codes(codes[:num_data_codes]) if num_data_codes else b"")
        if num_data_codes == count or codes[num_data_codes] == _END:
            return b"".join(chunks)
        bit_offset += _CODE_STARTS[num_data_codes + 1]


def _expand_codes(codes: np.ndarray) -> bytes:
    """Decode LZW codes by pointer jumping. A dictionary code expands to an earlier code's output plus the next byte."""
    positions = np.arange(len(codes))
    is_dict_code = codes > _END
    prefix_idx = np.where(is_dict_code, codes - _END - 1, positions)
    if (is_dict_code & (prefix_idx >= positions)).any():
        raise ValueError("An LZW code is used before it is defined")
    depths = is_dict_code.astype(np.int64)
    roots = prefix_idx
    while is_dict_code[roots].any():
        depths = depths + depths[roots]
        roots = roots[roots]
    starts = counts_to_offsets(depths + 1)
    source_idx = np.arange(starts[-1]) + np.repeat(
        starts[prefix_idx] - starts[:-1], depths + 1
    )
    while ((next_source_idx := source_idx[source_idx]) != source_idx).any():
        source_idx = next_source_idx
    return np.repeat(codes.astype(np.uint8), depths + 1)[source_idx].tobytes()


# Decompression functions keyed by the value of the TIFF compression tag.
_CODECS = {1: bytes, 5: _decompress_lzw, 8: zlib.decompress, 32946: zlib.decompress}
