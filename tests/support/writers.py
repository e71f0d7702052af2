"""Byte-level encoders for building small test files in the source data formats."""

import struct
import zlib

import numpy as np


def encode_geotiff(
    bands,
    corner=(4, 53),
    pixel=0.5,
    order="<",
    tile_size=None,
    planar=1,
    compression=1,
    predictor=1,
    nodata=None,
    big=False,
):
    """Encode a (band, row, column) array as a GeoTIFF, in square tiles if `tile_size` is set, else seven-row strips."""
    num_bands, height, width = bands.shape
    block_width, block_height = (tile_size, tile_size) if tile_size else (width, 7)
    padded = np.pad(
        bands,
        (
            (0, 0),
            (0, -height % block_height * bool(tile_size)),
            (0, -width % block_width),
        ),
    )
    planes = padded[..., None] if planar == 2 else [padded.transpose(1, 2, 0)]
    raw_blocks = (
        plane[y : y + block_height, x : x + block_width]
        for plane in planes
        for y in range(0, height, block_height)
        for x in range(0, width, block_width)
    )
    blocks = [
        {5: _compress_lzw, 8: zlib.compress}.get(compression, bytes)(
            _apply_predictor(block, order, predictor)
        )
        for block in raw_blocks
    ]

    word_size, offset_format = (8, "Q") if big else (4, "I")
    offsets = (2 * word_size + np.cumsum([0, *map(len, blocks)])).tolist()
    block_tags = {
        324 if tile_size else 273: ("I", offsets[:-1]),
        325 if tile_size else 279: ("I", list(map(len, blocks))),
    }
    scalar_tags = {
        256: width,
        257: height,
        259: compression,
        277: num_bands,
        284: planar,
        317: predictor,
    }
    scalar_tags |= (
        {322: tile_size, 323: tile_size} if tile_size else {278: block_height}
    )
    tags = {tag: ("H", [value]) for tag, value in scalar_tags.items()} | block_tags
    tags |= {
        258: ("H", [8 * bands.itemsize] * num_bands),
        339: ("H", [" uif".index(bands.dtype.kind)] * num_bands),
    }
    tags |= {
        33550: ("d", [pixel, pixel, 0]),
        33922: ("d", [0, 0, 0, *corner, 0]),
        34735: ("H", [1, 1, 0, 1, 2048, 0, 1, 4326]),
    }
    if nodata is not None:
        tags[42113] = "B", f"{nodata}\0".encode()

    body, entries = b"".join(blocks), b""
    for tag, (fmt, values) in sorted(tags.items()):
        packed = struct.pack(f"{order}{len(values)}{fmt}", *values)
        if len(packed) > word_size:
            body, packed = body + packed, struct.pack(
                order + offset_format, 2 * word_size + len(body)
            )
        entries += struct.pack(
            f"{order}HH{offset_format}{word_size}s",
            tag,
            {"B": 2, "H": 3, "I": 4, "d": 12}[fmt],
            len(values),
            packed,
        )
    signature = (b"II" if order == "<" else b"MM") + (
        struct.pack(f"{order}3H", 43, 8, 0) if big else struct.pack(f"{order}H", 42)
    )
    ifd = (
        struct.pack(order + ("Q" if big else "H"), len(tags))
        + entries
        + bytes(word_size)
    )
    return (
        signature
        + struct.pack(order + offset_format, 2 * word_size + len(body))
        + body
        + ifd
    )


def _apply_predictor(block, order, predictor):
    num_rows, _, samples_per_pixel = block.shape
    if predictor == 3:
        big_endian = np.ascontiguousarray(block, block.dtype.newbyteorder(">"))
        sample_bytes = big_endian.view("u1").reshape(num_rows, -1, block.itemsize)
        block = sample_bytes.transpose(0, 2, 1).reshape(num_rows, -1, samples_per_pixel)
    if predictor > 1:
        block = np.diff(block, axis=1, prepend=block.dtype.type(0))
    return block.astype(block.dtype.newbyteorder(order)).tobytes()


def _compress_lzw(data):
    def init_code_table():
        return {bytes([byte]): byte for byte in range(256)}

    def emit(code):
        bits.append(format(code, f"0{(len(code_table) + 2).bit_length()}b"))

    bits, code_table, prefix = [], init_code_table(), b""
    emit(256)
    for byte in data:
        if prefix + bytes([byte]) not in code_table:
            emit(code_table[prefix])
            code_table[prefix + bytes([byte])], prefix = len(code_table) + 2, b""
            if len(code_table) + 2 == 4094:
                emit(256)
                code_table = init_code_table()
        prefix += bytes([byte])
    emit(code_table[prefix])
    code_table[None] = None
    emit(257)
    bit_string = "".join(bits)
    return bytes(
        int(bit_string[offset : offset + 8].ljust(8, "0"), 2)
        for offset in range(0, len(bit_string), 8)
    )


def build_shapefile_set(
    shape_type, shapes, fields, records, code_page="UTF-8", deleted=()
):
    """Return the contents of a shapefile's component files, keyed by suffix.

    Each shape is a list of rings or None. Each field is a (name, type, width, decimals) tuple.
    """

    def encode_shape(rings):
        if rings is None:
            return bytes(4)
        points = b"".join(
            struct.pack("<dd", *vertex) for ring in rings for vertex in ring
        )
        *part_offsets, num_points = np.cumsum([0, *map(len, rings)])
        header_values = (
            [num_points]
            if shape_type % 10 == 8
            else [len(rings), num_points, *part_offsets]
        )
        header = (
            b""
            if shape_type % 10 == 1
            else bytes(32) + struct.pack(f"<{len(header_values)}i", *header_values)
        )
        return (
            struct.pack("<i", shape_type)
            + header
            + points
            + bytes(16 + 8 * num_points) * (shape_type > 10)
        )

    def add_file_header(body):
        return (
            struct.pack(">i20xi", 9994, 50 + len(body) // 2)
            + struct.pack("<ii64x", 1000, shape_type)
            + body
        )

    shp, shx = bytearray(), bytearray()
    for record_number, record in enumerate(map(encode_shape, shapes), 1):
        shx += struct.pack(">ii", 50 + len(shp) // 2, len(record) // 2)
        shp += struct.pack(">ii", record_number, len(record) // 2) + record
    widths = [field[2] for field in fields]
    dbf = bytearray(
        struct.pack(
            "<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), 1 + sum(widths)
        )
    )
    dbf += (
        b"".join(
            struct.pack("<11sc4xBB14x", name.encode(), field_type.encode(), *sizes)
            for name, field_type, *sizes in fields
        )
        + b"\r"
    )
    for record_number, record in enumerate(records, 1):
        dbf += b"*" if record_number in deleted else b" "
        dbf += b"".join(
            text.encode(code_page).ljust(width) for text, width in zip(record, widths)
        )
    return {
        ".shp": add_file_header(shp),
        ".shx": add_file_header(shx),
        ".dbf": bytes(dbf),
        ".cpg": code_page.encode(),
    }
