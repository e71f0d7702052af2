"""Simple, unoptimised reference readers for the input formats. They share no code with the library."""

import csv
import io
import json
import re
import struct
import zlib
from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException

from tests.support.rasters import RasterTile
from tests.support.shapes import Shape


def read_csv_records(content):
    """Yield (status, id, x, y, timestamp, common name, scientific name, confidence) for each non-empty data line."""
    header, *lines = re.split("\r?\n", content.decode())
    for line in filter(None, lines):
        values = next(csv.reader([line]))
        fields = dict(zip(header.split(","), values))
        x, y = (
            _number(fields.get(f"anonymized_{axis}"))
            for axis in ("longitude", "latitude")
        )
        if len(values) != len(header.split(",")):
            yield "bad_shape", *[None] * 7
        elif not fields["observation_id"].lstrip("-").isdigit():
            yield "bad_id", *[None] * 7
        elif x is None or y is None or abs(x) > 180 or abs(y) > 90:
            yield "bad_position", *[None] * 7
        elif (timestamp := _parse_timestamp(fields["timestamp"])) is None:
            yield "bad_time", *[None] * 7
        else:
            names = fields["common_name"] or None, fields["scientific_name"] or None
            yield "ok", int(fields["observation_id"]), x, y, timestamp, *names, _number(
                fields.get("confidence")
            )


def _number(text):
    try:
        return float(text) if np.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def _parse_timestamp(text):
    try:
        return datetime.strptime(
            text, "%Y-%m-%d %H:%M:%S" + ".%f" * ("." in text)
        ).replace(tzinfo=UTC)
    except ValueError:
        return None


def parse_wkt(text):
    """Parse WKT into a Shape using JTS, or return None if it is null, malformed or unsupported."""
    if text is None or re.search(
        r"COLLECTION| Z|[\d.]\s+[^\s,]*\d\s+[-\d]", text.upper()
    ):
        return None
    try:
        shape = Shape.from_wkt(text)
    except (Py4JJavaError, IllegalArgumentException):
        return None
    return (
        shape if shape.kind % 3 or all(len(ring) > 3 for ring in shape.rings) else None
    )


def read_geojson_features(content):
    """Return (properties, shape) pairs, or None if the file is not valid JSON."""
    try:
        features = json.loads(content)["features"]
    except ValueError:
        return None
    return [
        (feature.get("properties") or {}, Shape.from_geojson(feature.get("geometry")))
        for feature in features
    ]


def read_parquet_with_geo_metadata(content):
    """Return the table and its `geo` metadata, with None for whichever is missing or unreadable."""
    try:
        parquet_file = pq.ParquetFile(io.BytesIO(content))
    except (ValueError, OSError):
        return None, None
    return parquet_file.read(), json.loads(
        (parquet_file.metadata.metadata or {}).get(b"geo", "null")
    )


def read_geoparquet_features(content):
    table, geo_metadata = read_parquet_with_geo_metadata(content)
    return geo_metadata and [
        (row, Shape.from_wkb(row[geo_metadata["primary_column"]]))
        for row in table.to_pylist()
    ]


def read_shapefile_records(files, stem):
    """Yield (record number, attributes, shape) for each polygon record that is not marked as deleted."""
    shp = files[f"{stem}.shp"]
    dbf = files[f"{stem}.dbf"]
    encoding = files[f"{stem}.cpg"].decode().strip()
    num_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    widths = {
        dbf[pos : pos + 11].rstrip(b"\0").decode(): dbf[pos + 16]
        for pos in range(32, header_size - 1, 32)
    }
    pos = 100
    for index in range(num_records):
        body_size = 2 * struct.unpack_from(">i", shp, pos + 4)[0]
        body, pos = shp[pos + 8 : pos + 8 + body_size], pos + 8 + body_size
        record = io.BytesIO(dbf[header_size + index * record_size :][:record_size])
        if record.read(1) != b"*":
            attributes = {
                name: record.read(width).decode(encoding).strip(" ") or None
                for name, width in widths.items()
            }
            yield index + 1, attributes, _parse_polygon(body) if body[0] else None


def _parse_polygon(body):
    num_parts, num_points = struct.unpack_from("<ii", body, 36)
    ring_offsets = [*struct.unpack_from(f"<{num_parts}i", body, 44), num_points]
    vertices = list(
        struct.iter_unpack("<dd", body[44 + 4 * num_parts :][: 16 * num_points])
    )
    rings = [
        Shape(3, [[vertices[start:stop]]])
        for start, stop in zip(ring_offsets, ring_offsets[1:])
    ]
    clockwise = [
        sum((b[0] - a[0]) * (a[1] + b[1] - 2 * ring.bounds[1]) for a, b in ring.edges)
        > 0
        for ring in rings
    ]
    polygons = {
        ring: [ring.vertices] for ring, is_shell in zip(rings, clockwise) if is_shell
    }
    for hole in (ring for ring, is_shell in zip(rings, clockwise) if not is_shell):
        polygons[
            min(
                (shell for shell in polygons if shell.contains(hole)),
                key=lambda shell: shell.area,
            )
        ].append(hole.vertices)
    return Shape(3 if len(polygons) == 1 else 6, polygons.values())


def read_tiff_image(path, content):
    """Return (raster tile, pixel type, EPSG code, nodata value), or None if the file is unreadable."""
    try:
        order = {b"II": "<", b"MM": ">"}[content[:2]]
        tags = _parse_tiff_tags(order, content)
    except (KeyError, struct.error):
        return None
    (width,), (height,), (num_bands,) = tags[256], tags[257], tags.get(277, [1])
    dtype = np.dtype(order + " uif"[tags.get(339, [1])[0]] + str(tags[258][0] // 8))
    (block_width,), (block_height,) = tags.get(322, [width]), tags.get(323) or tags.get(
        278, [height]
    )
    block_bands = 1 if tags.get(284, [1])[0] == 2 else num_bands
    block_origins = (
        np.mgrid[0:num_bands:block_bands, 0:height:block_height, 0:width:block_width]
        .reshape(3, -1)
        .T
    )
    pixels = np.zeros((num_bands, height + block_height, width + block_width))
    for (band, top, left), offset, size in zip(
        block_origins, tags.get(324) or tags[273], tags.get(325) or tags[279]
    ):
        decompress = {1: bytes, 5: _decompress_lzw}.get(tags[259][0], zlib.decompress)
        block = np.frombuffer(
            decompress(content[offset : offset + size]), dtype
        ).reshape(-1, block_width, block_bands)
        block = (
            block.cumsum(axis=1).astype(dtype) if tags.get(317, [1])[0] == 2 else block
        )
        pixels[
            band : band + block_bands, top : top + len(block), left : left + block_width
        ] = block.transpose(2, 0, 1)
    nodata = float(bytes(tags[42113]).rstrip(b"\0")) if 42113 in tags else None
    pixels = np.where(pixels == nodata, np.nan, pixels)[:, :height, :width]
    geo_keys = dict(zip(tags[34735][4::4], tags[34735][7::4]))
    tile = RasterTile(path, *tags[33922][3:5], tags[33550][0], -tags[33550][1], pixels)
    return tile, dtype.name, geo_keys.get(3072) or geo_keys[2048], nodata


def _parse_tiff_tags(order, content):
    (ifd_offset,) = struct.unpack_from(order + "I", content, 4)
    tags = {}
    for index in range(*struct.unpack_from(order + "H", content, ifd_offset)):
        entry_offset = ifd_offset + 2 + 12 * index
        tag, field_type, count, value_offset = struct.unpack_from(
            order + "HHII", content, entry_offset
        )
        fmt = f"{order}{count}" + {2: "B", 3: "H", 4: "I", 12: "d"}.get(field_type, "B")
        tags[tag] = struct.unpack_from(
            fmt, content, value_offset if struct.calcsize(fmt) > 4 else entry_offset + 8
        )
    return tags


def _decompress_lzw(data):
    bits = io.StringIO("".join(f"{byte:08b}" for byte in data))
    output = bytearray()
    code_width, code_table, previous = 9, {}, None
    while (code := int(bits.read(code_width), 2)) != 257:
        if code == 256:
            code_width = 9
            code_table = {byte: bytes([byte]) for byte in range(256)}
            previous = None
            continue
        entry = code_table.get(code) or previous + previous[:1]
        if previous:
            code_table[len(code_table) + 2] = previous + entry[:1]
        output += entry
        previous = entry
        code_width += len(code_table) + 2 in (511, 1023, 2047)
    return bytes(output)
