"""Shapefile reader that decodes record ranges on the executors."""

from __future__ import annotations

import codecs
import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.functions.arrays import (
    GeometryArray,
    expand_counts,
    counts_to_offsets,
    orientation,
    unaligned_view,
)
from geoloom.functions.geometry import GEOMETRY, LINESTRING, MULTIPOINT, POINT, POLYGON
from geoloom.runtime.staging import repartition_for_compute, stage
from geoloom.runtime.tasks import Batches, batch_function, map_batches
from geoloom.sources.files import has_inline_content, open_file, read_exactly

SUFFIXES = (".shp", ".shx", ".dbf", ".cpg")

_HEADER_BYTES, _INDEX_ENTRY_BYTES = 100, 8
_RECORDS_PER_READ = 20_000
_RECORD_SCHEMA = (
    f"path string, record_no int, geometry {GEOMETRY}, attributes map<string, string>"
)

# Geometry kind indexed by the shape type's last digit, which Z and M types share with their 2-D type. 0 is a null shape.
_KIND_OF_SHAPE_TYPE = np.array(
    [0, POINT, 0, LINESTRING, 0, POLYGON, 0, 0, MULTIPOINT, 0]
)


class _DbfField(NamedTuple):
    name: str
    spark_type: str
    start: int
    width: int


def read_shapefiles(files: DataFrame, expected_fields: Sequence[str] = ()) -> DataFrame:
    """Return one `(path, record_no, status, properties, geometry)` row per record not marked as deleted.

    `files` must list the files for all `SUFFIXES`. `properties` contains the fields declared in the .dbf headers, plus
    nulls for any undeclared `expected_fields`. Text is decoded with the .cpg encoding and trimmed; blanks become null.
    An incomplete or truncated shapefile produces a single row with status 'unreadable' instead of 'ok'.
    """
    file_aggs = [
        F.expr(f"first(file) FILTER (WHERE endswith(path, '{suffix}')) AS {suffix[1:]}")
        for suffix in SUFFIXES
    ]
    record_count_sql = f"(max(IF(endswith(path, '.shx'), n_bytes, NULL)) - {_HEADER_BYTES}) div {_INDEX_ENTRY_BYTES} AS records"
    grouped_df = files.groupBy(F.expr("left(path, length(path) - 4) AS stem")).agg(
        *file_aggs, F.expr(record_count_sql)
    )
    with_fields_df = grouped_df.filter("shp IS NOT NULL").withColumn(
        "fields", _declared_fields("dbf")
    )
    staged = stage(with_fields_df, layouts=F.collect_set("fields"))
    field_types = _merge_types(staged.metrics["layouts"])
    field_types |= {
        name: "string"
        for name in expected_fields
        if name.lower() not in map(str.lower, field_types)
    }

    ranges_df = staged.frame.selectExpr(
        "* EXCEPT (fields)", "0L AS start", "records AS stop"
    )
    if not has_inline_content(files):
        starts = F.expr(
            f"explode(sequence(0, greatest(records - 1, 0), {_RECORDS_PER_READ}))"
        )
        stop = F.expr(f"least(start + {_RECORDS_PER_READ}, stop)")
        ranges_df = repartition_for_compute(
            ranges_df.withColumn("start", starts).withColumn("stop", stop),
            "stem",
            "start",
        )
    properties = F.struct(
        *(
            _cast_attribute(F.col("attributes")[name], dtype).alias(name)
            for name, dtype in field_types.items()
        )
    )
    status = F.expr("IF(record_no IS NULL, 'unreadable', 'ok') AS status")
    decoded_df = map_batches(ranges_df, _read_ranges, _RECORD_SCHEMA)
    return decoded_df.select(
        "path", "record_no", status, properties.alias("properties"), "geometry"
    )


def _cast_attribute(text: Column, spark_type: str) -> Column:
    return (
        F.try_to_date(text, "yyyyMMdd")
        if spark_type == "date"
        else text.try_cast(spark_type)
    )


def _merge_types(schemas: list) -> dict[str, str]:
    """Merge .dbf schemas, widening conflicting column types to double if all are numeric and to string otherwise."""
    field_types = {}
    for name, dtype in (field for schema in sorted(schemas) for field in schema):
        seen_types = {dtype, field_types.get(name, dtype)}
        field_types[name] = (
            dtype
            if len(seen_types) == 1
            else "double" if seen_types == {"bigint", "double"} else "string"
        )
    return field_types


@batch_function("array<array<string>>")
def _declared_fields(tables: pa.Array) -> pa.Array:
    def read_schema(table: pa.StructScalar) -> list | None:
        try:
            with open_file(table) as dbf:
                return [field[:2] for field in _read_dbf_layout(dbf)[0]]
        except ValueError:
            return None

    return pa.array(
        [read_schema(table) if table.is_valid else None for table in tables],
        pa.list_(pa.list_(pa.string())),
    )


def _read_ranges(batches: Batches) -> Batches:
    for files in (row for batch in batches for row in batch.to_struct_array()):
        path = f"{files['stem']}.shp"
        start = files["start"].as_py()
        stop = files["stop"].as_py()
        if not _is_complete(files):
            null_geometry = GeometryArray.of_rings(
                np.zeros(1, np.int8), np.zeros(1, np.int64), np.empty(0), np.empty(0)
            )
            yield _build_record_batch(
                path,
                pa.nulls(1, pa.int32()),
                null_geometry,
                pa.nulls(1, pa.map_(pa.string(), pa.string())),
            )
            continue
        with open_file(files["shp"]) as shp, open_file(files["shx"]) as shx, open_file(
            files["dbf"]
        ) as dbf:
            for first_record in range(start, stop, _RECORDS_PER_READ):
                count = min(stop - first_record, _RECORDS_PER_READ)
                is_active, attributes = _read_attributes(
                    dbf, first_record, count, _resolve_encoding(files["cpg"])
                )
                record_numbers = pa.array(
                    first_record + 1 + np.arange(count), pa.int32()
                )
                yield _build_record_batch(
                    path,
                    record_numbers,
                    _read_shapes(shp, shx, first_record, count),
                    attributes,
                ).filter(is_active)


def _build_record_batch(
    path: str, record_numbers: pa.Array, geoms: GeometryArray, attributes: pa.Array
) -> pa.RecordBatch:
    columns = [
        pa.repeat(path, len(record_numbers)),
        record_numbers,
        geoms.to_arrow(),
        attributes,
    ]
    return pa.record_batch(columns, ["path", "record_no", "geometry", "attributes"])


def _is_complete(files: pa.StructScalar) -> bool:
    """Check that the .shp, .shx and .dbf files are present and at least as long as the headers declare."""
    if not (files["shx"].is_valid and files["dbf"].is_valid):
        return False
    try:
        with open_file(files["shp"]) as shp, open_file(files["shx"]) as shx, open_file(
            files["dbf"]
        ) as dbf:
            _, header_bytes, record_bytes = _read_dbf_layout(dbf)
            has_valid_sizes = all(
                handle.size() >= 2 * int.from_bytes(read_exactly(handle, 24, 4), "big")
                for handle in (shp, shx)
            )
            return (
                has_valid_sizes
                and dbf.size() >= header_bytes + files["records"].as_py() * record_bytes
            )
    except ValueError:
        return False


def _resolve_encoding(cpg: pa.StructScalar) -> str:
    """Return the encoding declared in the .cpg file, falling back to the format's default of Latin-1."""
    if cpg.is_valid:
        with open_file(cpg) as handle:
            name = handle.read().decode("ascii", "ignore").strip()
        for candidate in (
            name,
            f"cp{name.removeprefix('ANSI ')}",
            f"iso8859-{name.removeprefix('8859')}",
        ):
            try:
                return codecs.lookup(candidate).name
            except LookupError:
                continue
    return "latin-1"


def _read_dbf_layout(dbf: pa.NativeFile) -> tuple[list[_DbfField], int, int]:
    """Return a dBASE table's fields, header size and record size."""
    header_bytes, record_bytes = struct.unpack("<HH", read_exactly(dbf, 8, 4))
    header = read_exactly(dbf, 0, header_bytes)
    fields, start = [], 1
    for offset in range(32, header_bytes - 32, 32):
        if header[offset] == 0x0D:
            break
        name, type_code, width, decimals = struct.unpack_from(
            "<11sc4xBB", header, offset
        )
        spark_types = {
            b"N": "double" if decimals else "bigint",
            b"F": "double",
            b"L": "boolean",
            b"D": "date",
        }
        fields.append(
            _DbfField(
                name.split(b"\0")[0].decode("latin-1"),
                spark_types.get(type_code, "string"),
                start,
                width,
            )
        )
        start += width
    return fields, header_bytes, record_bytes


def _read_attributes(
    dbf: pa.NativeFile, first_record: int, count: int, encoding: str
) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of non-deleted records and, for each record, a map of field name to string value."""
    fields, header_bytes, record_bytes = _read_dbf_layout(dbf)
    data = read_exactly(
        dbf, header_bytes + first_record * record_bytes, count * record_bytes
    )
    records = (
        data[offset : offset + record_bytes]
        for offset in range(0, len(data), record_bytes)
    )
    raw_values = (
        record[field.start : field.start + field.width]
        for record in records
        for field in fields
    )
    values = pa.array(
        [raw.strip(b" \0").decode(encoding, "replace") or None for raw in raw_values],
        pa.string(),
    )
    names = pa.array([field.name for field in fields] * count, pa.string())
    offsets = pa.array(np.arange(count + 1) * len(fields), pa.int32())
    return np.frombuffer(data, np.uint8)[::record_bytes] != ord(
        "*"
    ), pa.MapArray.from_arrays(offsets, names, values)


def _read_shapes(
    shp: pa.NativeFile, shx: pa.NativeFile, first_record: int, count: int
) -> GeometryArray:
    index_entries = read_exactly(
        shx,
        _HEADER_BYTES + first_record * _INDEX_ENTRY_BYTES,
        count * _INDEX_ENTRY_BYTES,
    )
    offset, size = (
        2 * np.frombuffer(index_entries, ">u4").astype(np.int64).reshape(-1, 2).T
    )
    data = read_exactly(
        shp, offset.min(), (offset + 8 + size).max() - offset.min()
    ) + bytes(48)
    integers = unaligned_view(data, "<i4")
    doubles = unaligned_view(data, "<f8")

    # The shape type is followed by a point; a bbox and point count; or a bbox, ring and point counts, and ring starts.
    content_offset = offset - offset.min() + 8
    kind = _KIND_OF_SHAPE_TYPE[integers[content_offset] % 10] * (
        integers[content_offset] < 30
    )
    has_rings = (kind == LINESTRING) | (kind == POLYGON)
    ring_counts = np.select(
        [kind == 0, kind == POINT], [0, 1], integers[content_offset + 36]
    )
    points_offset = content_offset + np.select(
        [has_rings, kind == MULTIPOINT], [44 + 4 * ring_counts, 40], 4
    )
    record_idx, ring_pos = expand_counts(ring_counts)
    ring_entry_offset = content_offset[record_idx] + 44 + 4 * ring_pos
    start = np.where(has_rings[record_idx], integers[ring_entry_offset], ring_pos)
    stop = np.where(
        ring_pos + 1 < ring_counts[record_idx],
        integers[ring_entry_offset + 4],
        integers[content_offset[record_idx] + 40],
    )
    ring_sizes = np.where(has_rings[record_idx], stop - start, 1)
    ring_idx, vertex_pos = expand_counts(ring_sizes)
    vertex_offset = (points_offset[record_idx] + 16 * start)[ring_idx] + 16 * vertex_pos
    x = doubles[vertex_offset]
    y = doubles[vertex_offset + 8]

    shell_idx = _assign_rings_to_shells(
        record_idx, kind[record_idx] == POLYGON, ring_sizes, x, y
    )
    is_shell = shell_idx == np.arange(len(shell_idx))
    order = np.lexsort((~is_shell, shell_idx))
    sorted_ring_idx, vertex_pos = expand_counts(ring_sizes[order])
    vertex_idx = counts_to_offsets(ring_sizes)[order][sorted_ring_idx] + vertex_pos
    member_counts = np.bincount(record_idx[is_shell], minlength=count)
    kind = kind + 3 * (has_rings & (member_counts > 1))
    return GeometryArray(
        kind,
        member_counts,
        np.bincount(shell_idx, minlength=len(shell_idx))[is_shell],
        ring_sizes[order],
        x[vertex_idx],
        y[vertex_idx],
    )


def _assign_rings_to_shells(
    record_idx, is_polygon_ring, ring_sizes, x, y
) -> np.ndarray:
    """Map each counter-clockwise ring (hole) to its smallest enclosing clockwise ring, and any other ring to itself."""
    offsets, (ring_idx, _) = counts_to_offsets(ring_sizes), expand_counts(ring_sizes)
    dx = x - x[offsets[ring_idx]]
    dy = y - y[offsets[ring_idx]]
    signed_area = np.bincount(
        ring_idx[1:], dx[:-1] * dy[1:] - dx[1:] * dy[:-1], minlength=len(ring_sizes)
    )

    def contains_ring(outer: int, inner: int) -> bool:
        xs = x[offsets[outer] : offsets[outer + 1]]
        ys = y[offsets[outer] : offsets[outer + 1]]
        for vertex_idx in range(offsets[inner], offsets[inner + 1]):
            px = np.full(len(xs) - 1, x[vertex_idx])
            py = np.full(len(xs) - 1, y[vertex_idx])
            side = orientation(xs[:-1], ys[:-1], xs[1:], ys[1:], px, py)
            on_edge = (
                (side == 0)
                & ((xs[:-1] - px) * (xs[1:] - px) <= 0)
                & ((ys[:-1] - py) * (ys[1:] - py) <= 0)
            )
            if not on_edge.any():
                return bool(
                    (((ys[:-1] > py) != (ys[1:] > py)) & (side * np.diff(ys) > 0)).sum()
                    % 2
                )
        return True

    shell_idx = np.arange(len(ring_sizes))
    for hole in np.flatnonzero(is_polygon_ring & (signed_area > 0)):
        record_rings = np.arange(
            *np.searchsorted(record_idx, [record_idx[hole], record_idx[hole] + 1])
        )
        shells_by_area = sorted(
            record_rings[-signed_area[record_rings] > signed_area[hole]],
            key=lambda outer: -signed_area[outer],
        )
        shell_idx[hole] = next(
            (outer for outer in shells_by_area if contains_ring(outer, hole)), hole
        )
    return shell_idx
