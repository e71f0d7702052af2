"""Split JSON files consisting of one object with a large array into chunks that can be parsed in parallel.

An arbitrary byte range of JSON cannot be parsed independently, since it may start inside a string or at any nesting
depth. The quote count and depth change are therefore computed per block, and cumulative sums per file give the parser
state at the start of each block. Each block then finds a split point: a comma between two array elements. The text
between consecutive split points becomes a standalone document once the enclosing brackets are restored.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from geoloom.runtime.staging import repartition_for_compute
from geoloom.runtime.tasks import Batches, map_batches
from geoloom.sources.files import open_file, read_exactly

# Lookup tables by byte value: the nesting depth change (outside strings), and whether the byte is structural.
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_STRUCTURAL_CHAR = np.array([byte in b'[]{},"' for byte in range(256)])

# How far to search back from a value for its member name. If the name is not found, the value is not split.
_LOOKBACK_BYTES = 256

_BLOCK_STATS_TYPE = pa.struct(
    dict.fromkeys(("quotes", "rise_outside", "rise_inside"), pa.int64())
)
_SPLIT_POINT_TYPE = pa.struct({"comma": pa.int64(), "opens_array": pa.bool_()})


def read_json_chunks(files: DataFrame, member: str, block_bytes: int) -> DataFrame:
    """Split the files in a directory listing into JSON documents of about `block_bytes` each.

    Returns `(path, start, content)` rows, where `start` gives the chunk order within a file. Each chunk holds
    consecutive objects from the top-level array `member`; objects are never split. A file is well-formed if all of its
    chunks are.
    """
    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.expr(
        f"explode(sequence(0L, greatest(n_bytes - 1, 0), {block_bytes})) AS start"
    )
    blocks = _map_byte_ranges(
        files.select("path", "file", "n_bytes", starts),
        _compute_block_stats,
        _BLOCK_STATS_TYPE,
        size=block_bytes,
    )

    blocks = blocks.withColumn(
        "in_string",
        F.coalesce(F.sum("found.quotes").over(preceding_window) % 2 == 1, F.lit(False)),
    )
    depth = F.sum(F.expr("IF(in_string, found.rise_inside, found.rise_outside)")).over(
        preceding_window
    )
    blocks = blocks.withColumn("depth", F.coalesce(depth, F.lit(0))).drop("found")
    blocks = _map_byte_ranges(
        blocks, _find_split_point, _SPLIT_POINT_TYPE, size=block_bytes, member=member
    )

    blocks = blocks.withColumn(
        "in_array", F.last("found.opens_array", ignorenulls=True).over(preceding_window)
    )
    split_point_expr = (
        "CASE WHEN start = 0 THEN 0 WHEN in_array THEN found.comma END AS start"
    )
    split_points = blocks.selectExpr("path", "file", "n_bytes", split_point_expr).where(
        "start IS NOT NULL"
    )
    spans = split_points.withColumn(
        "end", F.coalesce(F.lead("start").over(file_window), "n_bytes")
    )
    return _map_byte_ranges(spans, _read_chunk, pa.binary(), member=member).selectExpr(
        "path", "start", "found AS content"
    )


def _map_byte_ranges(
    ranges: DataFrame, read: Callable[..., object], kind: pa.DataType, **options: object
) -> DataFrame:
    """Repartition the byte ranges, apply `read` to each, and add the result as the `found` column."""
    task = functools.partial(
        _read_ranges, read=functools.partial(read, **options), kind=kind
    )
    schema = ranges.withColumn("found", F.lit(None).cast(from_arrow_type(kind))).schema
    return map_batches(repartition_for_compute(ranges, "path", "start"), task, schema)


def _read_ranges(
    batches: Batches, read: Callable[[pa.NativeFile, dict], object], kind: pa.DataType
) -> Batches:
    for batch in batches:
        for row_idx, row in enumerate(batch.to_pylist()):
            with open_file(batch["file"][row_idx]) as handle:
                yield batch.take([row_idx]).append_column(
                    "found", pa.array([read(handle, row)], kind)
                )


class _StructuralIndex(NamedTuple):
    """Index of a block's brackets, commas and unescaped quotes, with the running quote parity at each."""

    offsets: np.ndarray
    marks: np.ndarray
    quoted: np.ndarray

    @classmethod
    def of(cls, handle: pa.NativeFile, block: dict, size: int) -> _StructuralIndex:
        start = block["start"] - _is_escaped(handle, block["start"])
        text = read_exactly(
            handle, start, min(block["start"] + size, block["n_bytes"]) - start
        )
        data = np.frombuffer(
            text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
        )
        indices = np.flatnonzero(_IS_STRUCTURAL_CHAR[data])
        return cls(
            start + indices,
            data[indices],
            np.logical_xor.accumulate(data[indices] == ord('"')),
        )


def _is_escaped(handle: pa.NativeFile, offset: int) -> bool:
    """Return whether `offset` is immediately preceded by an odd number of backslashes."""
    run_start = offset
    while (preceding := _read_preceding_bytes(handle, run_start)).endswith(b"\\"):
        run_start -= len(preceding) - len(preceding.rstrip(b"\\"))
    return (offset - run_start) % 2 == 1


def _read_preceding_bytes(handle: pa.NativeFile, offset: int) -> bytes:
    return read_exactly(
        handle, max(offset - _LOOKBACK_BYTES, 0), min(offset, _LOOKBACK_BYTES)
    )


def _compute_block_stats(
    handle: pa.NativeFile, block: dict, size: int
) -> tuple[int, int, int]:
    """Return a block's quote count and its net depth change when starting outside and inside a string, respectively."""
    _, tokens, quoted = _StructuralIndex.of(handle, block, size)
    return (
        np.count_nonzero(tokens == ord('"')),
        _DEPTH_DELTAS[tokens[~quoted]].sum(),
        _DEPTH_DELTAS[tokens[quoted]].sum(),
    )


def _find_split_point(
    handle: pa.NativeFile, block: dict, size: int, member: str
) -> tuple[int | None, bool | None]:
    """Return a block's split point, and whether the last top-level member it opens is the `member` array.

    The split point is the offset of the first comma between objects of the member in which the block starts.
    """
    offsets, tokens, quoted = _StructuralIndex.of(handle, block, size)
    offsets = offsets[quoted == block["in_string"]]
    tokens = tokens[quoted == block["in_string"]]
    deltas = _DEPTH_DELTAS[tokens]
    depth_before = block["depth"] + np.cumsum(deltas) - deltas
    is_separator = (
        np.logical_and.accumulate(depth_before >= 2)
        & (depth_before == 2)
        & (tokens == ord(","))
    )
    comma_offsets = offsets[1:-1][
        (tokens[:-2] == ord("}")) & is_separator[1:-1] & (tokens[2:] == ord("{"))
    ]
    split_point = int(comma_offsets[0]) if len(comma_offsets) else None
    opens_array = None
    if len(open_offsets := offsets[(depth_before == 1) & (deltas == 1)]):
        member_pattern = rb'[{,]\s*"%b"\s*:\s*\[\Z' % re.escape(member.encode())
        opens_array = (
            re.search(
                member_pattern, _read_preceding_bytes(handle, int(open_offsets[-1]) + 1)
            )
            is not None
        )
    return split_point, opens_array


def _read_chunk(handle: pa.NativeFile, span: dict, member: str) -> bytes:
    text = read_exactly(handle, span["start"], span["end"] - span["start"])
    chunk = b'{"%b":[%b' % (member.encode(), text[1:]) if span["start"] else text
    return chunk + b"]}" if span["end"] < span["n_bytes"] else chunk
