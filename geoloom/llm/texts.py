"""Task-side NumPy utilities for storing text batches as byte arrays, splitting words and computing fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Temporary arrays are several times larger than the text; this chunk size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACE = 32


class Spans(NamedTuple):
    """Byte ranges in a batch. The spans of text i are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBatch(NamedTuple):
    """Text i is `data[bounds[i]:bounds[i + 1]]`. Eight bytes of zero padding allow a 64-bit read at any text offset."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        data, offsets = unpack(column, np.uint8)
        return cls(np.concatenate([data, np.zeros(8, np.uint8)]), offsets)

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBatch(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.bounds
        )

    def words(self) -> Spans:
        data = self.data[: self.bounds[-1]]
        in_word = (data != _SPACE) & (data - np.uint8(9) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return Spans(
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def joined(self, words: Spans) -> TextBatch:
        """Rebuild each text from the given words, separated by single spaces."""
        has_next = np.ones(len(words.starts) + 1, bool)
        has_next[words.bounds] = False
        has_next, data = has_next[1:], self.data.copy()
        data[words.ends[has_next]] = _SPACE
        ends = words.ends + has_next
        keep_mask = ranges_to_mask(words.starts, ends, len(data))
        keep_mask[-8:] = True
        return TextBatch(data[keep_mask], bounds_of(ends - words.starts)[words.bounds])

    def eights(self) -> np.ndarray:
        """Return a view of the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        blocks = self.eights()
        lengths = np.subtract(ends, starts, dtype=np.int64)
        hashes = mix64(
            (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        if len(long_idx := np.flatnonzero(lengths > 8)):
            extra_blocks = (lengths[long_idx] - 1) >> 3
            offsets = concat_ranges(np.ones_like(extra_blocks), extra_blocks) << 3
            remaining = np.repeat(lengths[long_idx], extra_blocks) - offsets
            values = (
                blocks[np.repeat(starts[long_idx], extra_blocks) + offsets]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[long_idx] += np.add.reduceat(
                mix64(values + remaining.view(np.uint64) * GOLDEN_RATIO_64),
                bounds_of(extra_blocks)[:-1],
            )
        return hashes

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Split batches at row boundaries into chunks with about `size` bytes of `text`."""
    for batch in batches:
        offsets = bounds_of(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(changes(offsets // size)), len(batch)]
        ):
            yield batch[start:end], TextBatch.of(batch["text"][start:end])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values[offsets[i]:offsets[i + 1]]` into row i of a binary column, which Spark transfers without parsing."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and offsets. The inverse of `pack`."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    for step in doubling_steps(width):
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
    return hashes


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to `width` items by repeatedly merging it with a shifted copy."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each `width`-item window that fits within one text, and the window count per text."""
    counts = np.maximum(np.diff(offsets) - (width - 1), 0)
    return concat_ranges(offsets[:-1], counts), counts


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_text_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = bounds_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is True within the ranges, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
