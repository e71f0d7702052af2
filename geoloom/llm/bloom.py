"""Executor-side log-frequency Bloom filter (Talbot and Osborne, 2007).

A key with count c is inserted once per binary digit of c, as the events (key, 1), (key, 2) and so on. A lookup probes
these events until one is missing. It never underestimates the bit length of the count and rarely overestimates it.

The four bits of an event share one 64-bit word, and the events of a key occupy consecutive words (Putze, Sanders and
Singler, 2007), so a lookup costs about one cache miss regardless of the filter size.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from geoloom.llm.texts import GOLDEN_RATIO_64, mix64, concat_ranges

# Gives a false positive rate of about 1.5% per event.
BITS_PER_EVENT = 11

_MAX_COUNT_BITS = 63
_HALF_KEY_BITS = np.uint64(32)

# Estimated count for each bit length: the geometric mean of the smallest and largest counts of that length.
_COUNT_ESTIMATES = np.array(
    [
        0,
        *(
            math.sqrt(2 ** (bit_length - 1) * (2**bit_length - 1))
            for bit_length in range(1, _MAX_COUNT_BITS + 1)
        ),
    ]
)

# Lookup table from 12 hash bits to a mask of two bit positions in a word.
_TWO_BIT_MASKS = np.array(
    [1 << first | 1 << second for first in range(64) for second in range(64)], np.uint64
)


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition the 64-bit key space into equal shards, so sorted keys are also sorted by shard id."""
    return ((keys >> _HALF_KEY_BITS) * np.uint64(shards) >> _HALF_KEY_BITS).view(
        np.int64
    )


class LogFrequencyFilter(NamedTuple):
    """Concatenated per-shard filters, where shard i occupies the words `bits[bounds[i]:bounds[i + 1]]`."""

    bits: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> LogFrequencyFilter:
        """Build a single-shard filter sized for the given keys and counts."""
        bit_lengths = np.frexp(counts)[1].astype(np.int64)
        num_words = math.ceil(bit_lengths.sum() * BITS_PER_EVENT / 64) + 1
        bits = np.zeros(num_words + _MAX_COUNT_BITS, np.uint64)
        slots = concat_ranges(_initial_slots(keys, np.uint64(num_words)), bit_lengths)
        np.bitwise_or.at(
            bits,
            slots,
            _compute_bit_masks(
                np.repeat(keys, bit_lengths),
                concat_ranges(np.zeros_like(bit_lengths), bit_lengths),
            ),
        )
        return cls(bits, np.array([0, len(bits)]))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the quantized count of each key."""
        shard_ids = get_shard_ids(keys, len(self.bounds) - 1)
        shard_sizes = (np.diff(self.bounds) - _MAX_COUNT_BITS).view(np.uint64)
        slots = self.bounds[shard_ids] + _initial_slots(keys, shard_sizes[shard_ids])
        bit_lengths = np.zeros(len(keys), np.uint8)
        active_idx = np.arange(len(keys))
        for event_idx in range(_MAX_COUNT_BITS):
            masks = _compute_bit_masks(keys[active_idx], np.array([event_idx]))
            active_idx = active_idx[
                self.bits[slots[active_idx] + event_idx] & masks == masks
            ]
            if not len(active_idx):
                break
            bit_lengths[active_idx] = event_idx + 1
        return _COUNT_ESTIMATES[bit_lengths]


def _initial_slots(keys: np.ndarray, shard_sizes: np.ndarray) -> np.ndarray:
    """Compute each key's first slot from its low 32 bits, since keys in the same shard have similar high bits."""
    return (keys.astype(np.uint32) * shard_sizes >> _HALF_KEY_BITS).view(np.int64)


def _compute_bit_masks(keys: np.ndarray, event_idx: np.ndarray) -> np.ndarray:
    hashes = mix64(keys + event_idx.view(np.uint64) * GOLDEN_RATIO_64).view(np.int64)
    return _TWO_BIT_MASKS[hashes & 4095] | _TWO_BIT_MASKS[hashes >> 12 & 4095]
