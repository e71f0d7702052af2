"""Executor-side computation of shingle sets, MinHash signatures and the odd sketches that compress them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from geoloom.llm.texts import (
    GOLDEN_RATIO_64,
    TextBatch,
    bounds_of,
    changes,
    mix64,
    concat_ranges,
    window_hashes,
)

# Prune a candidate pair only if its estimated similarity is this many standard deviations below the threshold.
_SAFETY_MARGIN = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicates: texts whose `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    With 32 bands of 5 samples, the probability that a pair shares no band is about 3e-6 at a similarity of exactly 0.8,
    and below 1e-8 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_samples: int = 5
    sketch_words: int = 8

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def most_odd_bits(self) -> int:
        """The maximum Hamming distance between two sketches at which their shingle sets are still compared."""
        min_similarity = self.threshold - _SAFETY_MARGIN * math.sqrt(
            self.threshold * (1 - self.threshold) / self.samples
        )
        return max(
            distance
            for distance in range(32 * self.sketch_words)
            if self.estimate(distance) >= min_similarity
        )

    def estimate(self, distance: int) -> float:
        """Estimate Jaccard similarity from the Hamming distance of two sketches (Mitzenmacher, Pagh and Pham, 2014)."""
        num_bits = 64 * self.sketch_words
        return (
            max(
                1
                + num_bits / (4 * self.samples) * math.log(1 - 2 * distance / num_bits),
                0,
            )
            if 2 * distance < num_bits
            else 0
        )

    def is_near(self, intersection_size, total_size):
        """Check the Jaccard threshold, where `total_size` is the sum of both set sizes. Accepts arrays or Columns."""
        ratio = Fraction(str(self.threshold))
        return (
            intersection_size * ratio.denominator
            >= (total_size - intersection_size) * ratio.numerator
        )

    def shingles(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingles and their offsets. A short, non-empty text yields one."""
        texts = texts.lowered()
        words = texts.words()
        lengths = np.diff(words.bounds)
        padding = self.shingle_words - 1
        padded = np.insert(
            texts.fingerprints(words.starts, words.ends),
            np.repeat(words.bounds[1:], padding),
            0,
        )
        counts = np.maximum(lengths - padding, lengths > 0)
        starts = concat_ranges(
            words.bounds[:-1] + padding * np.arange(len(lengths)), counts
        )
        shingles = window_hashes(padded, self.shingle_words)[starts]
        bounds = bounds_of(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = changes(shingles)
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        return shingles[is_first_occurrence], bounds_of(is_first_occurrence)[bounds]

    def sample(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature by hashing each permutation's id with its minimum value over the set."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = mix64(permutation_ids * GOLDEN_RATIO_64).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.zeros((self.samples, len(bounds) - 1), np.uint64)
        non_empty_idx = np.flatnonzero(np.diff(bounds))
        values = shingles.astype(np.uint32)
        starts = bounds[non_empty_idx]
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_hashes, multipliers):
            row[non_empty_idx] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(
            np.ascontiguousarray(min_hashes.T) | permutation_ids << np.uint64(32)
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        return (
            signatures.reshape(-1, self.bands, self.band_samples)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build an odd sketch per signature. Each sample flips one bit, so shared samples cancel out under XOR."""
        num_bits = 64 * self.sketch_words
        bit_positions = (signatures % np.uint64(num_bits)).view(
            np.int64
        ) + num_bits * np.arange(len(signatures))[:, None]
        parity = (
            np.bincount(bit_positions.ravel(), minlength=num_bits * len(signatures)) & 1
        )
        return np.packbits(parity).view(np.int64).reshape(-1, self.sketch_words)
