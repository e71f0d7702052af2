"""Executor-side sampling of anchor positions in texts, such that identical windows select the same anchor."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from geoloom.llm.texts import changes, ranges_to_mask, doubling_steps

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_NO_MINIMIZER = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class MinimizerSampler:
    """Mod-minimizer sampling (Groot Koerkamp and Pibiri, 2024).

    Each window of `window` items selects, by content alone, the start of one of its k-mers (k = `seed`) as its anchor.
    Identical windows therefore have identical seeds at their anchors, and adjacent windows usually share an anchor.
    """

    window: int
    seed: int

    @property
    def choices(self) -> int:
        return self.window - self.seed + 1

    @property
    def probe(self) -> int:
        """The t-mer length: the number of items, starting at a position, that its hash may depend on."""
        return min(self.seed, 4 + (self.seed - 4) % self.choices)

    def choose(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor in the texts delimited by `bounds`, and the start and end of the windows selecting it."""
        num_windows = bounds[-1] - self.window + 1
        if num_windows <= 0:
            return (np.empty(0, np.int64),) * 3
        num_tmers = bounds[-1] - self.probe + 1
        min_hashes = hashes[:num_tmers] & _HIGH_32_BITS_MASK | np.arange(
            num_tmers, dtype=np.uint64
        )
        for step in doubling_steps(self.window - self.probe + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

        anchors = min_hashes.astype(np.uint32)
        num_candidates = np.uint32(self.choices)
        anchors -= (
            (anchors - np.arange(num_windows, dtype=np.uint32))
            // num_candidates
            * num_candidates
        )
        within_text = ranges_to_mask(
            bounds[:-1],
            np.maximum(bounds[1:] - self.window + 1, bounds[:-1]),
            bounds[-1],
        )[:num_windows]
        anchors[~within_text] = _NO_MINIMIZER
        starts = np.flatnonzero(changes(anchors))
        ends = np.append(starts[1:], num_windows) + self.window - 1
        is_valid = within_text[starts]
        return (
            anchors[starts[is_valid]].astype(np.int64),
            starts[is_valid],
            ends[is_valid],
        )
