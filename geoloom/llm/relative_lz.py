"""Deduplicate word sequences using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

A document's reference is the text of all documents with a smaller id, split into blocks. A seed index identifies every
block that may share a window with a passage of the document. The passage is shuffled to that block and greedily
factorized into the longest phrases found in the block's earlier documents. Long factors are duplicates. A duplicate can
also span two shorter factors, so windows crossing each factor boundary are checked too, which makes the result exact.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm import corpus
from geoloom.llm.anchors import MinimizerSampler
from geoloom.llm.passages import (
    Matcher,
    merge_spans,
    remove_spans,
    find_duplicate_spans,
)
from geoloom.llm.scratch import scratch_tables
from geoloom.llm.texts import (
    TextBatch,
    bounds_of,
    iter_text_chunks,
    ranges_to_mask,
    get_text_indices,
    pack,
    concat_ranges,
    window_hashes,
)
from geoloom.runtime.tasks import Batches, map_batches

MIN_WORDS = 50

# Number of words per reference block. A task indexes each block in memory.
BLOCK_WORDS = 500_000


def remove_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller id.

    Returns `(doc_id, size, n_removed, spans, text)` for every row: its word count, the number of words removed, the
    maximal removed spans, and the remaining words joined by single spaces. Sequences are matched against the original
    input, ignoring differences in whitespace.

    Null text has no words, texts shorter than `min_words` keep all their words, and long texts are parsed in full. Null
    ids sort last. Rows sharing an id, including duplicate rows, are not deduplicated against each other. Other columns
    are ignored, and empty input produces empty output.
    """
    matcher = Matcher(
        min_words, block_words, TextBatch.words, TextBatch.joined, _find_long_factors
    )
    task = functools.partial(
        _extract_seeds, anchors=MinimizerSampler(min_words, max(min_words // 4, 1))
    )
    seeds = map_batches(
        corpus.select_text_bytes(docs, corpus.doc_rank()),
        task,
        "rank bigint, start int, end int, seed bigint",
    )
    with scratch_tables(docs.sparkSession) as tables:
        seed_index = tables.store(seeds, "seeds")
        is_shared = (F.min("rank") < F.max("rank")).alias("is_shared")
        shared_seeds = tables.store(
            seed_index.groupBy("seed")
            .agg(is_shared)
            .filter("is_shared")
            .select("seed"),
            "shared",
        )
        candidates = seed_index.join(
            shared_seeds.hint("merge"), "seed", "semi"
        ).withColumn("seed", F.hash("seed"))
        spans = find_duplicate_spans(
            docs, tables.store(candidates, "candidates"), matcher
        )
    return remove_spans(docs, spans, matcher).withColumn(
        "text", F.col("text").cast("string")
    )


class ReferenceBlock:
    """A word-level suffix array over passages. Each passage ends in a unique sentinel that no match can cross."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, ranks: np.ndarray):
        passage_ids = np.arange(len(ranks))
        self.starts = bounds[:-1] + passage_ids
        self.ends = bounds[1:] + passage_ids
        size = self.ends[-1] + 1

        # Prefix doubling: two positions share an equivalence class in `_classes[j]` if their next 2 ** j symbols match.
        self._classes = [
            np.insert(symbols + len(ranks), bounds[1:], passage_ids).astype(np.int32)
        ]
        while (step := 1 << len(self._classes) - 1) < np.diff(bounds).max():
            pairs = self._classes[-1].astype(np.int64) * size + np.roll(
                self._classes[-1], -step
            )
            self._classes.append(
                np.unique(pairs, return_inverse=True)[1].astype(np.int32)
            )
        self._suffixes = np.argsort(self._classes[-1])
        self._slots = np.empty(size, np.int64)
        self._slots[self._suffixes] = np.arange(size)

        # Sparse table: `_earliest[j][i]` is the minimum document rank among the 2 ** j suffixes starting at slot i.
        dense_ranks = np.unique(ranks, return_inverse=True)[1].astype(np.int32)
        self._earliest = [np.repeat(dense_ranks, np.diff(bounds) + 1)[self._suffixes]]
        while (step := 1 << len(self._earliest) - 1) < len(self._earliest[-1]):
            self._earliest.append(
                np.minimum(self._earliest[-1][:-step], self._earliest[-1][step:])
            )

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return, for each start position, the length in words of the longest match in an earlier document.

        The best match is with the nearest suffix of an earlier document on either side in the suffix array.
        """
        low = self._slots[positions]
        high = low + 1
        query_ranks = self._earliest[0][low]
        for level, min_ranks in reversed(list(enumerate(self._earliest))):
            step = 1 << level
            low -= step * (
                (low >= step) & (min_ranks.take(low - step, mode="clip") >= query_ranks)
            )
            high += step * (
                (high < len(min_ranks))
                & (min_ranks.take(high, mode="clip") >= query_ranks)
            )
        left_lcp = self._common_prefix(positions, self._suffixes[low - 1]) * (low > 0)
        right_lcp = self._common_prefix(
            positions, self._suffixes.take(high, mode="clip")
        ) * (high < len(self._suffixes))
        return np.maximum(left_lcp, right_lcp)

    def factorise(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of all passages' greedy factors, in order. An unmatched word has length 0."""
        cursors = self.starts
        ends = self.ends
        factors = []
        while len(cursors):
            lengths = self.longest_match(cursors)
            factors.append((cursors, lengths))
            cursors = cursors + np.maximum(lengths, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        starts, lengths = map(np.concatenate, zip(*factors))
        order = np.argsort(starts)
        return starts[order], lengths[order]

    def _common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for level, classes in reversed(list(enumerate(self._classes))):
            length += (
                classes.take(a + length, mode="clip")
                == classes.take(b + length, mode="clip")
            ) << level
        return length


def _find_long_factors(
    passages: TextBatch, ranks: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = passages.words()
    word_bytes = passages.data[
        ranges_to_mask(words.starts, words.ends, len(passages.data))
    ]
    symbols = (
        pack(word_bytes, bounds_of(words.ends - words.starts))
        .dictionary_encode()
        .indices.to_numpy()
    )
    block = ReferenceBlock(symbols, words.bounds, ranks)
    starts, lengths = block.factorise()

    # Factors are maximal, so a match that starts inside one factor and extends past it must end within the next.
    n_candidates = np.minimum(lengths[:-1] - 1, lengths[:-1] + lengths[1:] - min_words)
    n_candidates[starts[:-1] + lengths[:-1] != starts[1:]] = 0
    candidate_starts = concat_ranges(starts[:-1] + 1, np.maximum(n_candidates, 0))
    starts = np.append(starts, candidate_starts)
    lengths = np.append(lengths, block.longest_match(candidate_starts))

    starts = starts[lengths >= min_words]
    lengths = lengths[lengths >= min_words]
    row_indices, starts, ends = merge_spans(
        get_text_indices(block.starts, starts), starts, starts + lengths
    )
    return (
        row_indices,
        starts - block.starts[row_indices],
        ends - block.starts[row_indices],
    )


def _extract_seeds(batches: Batches, anchors: MinimizerSampler) -> Batches:
    for rows, texts in iter_text_chunks(batches):
        words = texts.words()
        hashes = texts.fingerprints(words.starts, words.ends)
        seeds = window_hashes(hashes, anchors.seed)
        probes = (
            seeds
            if anchors.probe == anchors.seed
            else window_hashes(hashes, anchors.probe)
        )
        positions, starts, ends = anchors.choose(probes, words.bounds)
        row_indices = get_text_indices(words.bounds, positions)
        yield pa.record_batch(
            {
                "rank": rows["rank"].take(row_indices),
                "start": np.int32(starts - words.bounds[row_indices]),
                "end": np.int32(ends - words.bounds[row_indices]),
                "seed": seeds[positions].view(np.int64),
            }
        )
