"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Each text is tokenized into ASCII-lowercased words followed by an end token. Every n-gram in the training texts is
counted, keyed by a 64-bit fingerprint. Token probabilities interpolate the filter's relative frequencies across n-gram
orders (Jelinek and Mercer, 1980). Exact token counts are stored alongside the filter as a unigram baseline.

The model is built in shards and broadcast if its measured size is within the limit. For larger models, lookup requests
are shuffled to the shards instead. Both strategies produce the same scores.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm import corpus
from geoloom.llm.bloom import LogFrequencyFilter, get_shard_ids
from geoloom.llm.scratch import MATERIALIZE_CONF
from geoloom.llm.texts import (
    GOLDEN_RATIO_64,
    TextBatch,
    bounds_of,
    changes,
    iter_text_chunks,
    mix64,
    pack,
    concat_ranges,
    unpack,
)
from geoloom.runtime.settings import Setting, session_defaults
from geoloom.runtime.staging import StagedFrame, checkpoint, stage
from geoloom.runtime.tasks import Batches, map_batches

# Maximum model size to broadcast. Each Python worker holds a copy.
MODEL_BROADCAST_BYTES = Setting("spark.geoloom.modelBroadcastBytes", 256 << 20)

# A shard is sized for the n-grams of one order in this many bytes of text, which one task counts in memory.
SHARD_BYTES = 8 << 20

_COUNT_CHUNK_BYTES = 4 << 20
_FOLD_BYTES = 32 << 20
_SCORE_CHUNK_BYTES = 2 << 20

# Fingerprint of the end token, which is also prepended to each text as the context for its first word.
_END_TOKEN_HASH = GOLDEN_RATIO_64

_COUNTS_SCHEMA = "shard int, order int, keys binary, counts binary"
_SHARDS_SCHEMA = "shard int, n_tokens bigint, bits binary, words binary, counts binary"
_LOOKUP_REQUESTS_SCHEMA = "shard int, chunk bigint, order int, keys binary"
_LOOKUP_RESULTS_SCHEMA = (
    "chunk bigint, order int, shard int, estimates binary, counts binary"
)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class _Smoothing(NamedTuple):
    order: int
    n_tokens: int
    n_words: int
    pseudo_count: float
    weight: float

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + self.pseudo_count) / (
            self.n_tokens + self.pseudo_count * (self.n_words + 1)
        )


class _NgramCounts(NamedTuple):
    """Counts for one shard or the whole model: the Bloom filter, and the sorted `words` with their exact `counts`."""

    filter: LogFrequencyFilter
    words: np.ndarray
    counts: np.ndarray

    def exact(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[indices] == keys, self.counts[indices], 0).astype(
            np.int64
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A trained n-gram model of the given `order`, stored as a table of `shards`."""

    order: int
    shards: StagedFrame

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 2, shard_bytes: int = SHARD_BYTES
    ) -> BloomLanguageModel:
        """Count n-grams up to `order` in all rows, including duplicates. Null or empty text counts as one end token."""
        spark = docs.sparkSession
        num_shards = max(math.ceil(order * corpus.total_bytes(docs) / shard_bytes), 1)
        counts_df = map_batches(
            corpus.select_text_bytes(docs),
            functools.partial(_count_ngrams, order=order, shards=num_shards),
            _COUNTS_SCHEMA,
        )
        empty_shards_df = spark.range(num_shards).selectExpr(
            "int(id)", "1", "X''", "X''"
        )
        shards_df = (
            counts_df.union(empty_shards_df)
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARDS_SCHEMA)
        )
        totals = {
            "n_tokens": F.sum("n_tokens"),
            "n_words": F.expr("sum(octet_length(words) div 8)"),
        }
        with session_defaults(spark, MATERIALIZE_CONF):
            return cls(order, stage(shards_df, **totals))

    @property
    def n_tokens(self) -> int:
        return self.shards.metrics["n_tokens"]

    def score(
        self, docs: DataFrame, weight: float = 0.2, pseudo_count: float = 0.1
    ) -> DataFrame:
        """Return `(doc_id, n_tokens, n_known, base_score, score)` for every row, with scores as log10 probabilities.

        `base_score` uses exact unigram counts with additive smoothing (`pseudo_count`) and one out-of-vocabulary entry.
        `score` interpolates each higher order whose context was seen, using the given `weight`.

        Null or empty text counts as one end token, and long texts are not truncated. An empty model scores 0. Null and
        duplicate ids pass through unchanged, other columns are ignored, and empty input produces empty output.
        """
        smoothing = _Smoothing(
            self.order,
            self.n_tokens,
            self.shards.metrics["n_words"],
            pseudo_count,
            weight,
        )
        texts_df = corpus.select_text_bytes(docs, corpus.doc_id())
        if self.shards.size <= MODEL_BROADCAST_BYTES.value(docs.sparkSession):
            return self._score_by_broadcast(texts_df, smoothing)
        return self._score_by_shuffle(texts_df, smoothing)

    def _score_by_broadcast(
        self, texts_df: DataFrame, smoothing: _Smoothing
    ) -> DataFrame:
        """Score with a broadcast model, checkpointing the result so the broadcast can be destroyed."""
        model = texts_df.sparkSession.sparkContext.broadcast(self._gather())
        try:
            with session_defaults(texts_df.sparkSession, MATERIALIZE_CONF):
                score_batches = functools.partial(
                    _score_with_broadcast, model=model, smoothing=smoothing
                )
                return checkpoint(map_batches(texts_df, score_batches, _SCORES_SCHEMA))
        finally:
            model.destroy()

    def _score_by_shuffle(
        self, texts_df: DataFrame, smoothing: _Smoothing
    ) -> DataFrame:
        chunked_df = checkpoint(
            map_batches(
                texts_df, _assign_chunk_ids, "doc_id bigint, text binary, chunk bigint"
            )
        )
        order, num_shards = self.order, self.shards.rows
        requests_df = chunked_df.groupBy("chunk").applyInArrow(
            lambda rows: _build_lookup_requests(rows, order, num_shards),
            _LOOKUP_REQUESTS_SCHEMA,
        )
        # A shard row has a null chunk, so it sorts before its lookup requests, which can then be streamed against it.
        combined_df = requests_df.unionByName(
            self.shards.frame, allowMissingColumns=True
        )
        lookups_df = map_batches(
            combined_df.repartition("shard").sortWithinPartitions("shard", "chunk"),
            _look_up_counts,
            _LOOKUP_RESULTS_SCHEMA,
        )
        cogrouped = chunked_df.groupBy("chunk").cogroup(lookups_df.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda rows, lookups: _score_from_lookups(rows, lookups, smoothing),
            _SCORES_SCHEMA,
        )

    def _gather(self) -> _NgramCounts:
        """Collect the shards into preallocated arrays on the driver, one partition at a time."""
        sizes_df = self.shards.frame.selectExpr(
            "shard", "octet_length(bits) div 8", "octet_length(words) div 8"
        )
        _, bit_bounds, word_bounds = map(
            bounds_of, np.array(sorted(sizes_df.collect())).T
        )
        bits = np.empty(bit_bounds[-1], np.uint64)
        words = np.empty(word_bounds[-1], np.uint64)
        counts = np.empty(len(words), np.min_scalar_type(self.n_tokens))
        for row in self.shards.frame.toLocalIterator():
            bits[slice(*bit_bounds[row.shard : row.shard + 2])] = np.frombuffer(
                row.bits, np.uint64
            )
            shard_slice = slice(*word_bounds[row.shard : row.shard + 2])
            words[shard_slice], counts[shard_slice] = np.frombuffer(
                row.words, np.uint64
            ), np.frombuffer(row.counts, np.int64)
        return _NgramCounts(LogFrequencyFilter(bits, bit_bounds), words, counts)


class _Ngrams(NamedTuple):
    """N-grams of texts padded with an end token on each side. `keys[n - 1][i]` is the n-gram ending at position i."""

    keys: list[np.ndarray]
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, order: int) -> _Ngrams:
        texts = texts.lowered()
        words = texts.words()
        keys = [
            np.insert(
                texts.fingerprints(words.starts, words.ends),
                np.repeat(words.bounds, 2)[1:-1],
                _END_TOKEN_HASH,
            )
        ]
        while len(keys) < order:
            keys.append(mix64(np.roll(keys[-1], 1) * GOLDEN_RATIO_64 + keys[0]))
        lengths = np.diff(words.bounds) + 2
        return cls(
            keys, concat_ranges(np.zeros_like(lengths), lengths), bounds_of(lengths)
        )

    def whole(self, order: int) -> np.ndarray:
        """Return a mask of the positions where an n-gram of this order does not cross a text boundary."""
        return self.places >= order - 1


def _split_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of the sorted `keys` and the offsets that delimit each shard's keys."""
    shard_ids = get_shard_ids(keys, shards)
    starts = np.flatnonzero(changes(shard_ids))
    return shard_ids[starts].astype(np.int32), np.append(starts, len(keys))


def _count_ngrams(batches: Batches, order: int, shards: int) -> Batches:
    for _, texts in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
        ngrams = _Ngrams.of(texts, order)
        for n, keys in enumerate(ngrams.keys, 1):
            keys, counts = np.unique(keys[ngrams.whole(max(n, 2))], return_counts=True)
            shard_ids, bounds = _split_by_shard(keys, shards)
            packed = {
                "keys": pack(keys, bounds),
                "counts": pack(counts.astype(np.uint32), bounds),
            }
            yield pa.record_batch(
                {"shard": shard_ids, "order": np.full_like(shard_ids, n), **packed}
            )


def _build_shard(partials: Batches) -> Batches:
    """Build one shard, merging partial counts incrementally because a frequent word gets one from every chunk."""
    unigrams = higher_order_ngrams = np.empty(0, np.uint64), np.empty(0, np.int64)
    for partial in _tables(partials, _FOLD_BYTES):
        shard_id = partial["shard"][0]
        is_unigram = partial["order"].to_numpy() == 1
        unigrams = _merge_counts(*unigrams, partial.filter(is_unigram))
        higher_order_ngrams = _merge_counts(
            *higher_order_ngrams, partial.filter(~is_unigram)
        )
    bloom_filter, (words, counts) = (
        LogFrequencyFilter.build(*map(np.append, unigrams, higher_order_ngrams)),
        unigrams,
    )
    arrays = {"bits": bloom_filter.bits, "words": words, "counts": counts}
    packed = {name: pack(values, [0, len(values)]) for name, values in arrays.items()}
    yield pa.record_batch(
        {"shard": pa.repeat(shard_id, 1), "n_tokens": [counts.sum()], **packed}
    )


def _tables(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of roughly `size` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    yield pa.Table.from_batches(buffer)


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, partial: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(
        np.append(keys, unpack(partial["keys"], np.uint64)[0]), return_inverse=True
    )
    counts = np.append(counts, unpack(partial["counts"], np.uint32)[0])
    return keys, np.bincount(inverse, counts, len(keys)).astype(np.int64)


def _deduplicate_ngram_keys(ngrams: _Ngrams) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the sorted unique lookup keys and inverse indices of the complete n-grams of each order."""
    return [
        np.unique(keys[ngrams.whole(n)], return_inverse=True)
        for n, keys in enumerate(ngrams.keys, 1)
    ]


def _score_with_broadcast(
    batches: Batches, model: Broadcast, smoothing: _Smoothing
) -> Batches:
    for rows, texts in iter_text_chunks(batches, _SCORE_CHUNK_BYTES):
        ngrams = _Ngrams.of(texts, smoothing.order)
        unique_ngrams = _deduplicate_ngram_keys(ngrams)
        estimates = [
            model.value.filter.counts(keys)[inverse] for keys, inverse in unique_ngrams
        ]
        exact_counts = model.value.exact(unique_ngrams[0][0])[unique_ngrams[0][1]]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                **_compute_scores(ngrams, estimates, exact_counts, smoothing),
            }
        )


def _compute_scores(
    ngrams: _Ngrams,
    estimates: list[np.ndarray],
    exact_counts: np.ndarray,
    smoothing: _Smoothing,
) -> dict:
    ngram_counts = estimates[0]
    probability = smoothing.unigram(np.minimum(ngram_counts, smoothing.n_tokens))
    for n, order_estimates in enumerate(estimates[1:], 2):
        context_counts = np.roll(ngram_counts, 1) * ngrams.whole(n)
        raw_counts = np.zeros(len(ngram_counts))
        raw_counts[ngrams.whole(n)] = order_estimates
        # An n-gram cannot be more frequent than its prefix or suffix, so capping it removes many false positives.
        ngram_counts = np.minimum(raw_counts, np.minimum(context_counts, ngram_counts))
        weights = smoothing.weight * (context_counts > 0)
        probability = (
            weights * ngram_counts / np.maximum(context_counts, 1)
            + (1 - weights) * probability
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[ngrams.bounds[:-1]] = 0
        return np.add.reduceat(values, ngrams.bounds[:-1])

    return {
        "n_tokens": np.diff(ngrams.bounds) - 1,
        "n_known": sum_per_text(np.minimum(exact_counts, 1)),
        "base_score": sum_per_text(np.log10(smoothing.unigram(exact_counts))),
        "score": sum_per_text(np.log10(probability)),
    }


def _assign_chunk_ids(batches: Batches) -> Batches:
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, (rows, _) in enumerate(
        iter_text_chunks(batches, _SCORE_CHUNK_BYTES), first_chunk_id
    ):
        yield rows.append_column("chunk", pa.repeat(chunk_id, len(rows)))


def _build_lookup_requests(rows: pa.Table, order: int, shards: int) -> pa.Table:
    tables = []
    for n, (keys, _) in enumerate(
        _deduplicate_ngram_keys(_Ngrams.of(TextBatch.of(rows["text"]), order)), 1
    ):
        shard_ids, bounds = _split_by_shard(keys, shards)
        routing_columns = {
            "shard": shard_ids,
            "chunk": pa.repeat(rows["chunk"][0], len(shard_ids)),
            "order": np.full_like(shard_ids, n),
        }
        tables.append(pa.table({**routing_columns, "keys": pack(keys, bounds)}))
    return pa.concat_tables(tables)


def _look_up_counts(batches: Batches) -> Batches:
    shard = None
    for batch in batches:
        is_shard = np.asarray(batch["chunk"].is_null())
        starts = np.flatnonzero(is_shard | changes(is_shard))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            rows = batch[start:end]
            if is_shard[start]:
                words = unpack(rows["words"], np.uint64)[0]
                counts = unpack(rows["counts"], np.int64)[0]
                shard = _NgramCounts(
                    LogFrequencyFilter(*unpack(rows["bits"], np.uint64)), words, counts
                )
                continue
            keys, bounds = unpack(rows["keys"], np.uint64)
            lengths = np.diff(bounds) * (rows["order"].to_numpy() == 1)
            counts = pack(
                shard.exact(keys[concat_ranges(bounds[:-1], lengths)]),
                bounds_of(lengths),
            )
            lookups = rows.select(["chunk", "order", "shard"])
            lookups = lookups.append_column(
                "estimates", pack(shard.filter.counts(keys), bounds)
            )
            yield lookups.append_column("counts", counts)


def _score_from_lookups(
    rows: pa.Table, lookups: pa.Table, smoothing: _Smoothing
) -> pa.Table:
    ngrams, lookups = _Ngrams.of(
        TextBatch.of(rows["text"]), smoothing.order
    ), lookups.sort_by("shard")
    unique_ngrams = _deduplicate_ngram_keys(ngrams)
    orders = lookups["order"].to_numpy()
    estimates = [
        unpack(lookups["estimates"].filter(orders == n), np.float64)[0][inverse]
        for n, (_, inverse) in enumerate(unique_ngrams, 1)
    ]
    exact_counts = unpack(lookups["counts"], np.int64)[0][unique_ngrams[0][1]]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            **_compute_scores(ngrams, estimates, exact_counts, smoothing),
        }
    )
