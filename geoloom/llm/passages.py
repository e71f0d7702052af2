"""Shared logic for both repeated-text deduplicators: co-locate candidate passages and remove the duplicate spans.

A *candidate* `(rank, start, end, seed)` is a span of a document, measured in bytes or words. The caller must ensure
that identical windows in different documents fall within candidates with the same seed. Passages are partitioned by
seed into blocks that fit in a task's memory. Passages with a hot seed are instead split into windows, which are
partitioned by a hash of their full content. A candidate with a null seed is a known duplicate and is not searched.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm import corpus
from geoloom.llm.corpus import DOC_KEY_COLUMNS
from geoloom.llm.texts import (
    Spans,
    TextBatch,
    bounds_of,
    changes,
    iter_text_chunks,
    ranges_to_mask,
    get_text_indices,
    pack,
    concat_ranges,
    window_hashes,
)
from geoloom.runtime.staging import checkpoint, stage
from geoloom.runtime.tasks import Batches, map_batches

_SPANS_SCHEMA = "rank bigint, variant bigint, start int, end int"
_PASSAGES_SCHEMA = "rank bigint, variant bigint, length int, seed int, passage binary, starts array<int>"
_DEDUPLICATED_SCHEMA = """doc_id bigint, size bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>,
    text binary"""

# Identical passages are deduplicated per text chunk before the shuffle, and per buffer after it.
_EXTRACT_CHUNK_BYTES = 2 << 20
_MAX_BUFFERED_BYTES = 32 << 20


@dataclass(frozen=True)
class Matcher:
    """Strategy for finding duplicate spans of at least `window` items.

    `split` splits texts into items, and `join` rebuilds texts from a subset of them. `search(passages, ranks, window)`
    returns the passage index, start and end of spans covering exactly the windows that also occur at a lower rank.
    It receives about `block_items` items per call.
    """

    window: int
    block_items: int
    split: Callable[[TextBatch], Spans]
    join: Callable[[TextBatch, Spans], TextBatch]
    search: Callable[
        [TextBatch, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]
    ]


def find_duplicate_spans(
    docs: DataFrame, candidates: DataFrame, matcher: Matcher
) -> DataFrame:
    """Find and checkpoint each document's `spans` that occur in an earlier one. Scans `candidates` three times."""
    item_count = F.expr("sum(end - start) FILTER (WHERE seed IS NOT NULL) AS items")
    num_blocks = max(
        math.ceil((candidates.agg(item_count).first()[0] or 0) / matcher.block_items), 1
    )
    bucketed = candidates.withColumn("cell", F.pmod("seed", F.lit(64 * num_blocks)))
    hot_cells = stage(
        bucketed.groupBy("cell")
        .agg(item_count)
        .where(F.col("items") > matcher.block_items / 4)
    )
    flagged = bucketed.join(hot_cells.join_side(), "cell", "left").withColumn(
        "hot", F.col("items").isNotNull()
    )

    candidates_by_rank = (
        flagged.select("rank", "start", "end", "seed", "hot")
        .repartition("rank")
        .groupBy("rank")
    )
    candidates_by_rank = candidates_by_rank.agg(
        F.collect_list(F.struct("start", "end", "seed", "hot")).alias("wanted")
    )
    candidate_docs = (
        _select_keyed_text(docs)
        .drop("doc_id")
        .join(candidates_by_rank.hint("merge"), "rank")
    )
    # A passage's block depends on neighboring rows, so a retried task must read them in the same order.
    candidate_docs = candidate_docs.sortWithinPartitions(*DOC_KEY_COLUMNS)
    passages = map_batches(
        candidate_docs,
        functools.partial(_extract_passages, matcher=matcher),
        _PASSAGES_SCHEMA,
    )

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_block_duplicates(batches, matcher)

    # Known duplicates have a null `passage` and are only passed through, so they can go to any block.
    block = F.pmod(
        F.expr("IF(passage IS NULL, hash(rank, starts[0]), seed)"), F.lit(num_blocks)
    )
    spans = corpus.group_by_round_robin(
        passages.withColumn("block", block), "block", num_blocks
    ).applyInArrow(search_block, _SPANS_SCHEMA)
    packed_spans = spans.select(
        *DOC_KEY_COLUMNS, F.expr("shiftleft(bigint(start), 32) + end AS span")
    )
    return checkpoint(
        packed_spans.repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("span").alias("spans"))
    )


def remove_spans(docs: DataFrame, spans: DataFrame, matcher: Matcher) -> DataFrame:
    """Return `(doc_id, size, n_removed, spans, text)` per row, with the merged removed spans and remaining bytes."""
    rows = (
        _select_keyed_text(docs)
        .join(spans.hint("merge"), DOC_KEY_COLUMNS, "left")
        .drop(*DOC_KEY_COLUMNS)
    )
    return map_batches(
        rows,
        functools.partial(_remove_spans_from_batches, matcher=matcher),
        _DEDUPLICATED_SCHEMA,
    )


def merge_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text of a batch."""
    order = np.argsort(starts)
    text_indices = text_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = changes(text_indices)
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return (
        text_indices[is_new_span],
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
    )


def _select_keyed_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        corpus.doc_id(),
        *corpus.build_doc_key(),
        corpus.content().cast("binary").alias("text"),
    )


def _extract_passages(batches: Batches, matcher: Matcher) -> Batches:
    for rows, texts in iter_text_chunks(batches, _EXTRACT_CHUNK_BYTES):
        items = matcher.split(texts)
        candidates = rows["wanted"].flatten()
        row_indices = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["wanted"])
        )
        starts, ends, seeds, is_hot = candidates.flatten()
        starts = items.bounds[row_indices] + starts
        ends = np.minimum(
            items.bounds[row_indices] + ends, items.bounds[row_indices + 1]
        )
        is_known_duplicate = np.asarray(seeds.is_null())
        seeds = np.asarray(seeds.fill_null(0))
        is_hot = np.asarray(is_hot)
        yield from _emit_duplicate_spans(
            rows, items, starts[is_known_duplicate], ends[is_known_duplicate]
        )

        needs_search = ~is_known_duplicate & (ends - starts >= matcher.window)
        starts = starts[needs_search]
        ends = ends[needs_search]
        seeds = seeds[needs_search]
        is_hot = is_hot[needs_search]
        passages = _build_passage_batch(rows, texts, items, starts, ends, seeds)
        is_duplicate = _is_duplicate(passages)
        yield from _emit_duplicate_spans(
            rows, items, starts[is_duplicate], ends[is_duplicate]
        )
        yield from _deduplicate_within_documents(
            passages.filter(~is_duplicate & ~is_hot)
        )
        if (is_hot := is_hot & ~is_duplicate).any():
            starts, seeds = _hash_passage_windows(
                texts, items, starts[is_hot], ends[is_hot], matcher.window
            )
            windows = _build_passage_batch(
                rows, texts, items, starts, starts + matcher.window, seeds
            )
            is_duplicate = _is_duplicate(windows)
            yield from _emit_duplicate_spans(
                rows, items, starts[is_duplicate], starts[is_duplicate] + matcher.window
            )
            yield from _deduplicate_within_documents(windows.filter(~is_duplicate))


def _hash_passage_windows(
    texts: TextBatch, items: Spans, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct window starts in the passages, and a seed for each window hashed from all of its items."""
    item_indices = np.unique(concat_ranges(starts, ends - starts))
    hashes = window_hashes(
        texts.fingerprints(items.starts[item_indices], items.ends[item_indices]), width
    )
    starts = np.unique(concat_ranges(starts, ends - starts - width + 1))
    return starts, hashes[np.searchsorted(item_indices, starts)].astype(np.int32)


def _build_passage_batch(
    rows: pa.RecordBatch,
    texts: TextBatch,
    items: Spans,
    starts: np.ndarray,
    ends: np.ndarray,
    seeds: np.ndarray,
) -> pa.RecordBatch:
    row_indices = get_text_indices(items.bounds, starts)
    content = pa.array(
        texts.slices(items.starts[starts], items.ends[ends - 1]), pa.binary()
    )
    spans = _build_span_batch(
        rows,
        row_indices,
        starts - items.bounds[row_indices],
        ends - items.bounds[row_indices],
    )
    return spans.append_column("seed", pa.array(seeds)).append_column(
        "passage", content
    )


def _build_span_batch(
    rows: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    doc_keys = rows.select(DOC_KEY_COLUMNS).take(row_indices)
    return doc_keys.append_column("start", pa.array(starts, pa.int32())).append_column(
        "end", pa.array(ends, pa.int32())
    )


def _is_duplicate(passages: pa.RecordBatch) -> np.ndarray:
    return _has_lower_rank_in_group(
        passages["passage"].dictionary_encode().indices.to_numpy(),
        passages["rank"].to_numpy(),
    )


def _has_lower_rank_in_group(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group contains a lower rank. Group ids are numbered from 0."""
    min_ranks = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


def _emit_duplicate_spans(
    rows: pa.RecordBatch, items: Spans, starts: np.ndarray, ends: np.ndarray
) -> Batches:
    """Merge overlapping known duplicate spans and emit them as passages with null content."""
    row_indices, starts, ends = merge_spans(
        get_text_indices(items.bounds, starts), starts, ends
    )
    spans = _build_span_batch(
        rows,
        row_indices,
        starts - items.bounds[row_indices],
        ends - items.bounds[row_indices],
    )
    spans = spans.append_column("seed", pa.nulls(len(row_indices), pa.int32()))
    return _deduplicate_within_documents(
        spans.append_column("passage", pa.nulls(len(row_indices), pa.binary()))
    )


def _deduplicate_within_documents(passages: pa.RecordBatch) -> Batches:
    """Collapse a passage's occurrences in a document into one row with all its `starts`, so it is shuffled once."""
    table = pa.table(passages).append_column(
        "length", pc.subtract(passages["end"], passages["start"])
    )
    groups = table.group_by(
        [*DOC_KEY_COLUMNS, "length", "seed", "passage"], use_threads=False
    )
    return iter(
        groups.aggregate([("start", "list")])
        .rename_columns({"start_list": "starts"})
        .to_batches()
    )


def _to_document_spans(
    passages: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Convert passage-relative spans to document-relative spans."""
    passage_starts = passages["starts"].take(row_indices)
    span_indices = np.repeat(
        np.arange(len(row_indices)), passage_starts.value_lengths()
    )
    offsets = passage_starts.flatten().to_numpy()
    return _build_span_batch(
        passages,
        row_indices[span_indices],
        offsets + starts[span_indices],
        offsets + ends[span_indices],
    )


def _full_passage_spans(passages: pa.RecordBatch) -> pa.RecordBatch:
    lengths = passages["length"].to_numpy()
    return _to_document_spans(
        passages, np.arange(len(lengths)), np.zeros_like(lengths), lengths
    )


def _find_block_duplicates(batches: Batches, matcher: Matcher) -> Batches:
    """Yield the duplicate spans in a block.

    Exact duplicates are emitted while streaming, so only the earliest of identical passages stays buffered.
    """
    buffer, buffer_limit = [], _MAX_BUFFERED_BYTES

    def flush_duplicates() -> pa.RecordBatch:
        passages = pa.concat_batches(buffer)
        is_duplicate = _is_duplicate(passages)
        buffer[:] = [passages.filter(~is_duplicate)]
        return _full_passage_spans(passages.filter(is_duplicate))

    for batch in batches:
        yield _full_passage_spans(batch.filter(batch["passage"].is_null()))
        buffer.append(batch.filter(batch["passage"].is_valid()))
        if sum(buffered_batch.nbytes for buffered_batch in buffer) > buffer_limit:
            yield flush_duplicates()
            buffer_limit = _MAX_BUFFERED_BYTES + 2 * buffer[0].nbytes
    yield flush_duplicates()

    group_ids, _ = pd.factorize(buffer[0]["seed"].to_numpy())
    candidates = buffer[0].filter(
        np.isin(
            group_ids,
            group_ids[
                _has_lower_rank_in_group(group_ids, buffer[0]["rank"].to_numpy())
            ],
        )
    )
    if len(candidates):
        matches = matcher.search(
            TextBatch.of(candidates["passage"]),
            candidates["rank"].to_numpy(),
            matcher.window,
        )
        yield _to_document_spans(candidates, *matches)


def _remove_spans_from_batches(batches: Batches, matcher: Matcher) -> Batches:
    for rows, texts in iter_text_chunks(batches):
        items = matcher.split(texts)
        packed_spans = rows["spans"].flatten().to_numpy()
        row_indices = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["spans"]).fill_null(0)
        )
        row_indices, starts, ends = merge_spans(
            row_indices, *items.bounds[row_indices] + np.divmod(packed_spans, 1 << 32)
        )

        span_bounds = np.searchsorted(row_indices, np.arange(len(rows) + 1))
        removed_before = bounds_of(ends - starts)[span_bounds]
        keep_mask = ~ranges_to_mask(starts, ends, items.bounds[-1])
        remaining_texts = matcher.join(
            texts,
            Spans(
                items.starts[keep_mask],
                items.ends[keep_mask],
                items.bounds - removed_before,
            ),
        )
        removed_spans = pa.StructArray.from_arrays(
            [starts - items.bounds[row_indices], ends - items.bounds[row_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "size": np.diff(items.bounds),
                "n_removed": np.diff(removed_before),
                "spans": pa.ListArray.from_arrays(
                    span_bounds.astype(np.int32), removed_spans
                ),
                "text": pack(*remaining_texts),
            }
        )
