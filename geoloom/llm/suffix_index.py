"""Deduplicate byte substrings using suffix arrays maintained with the logarithmic method (Bentley and Saxe, 1980).

A suffix array is built for each batch of documents, merge-scanned against every existing level, and then added as a
new level. Levels of similar size are compacted, so the number of levels grows logarithmically.

The arrays are sparse but miss no matches: they store the suffixes at anchor positions, sorted by a seed-length prefix,
and equal windows have equal seeds at their anchors. A scan records a seed match ("tie") for each suffix that shares
this prefix with an earlier one. Adjacent seeds overlap, so a chain of aligned seed matches between two documents proves
a long match without reading the text. Only near chain ends are all suffixes fetched and sorted by a window-length
prefix, which resolves the remaining candidates.
"""

from __future__ import annotations

import functools
import json
import math
from collections.abc import Iterable, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import corpus
from geoloom.llm.anchors import MinimizerSampler
from geoloom.llm.passages import (
    Matcher,
    merge_spans,
    remove_spans,
    find_duplicate_spans,
)
from geoloom.llm.scratch import Tables, scratch_tables
from geoloom.llm.texts import (
    GOLDEN_RATIO_64,
    Spans,
    TextBatch,
    changes,
    iter_text_chunks,
    mix64,
    get_text_indices,
    pack,
    unpack,
    window_starts,
)
from geoloom.runtime import storage
from geoloom.runtime.staging import get_shuffle_partitions, stage
from geoloom.runtime.tasks import Batches, map_batches
from geoloom.sources.snapshots import Snapshots

MIN_LENGTH = 50

# Bytes of text per shard. A single task sorts each shard's suffixes.
SHARD_BYTES = 8 << 20

# Two levels are compacted unless the older one is more than this many times the size of the newer one.
_COMPACTION_SIZE_RATIO = 1.5

_STATE_FILE = "state.json"

_SAMPLE_BYTES = 128 << 10
_SAMPLES_PER_RUN = 64
_SUFFIXES_PER_PAGE = 1 << 15

# A page holds either one shard's suffixes or seed matches, which may be assigned to any shard. Each level stores its
# internal matches under `_MATCHES_SHARD`.
_PAGES_SCHEMA = (
    "shard int, prefixes binary, ranks binary, positions binary, ties binary"
)
_MATCHES_SHARD = -1

_MATCHES_SCHEMA = (
    "rank bigint, position int, seed int, source_rank bigint, source_position int"
)
_MATCH_DTYPE = np.dtype(
    [
        ("rank", "i8"),
        ("position", "i4"),
        ("seed", "i4"),
        ("source_rank", "i8"),
        ("source_position", "i4"),
    ]
)
_CANDIDATES_SCHEMA = "rank bigint, start int, end int, seed int"


class Suffixes(NamedTuple):
    """Suffixes stored as parallel arrays of prefix bytes, document rank and position within the document."""

    prefixes: np.ndarray
    ranks: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, pages: pa.Table | pa.RecordBatch, depth: int) -> Suffixes:
        return cls(
            *(
                unpack(pages[name], dtype)[0]
                for name, dtype in zip(cls._fields, (f"S{depth}", "i8", "i4"))
            )
        )

    @classmethod
    def joined(cls, parts: Iterable[Suffixes]) -> Suffixes:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indices: np.ndarray) -> Suffixes:
        return Suffixes(*(column.take(indices) for column in self))

    def hashes(self) -> np.ndarray:
        """Hash each prefix. The high bits select the shard, and the low 32 bits are the seed."""
        n_words = math.ceil(self.prefixes.itemsize / 8)
        columns = (
            self.prefixes.astype(f"S{8 * n_words}")
            .view(np.uint64)
            .reshape(-1, n_words)
            .T
        )
        return functools.reduce(
            lambda acc, column: mix64(acc + column), columns, GOLDEN_RATIO_64
        )

    def shards(self, bits: int) -> np.ndarray:
        return (self.hashes() >> np.uint64(32) >> np.uint64(32 - bits)).astype(np.int32)

    def pages(self, shards: np.ndarray | int) -> pa.RecordBatch:
        return _build_pages(shards, **self._asdict())


def merge_scan(runs: Iterable[Suffixes]) -> tuple[Suffixes, np.ndarray]:
    """Return a suffix array with the earliest suffix per prefix, and a match linking each duplicate to that suffix.

    Presorted runs are merged in linear time.
    """
    suffixes = Suffixes.joined(runs)
    suffixes = suffixes.take(np.argsort(suffixes.prefixes, kind="stable"))
    is_group_start = changes(suffixes.prefixes)
    group_ids = np.cumsum(is_group_start) - 1
    min_rank_indices = np.flatnonzero(
        suffixes.ranks
        == np.minimum.reduceat(suffixes.ranks, np.flatnonzero(is_group_start))[
            group_ids
        ]
    )
    earliest_indices = min_rank_indices[changes(group_ids[min_rank_indices])]
    duplicate_indices = np.delete(np.arange(len(group_ids)), earliest_indices)
    duplicates = suffixes.take(duplicate_indices)
    source_indices = earliest_indices[group_ids[duplicate_indices]]
    fields = (
        duplicates.ranks,
        duplicates.positions,
        duplicates.hashes().astype(np.int32),
        suffixes.ranks[source_indices],
    )
    return suffixes.take(earliest_indices), np.rec.fromarrays(
        [*fields, suffixes.positions[source_indices]], _MATCH_DTYPE
    )


class IndexLevel(NamedTuple):
    """A stored suffix array over `size` bytes of text, in 2 ** `bits` shards."""

    name: str
    size: int
    bits: int

    def read(self, folder: str, depth: int, shard: int, bits: int) -> Suffixes:
        """Read the suffixes in one of 2 ** `bits` shards. Runs on an executor and requires `bits >= self.bits`."""
        path = f"{folder}/{self.name}/shard={shard >> (bits - self.bits)}"
        filesystem, path = storage.get_arrow_filesystem(path)
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            return Suffixes(
                np.empty(0, f"S{depth}"), np.empty(0, np.int64), np.empty(0, np.int32)
            )
        suffixes = Suffixes.of(
            pq.read_table(
                path, filesystem=filesystem, partitioning=None, use_threads=False
            ),
            depth,
        )
        return (
            suffixes
            if bits == self.bits
            else suffixes.take(np.flatnonzero(suffixes.shards(bits) == shard))
        )


class SuffixIndex:
    """An incremental index for finding substrings of `min_length` bytes shared by multiple documents.

    Batches may be added in any id order. Concurrent writers are not supported.
    """

    def __init__(
        self,
        tables: Tables,
        min_length: int = MIN_LENGTH,
        shard_bytes: int = SHARD_BYTES,
    ):
        # A seed length just over half a window makes chance matches rare and minimizes the number of sampled seeds.
        self._anchors = MinimizerSampler(
            min_length, min(min_length, min_length // 2 + 3)
        )
        self._matcher = Matcher(
            min_length,
            shard_bytes // 2,
            _split_bytes,
            _join_bytes,
            _find_duplicate_windows,
        )
        self._tables = tables
        self._shard_bytes = shard_bytes
        self._states = Snapshots(tables.spark, tables.path("_saved"))
        self.levels: list[IndexLevel] = []
        self._ties: list[str] = []
        self._saved: set[str] = set()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        min_length: int = MIN_LENGTH,
        **options: int,
    ) -> SuffixIndex:
        """Load the last saved index from `folder`, or create an empty one if none exists."""
        index = cls(Tables(spark, folder), min_length, **options)
        if index._states.folders():
            state = json.loads(
                storage.read_bytes(spark, f"{index._states.folder()}/{_STATE_FILE}")
            )
            if state["min_length"] != min_length:
                raise ValueError(
                    f"The index in {folder} is for strings of {state['min_length']} bytes"
                )
            index.levels, index._ties = [
                IndexLevel(*level) for level in state["levels"]
            ], state["ties"]
        return index

    def save(self) -> None:
        """Commit the added batches so that `open` sees them. The saved index is unchanged if a run stops earlier."""
        state = json.dumps(
            {
                "min_length": self._anchors.window,
                "levels": self.levels,
                "ties": self._ties,
            }
        ).encode()
        self._states.publish(
            lambda folder: storage.write_bytes(
                self._tables.spark, f"{folder}/{_STATE_FILE}", state
            )
        )
        current_names = {level.name for level in self.levels}
        self._tables.discard(*self._saved - current_names)
        self._saved = current_names

    def add(self, batch: DataFrame) -> None:
        """Index a batch and record its seed matches, both within the batch and against existing levels."""
        while (
            len(self.levels) > 1
            and self.levels[-2].size <= _COMPACTION_SIZE_RATIO * self.levels[-1].size
        ):
            levels_to_merge = self.levels[-2:]
            self.levels[-2:] = [self._merge(levels_to_merge)]
            self._tables.discard(
                *{level.name for level in levels_to_merge} - self._saved
            )

        spark = self._tables.spark
        new_level = self._build(batch)
        matches_path = f"{self._tables.path(new_level.name)}/shard={_MATCHES_SHARD}"
        pages = spark.read.schema("ties binary").parquet(
            *[matches_path] * storage.exists(spark, matches_path)
        )
        scans = (
            self._each_shard(
                [level, new_level], max(level.bits, new_level.bits), scan=True
            )
            for level in self.levels
        )
        matches = functools.reduce(
            DataFrame.union, scans, map_batches(pages, _unpack_matches, _MATCHES_SCHEMA)
        )
        self._ties.append(self._tables.write(matches, "ties"))
        self.levels.append(new_level)

    def remove_repeats(
        self, indexed_docs: DataFrame, newest: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate all `indexed_docs` as in `remove_repeated_bytes`, or only the `newest` batch at lower cost."""
        matches = self._read_ties(self._ties)
        if newest is not None:
            matches = matches.join(
                self._read_ties(self._ties[-1:]).select("seed").distinct(),
                "seed",
                "semi",
            )
        with scratch_tables(self._tables.spark) as tables:
            candidates = tables.store(
                self._follow_chains(matches, indexed_docs), "chains"
            )
            # Spark only splits a skewed seed key in this join if the other side is read directly from storage.
            seeds = tables.store(candidates.select("seed").distinct(), "seeds")
            unresolved_matches = matches.join(seeds.hint("merge"), "seed", "semi")
            sources = unresolved_matches.selectExpr(
                "source_rank AS rank",
                f"greatest(source_position - {self._anchors.choices - 1}, 0) AS start",
                f"source_position + {self._anchors.window} AS end",
                "seed",
            )
            spans = find_duplicate_spans(
                indexed_docs,
                candidates.union(tables.store(sources.distinct(), "sources")),
                self._matcher,
            )
        return remove_spans(
            indexed_docs if newest is None else newest, spans, self._matcher
        )

    def _follow_chains(self, matches: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Chain seed matches into candidate spans.

        Matches cannot distinguish rows that share an id, so matches involving such rows are made self-referential and
        never confirm a duplicate.
        """
        duplicate_ranks = stage(
            indexed_docs.groupBy(corpus.doc_rank())
            .count()
            .filter("count > 1")
            .select("rank")
        )
        for join_key in ("rank", "source_rank") if duplicate_ranks.rows else ():
            matches = matches.join(
                duplicate_ranks.join_side().selectExpr(
                    f"rank AS {join_key}", "true AS is_shared"
                ),
                join_key,
                "left",
            )
            matches = matches.withColumn(
                "source_rank", F.expr("IF(is_shared, rank, source_rank)")
            ).drop("is_shared")
        matches_by_doc = matches.repartition("rank").sortWithinPartitions("rank")
        return map_batches(
            matches_by_doc,
            functools.partial(_chain_matches, anchors=self._anchors),
            _CANDIDATES_SCHEMA,
        )

    def _read_ties(self, names: Sequence[str]) -> DataFrame:
        return self._tables.spark.read.schema(_MATCHES_SCHEMA).parquet(
            *map(self._tables.path, names)
        )

    def _bits(self, size: int) -> int:
        return (max(size - 1, 0) // self._shard_bytes).bit_length()

    def _build(self, batch: DataFrame) -> IndexLevel:
        size = corpus.total_bytes(batch)
        depth = self._anchors.seed
        bits = self._bits(size)
        task = functools.partial(_build_sorted_runs, anchors=self._anchors, bits=bits)
        # A suffix's output partition depends on the rest of its run, so sort to keep runs deterministic across retries.
        texts = corpus.select_text_bytes(batch, corpus.doc_rank()).sortWithinPartitions(
            "rank", "text"
        )
        runs = map_batches(texts, task, _PAGES_SCHEMA)
        shards = corpus.group_by_round_robin(runs, "shard", 1 << bits)
        merged = shards.applyInArrow(
            lambda pages: _merge_runs(pages, depth), _PAGES_SCHEMA
        )
        return IndexLevel(self._tables.write(merged, "level", "shard"), size, bits)

    def _merge(self, levels: Sequence[IndexLevel]) -> IndexLevel:
        size = sum(level.size for level in levels)
        bits = max(self._bits(size), *(level.bits for level in levels))
        return IndexLevel(
            self._tables.write(
                self._each_shard(levels, bits, scan=False), "level", "shard"
            ),
            size,
            bits,
        )

    def _each_shard(
        self, levels: Sequence[IndexLevel], bits: int, scan: bool
    ) -> DataFrame:
        """Merge levels shard by shard without a shuffle. Return the seed matches if `scan`, else the merged array."""
        spark = self._tables.spark
        shards = spark.range(
            1 << bits, numPartitions=min(1 << bits, get_shuffle_partitions(spark))
        )
        read_kwargs = {
            "folder": self._tables.folder,
            "depth": self._anchors.seed,
            "bits": bits,
        }
        task = functools.partial(_merge_shards, levels=levels, scan=scan, **read_kwargs)
        return map_batches(shards, task, _MATCHES_SCHEMA if scan else _PAGES_SCHEMA)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    batches: int = 4,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller id.

    Returns `(doc_id, size, n_removed, spans, text)` for every row: its byte count, the number of bytes removed, the
    maximal removed spans, and the remaining bytes. A span may split a multi-byte character. Substrings are matched
    against the original input, and the corpus is indexed in approximately `batches` id ranges.

    Null text is treated as empty, texts shorter than `min_length` are unchanged, and long texts are searched in full.
    Null ids sort last. Rows sharing an id, including duplicate rows, are not deduplicated against each other. Other
    columns are ignored, and empty input produces empty output.
    """
    quantiles = F.percentile_approx(
        corpus.doc_rank(), [i / batches for i in range(1, batches + 1)]
    )
    split_points = sorted(set((docs.agg(quantiles).first()[0] or [])[:-1]))
    with scratch_tables(docs.sparkSession) as tables:
        index = SuffixIndex(tables, min_length, shard_bytes)
        for low, high in pairwise([None, *split_points, None]):
            above_low = F.lit(True) if low is None else F.col("doc_id") > low
            in_range = (
                above_low | F.col("doc_id").isNull()
                if high is None
                else above_low & (F.col("doc_id") <= high)
            )
            index.add(docs.filter(in_range))
        tables.discard(*(level.name for level in index.levels))
        return index.remove_repeats(docs)


def _sample_suffixes(
    rows: pa.RecordBatch, texts: TextBatch, anchors: MinimizerSampler
) -> Suffixes:
    probes = (
        texts.eights() & np.uint64((1 << 8 * min(anchors.probe, 8)) - 1)
    ) * GOLDEN_RATIO_64
    positions, _, _ = anchors.choose(probes, texts.bounds)
    row_indices = get_text_indices(texts.bounds, positions)
    return Suffixes(
        _extract_substrings(texts, positions, anchors.seed),
        rows["rank"].to_numpy()[row_indices],
        np.int32(positions - texts.bounds[row_indices]),
    )


def _extract_substrings(
    texts: TextBatch, starts: np.ndarray, length: int
) -> np.ndarray:
    return np.ndarray(
        max(len(texts.data) - length + 1, 0), f"S{length}", texts.data, strides=1
    )[starts]


def _argsort_by_prefix(strings: np.ndarray) -> np.ndarray:
    """Argsort by the first eight bytes as an integer. This fast presort leaves little work for a full string sort."""
    return np.argsort(strings.astype("S8").view(">u8").astype(np.uint64))


def _build_sorted_runs(
    batches: Batches, anchors: MinimizerSampler, bits: int
) -> Batches:
    """Yield pages of sorted suffix runs and their seed matches.

    To avoid skew, each run emits only one suffix per prefix and spreads its matches across shards by document rank.
    """
    samples = (
        _sample_suffixes(rows, texts, anchors)
        for rows, texts in iter_text_chunks(batches, _SAMPLE_BYTES)
    )
    for run_samples in batched(samples, _SAMPLES_PER_RUN):
        suffixes = Suffixes.joined(run_samples)
        run, matches = merge_scan(
            [suffixes.take(_argsort_by_prefix(suffixes.prefixes))]
        )
        yield run.pages(run.shards(bits))
        yield _build_pages(
            mix64(matches["rank"].astype(np.uint64)) % np.uint64(1 << bits),
            ties=matches,
        )


def _build_pages(shards: np.ndarray | int, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into single-shard pages, one per row, preserving order within a shard. Omitted columns are empty."""
    shards = np.broadcast_to(np.int32(shards), len(next(iter(columns.values()))))
    order = np.argsort(shards, kind="stable")
    is_page_start = changes(shards[order])
    is_page_start[::_SUFFIXES_PER_PAGE] = True
    bounds = np.append(np.flatnonzero(is_page_start), len(order))
    empty_columns = dict.fromkeys(
        [*Suffixes._fields, "ties"], pa.repeat(b"", len(bounds) - 1)
    )
    packed_columns = {
        name: pack(values[order], bounds) for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shards[order[is_page_start]], **empty_columns, **packed_columns}
    )


def _merge_runs(pages: pa.Table, depth: int) -> pa.Table:
    merged, matches = merge_scan([Suffixes.of(pages, depth)])
    matches = np.concatenate([unpack(pages["ties"], _MATCH_DTYPE)[0], matches])
    return pa.Table.from_batches(
        [
            merged.pages(pages["shard"][0].as_py()),
            _build_pages(_MATCHES_SHARD, ties=matches),
        ]
    )


def _merge_shards(
    batches: Batches,
    levels: Sequence[IndexLevel],
    scan: bool,
    folder: str,
    depth: int,
    bits: int,
) -> Batches:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            merged, matches = merge_scan(
                level.read(folder, depth, shard, bits) for level in levels
            )
            yield _matches_to_batch(matches) if scan else merged.pages(shard)


def _unpack_matches(batches: Batches) -> Batches:
    return (
        _matches_to_batch(unpack(pages["ties"], _MATCH_DTYPE)[0]) for pages in batches
    )


def _matches_to_batch(matches: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(matches[name]) for name in _MATCH_DTYPE.names}
    )


def _chain_matches(batches: Batches, anchors: MinimizerSampler) -> Batches:
    """Yield confirmed duplicate spans with a null seed, plus the context of each seed match they do not fully cover."""
    for batch in filter(len, batches):
        matches = {name: batch[name].to_numpy() for name in _MATCH_DTYPE.names}
        shift = matches["position"] - matches["source_position"]
        order = np.lexsort(
            (matches["position"], shift, matches["source_rank"], matches["rank"])
        )
        ranks, positions, seeds, source_ranks = (
            matches[name][order] for name in _MATCH_DTYPE.names[:4]
        )

        is_chain_start = changes(ranks) | changes(source_ranks) | changes(shift[order])
        is_chain_start[1:] |= np.diff(positions) > anchors.seed
        chain_ids = np.cumsum(is_chain_start) - 1
        starts = positions[is_chain_start]
        ends = positions[np.roll(is_chain_start, -1)] + anchors.seed
        is_duplicate = (source_ranks < ranks)[is_chain_start] & (
            ends - starts >= anchors.window
        )
        chain_spans = {
            "rank": ranks[is_chain_start],
            "start": starts,
            "end": ends,
            "seed": pa.nulls(len(ends), pa.int32()),
        }
        yield pa.record_batch(chain_spans).filter(is_duplicate)

        context_starts = np.maximum(positions - (anchors.choices - 1), 0)
        context_ends = positions + anchors.window
        is_resolved = (
            is_duplicate[chain_ids]
            & (starts[chain_ids] <= context_starts)
            & (context_ends <= ends[chain_ids])
        )
        yield pa.record_batch(
            {"rank": ranks, "start": context_starts, "end": context_ends, "seed": seeds}
        ).filter(~is_resolved)


def _split_bytes(texts: TextBatch) -> Spans:
    offsets = np.arange(texts.bounds[-1] + 1, dtype=np.uint32)
    return Spans(offsets[:-1], offsets[1:], texts.bounds)


def _join_bytes(texts: TextBatch, kept: Spans) -> TextBatch:
    return TextBatch(np.append(texts.data[kept.starts], texts.data[-8:]), kept.bounds)


def _find_duplicate_windows(
    passages: TextBatch, ranks: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all `length`-byte windows and return the merged spans of those also found in a lower-ranked document."""
    starts, counts = window_starts(passages.bounds, length)
    prefix_order = _argsort_by_prefix(
        _extract_substrings(passages, starts, min(length, 8))
    )
    starts = starts[prefix_order]
    row_indices = np.repeat(np.arange(len(counts)), counts)[prefix_order]
    windows = _extract_substrings(passages, starts, length)
    order = np.argsort(windows, kind="stable")
    row_indices = row_indices[order]
    is_group_start = changes(windows.take(order))
    is_duplicate = (
        ranks[row_indices]
        > np.minimum.reduceat(ranks[row_indices], np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    row_indices, starts, ends = merge_spans(
        row_indices[is_duplicate],
        starts[order[is_duplicate]],
        starts[order[is_duplicate]] + length,
    )
    return (
        row_indices,
        starts - passages.bounds[row_indices],
        ends - passages.bounds[row_indices],
    )
