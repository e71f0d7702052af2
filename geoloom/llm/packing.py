"""Pack tokenized documents into training sequences using bounded-space online best fit (Csirik and Johnson, 2001)."""

from __future__ import annotations

import functools
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoloom.llm import corpus
from geoloom.llm.texts import bounds_of, iter_text_chunks, pack, concat_ranges
from geoloom.llm.tokenizer import ENCODE_CHUNK_BYTES, Tokenizer
from geoloom.runtime.staging import stage
from geoloom.runtime.tasks import Batches, map_batches

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 4096

# Each task leaves a few partially filled sequences. With this many pieces per task, the waste is negligible.
PIECES_PER_TASK = 50_000


class BinPacker:
    """Best-fit bin packer with at most `limit` open bins, one per sequence.

    A bitset tracks free space: bit f is set if an open bin has exactly f free slots.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._with_free: defaultdict[int, list[int]] = defaultdict(list)
        self._bitset = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the tightest-fitting bin and return the bin id and the piece's offset within it.

        If no bin fits, open a new one, first closing the fullest bin if the limit would be exceeded.
        """
        if candidate_mask := self._bitset >> length << length:
            bin_id, free = self._take_fullest(candidate_mask)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take_fullest(self._bitset)
            bin_id, free = self._started, self._capacity
            self._started += 1
        if remaining := free - length:
            self._with_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free = (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._with_free[free].pop()
        if not self._with_free[free]:
            self._bitset ^= 1 << free
        self._open -= 1
        return bin_id, free


def cut_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into pieces if it exceeds `capacity`.

    Returns `(doc_id, piece, start, length, ids)`. Only a document's first piece can be shorter than `capacity`. A null
    or empty text produces one piece containing only `end_id`. Each row is split independently, even if its id is null
    or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    task = functools.partial(
        _tokenize_and_split, tokenizer=tokenizer, end_id=end_id, capacity=capacity
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(corpus.select_text_bytes(docs, corpus.doc_id()), task, schema)


def best_fit(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Raises `ValueError` unless every `length` is between 1 and `capacity`. Rows, including duplicates, are distributed
    evenly across tasks and packed in runs of at most `open_bins` rows, each sorted by descending length.
    """
    invalid_count = F.count_if(
        F.expr(f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}")
    )
    staged = stage(pieces.drop("sequence_id", "offset"), misfits=invalid_count)
    if staged.metrics["misfits"]:
        raise ValueError(
            f"{staged.metrics['misfits']} pieces do not have a length from 1 to {capacity}"
        )

    num_tasks = max(math.ceil(staged.rows / pieces_per_task), 1)
    num_runs = max(math.ceil(staged.rows / num_tasks / open_bins), 1)
    # The sort order depends only on row contents, so a retried task produces the same packing.
    row_hash = F.xxhash64(
        *(
            staged.frame[name]
            for name, dtype in staged.frame.dtypes
            if "map<" not in dtype
        )
    )
    sorted_pieces = staged.frame.repartition(num_tasks).sortWithinPartitions(
        F.pmod(row_hash, F.lit(num_runs)), F.desc("length"), row_hash
    )
    schema = (
        StructType(list(sorted_pieces.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return map_batches(
        sorted_pieces,
        functools.partial(_pack_sequences, capacity=capacity, open_bins=open_bins),
        schema,
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate the output of `best_fit` into one `(sequence_id, doc_ids, offsets, ids)` row per sequence."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (before, next) -> concat(before, next)) AS ids",
        )
    )


def _tokenize_and_split(
    batches: Batches, tokenizer: Tokenizer, end_id: int, capacity: int
) -> Batches:
    for rows, texts in iter_text_chunks(batches, ENCODE_CHUNK_BYTES):
        ids, bounds = tokenizer.encode(texts, end_id)
        token_counts = np.diff(bounds)
        piece_counts = -(-token_counts // capacity)
        row_indices = np.repeat(np.arange(len(rows)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_counts[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pack(ids, bounds_of(lengths)),
            }
        )


def _pack_sequences(batches: Batches, capacity: int, open_bins: int) -> Batches:
    packer = BinPacker(capacity, open_bins)
    base_sequence_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        assignments = np.array(
            [packer.place(length) for length in batch["length"].to_pylist()], np.int64
        ).reshape(-1, 2)
        packed_batch = batch.append_column(
            "sequence_id", pa.array(base_sequence_id + assignments[:, 0])
        )
        yield packed_batch.append_column("offset", pa.array(assignments[:, 1]))
