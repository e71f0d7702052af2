"""Tests for tokenization, token counting, sequence packing and record files."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from geoloom.llm import queries, token_counts
from geoloom.llm.packing import BinPacker, assemble_sequences, best_fit, cut_pieces
from geoloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from geoloom.llm.records import (
    serialize_record,
    parse_record,
    read_records,
    write_records,
)
from geoloom.llm.texts import TextBatch
from geoloom.llm.token_counts import count_tokens
from geoloom.llm.tokenizer import Tokenizer
from geoloom.runtime import storage
from tests.llm.corpora import frame, id_order, collect_row_counts

EDGE_CASE_STRINGS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\u2003",
    "\x1c",
    "a",
    "Σ",
    "é",
    "\u0301",
    "'s",
    "7",
    "!",
    "世",
]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_to_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(TextBatch.of(pa.array(texts)))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_reference_tokenizer(spark, library_ids, name):
    tokenizer = Tokenizer.load(spark, name)
    fragment_strategy = st.sampled_from(
        [*EDGE_CASE_STRINGS, "<|endoftext|>"]
    ) | st.characters(codec="utf-8")
    text_strategy = st.lists(fragment_strategy, max_size=25).map("".join)

    @given(st.lists(text_strategy, min_size=1, max_size=8))
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        assert encode_to_lists(tokenizer, texts) == [
            library_ids(name, text) for text in texts
        ]

    assert_matches_reference()


def test_tokenizer_with_multiword_tokens_encodes_whole_texts(spark, tmp_path):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    )
    reference_tokenizer.add_tokens(["New York"])
    reference_tokenizer.save(str(tmp_path / "phrases.json"))
    tokenizer = Tokenizer.load(spark, "phrases.json", tmp_path.as_uri())
    assert encode_to_lists(tokenizer, ["in New York"]) == [
        reference_tokenizer.encode("in New York").ids
    ]


def test_token_counts_handle_edge_cases(spark, odd_folder, odd_rows, library_ids):
    texts = [(doc_id, text or "") for doc_id, text, _ in odd_rows]
    sizes = [
        (doc_id, len(text.encode()), len(library_ids(BYTE_TOKENIZER, text)))
        for doc_id, text in texts
    ]
    assert collect_row_counts(queries.token_counts(spark, odd_folder)) == Counter(
        (*row, row[2] > 512) for row in sizes
    )


def test_cache_appends_only_distinct_misses_and_serves_hits(
    spark, tmp_path, either_scale
):
    tokenizer = Tokenizer.load(spark, BYTE_TOKENIZER)
    cache_dir = str(tmp_path)
    # Seed the cache with a fake count that only a cache hit could return.
    cached_df = spark.sql(
        "SELECT unhex(sha2('planted', 256)) AS digest, 999L AS n_tokens"
    )
    cached_df.union(cached_df).write.parquet(
        f"{cache_dir}/tokenizer={tokenizer.version}"
    )
    count_tokens(
        frame(spark, [(1, "one"), (2, "one"), (3, None)]), tokenizer, cache_dir
    )
    second_run_df = count_tokens(
        frame(spark, [(4, "ONE"), (5, "one two"), (6, "Planted")]),
        tokenizer,
        cache_dir,
        F.lower,
    )
    assert collect_row_counts(second_run_df) == Counter(
        [(4, 3, 1), (5, 7, 2), (6, 7, 999)]
    )
    assert spark.read.parquet(cache_dir).count() == 2 + 3

    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    sentencepiece_df = count_tokens(
        frame(spark, [(6, "planted")]),
        Tokenizer.load(spark, "piece_bpe_32k.model"),
        cache_dir,
    )
    assert collect_row_counts(sentencepiece_df) == Counter(
        [(6, 7, len(reference_tokenizer.encode("planted")))]
    )


def test_small_batch_does_not_copy_cache_or_cached_texts(spark, tmp_path):
    tokenizer = Tokenizer.load(spark, BYTE_TOKENIZER)
    cache_dir = str(tmp_path)
    shared_dir = storage.get_shared_folder(spark)
    # Seed the cache with fake counts: each number's token count equals its value.
    cached_df = spark.range(100_000).selectExpr(
        "unhex(sha2(string(id), 256)) AS digest", "id AS n_tokens"
    )
    cached_df.write.parquet(f"{cache_dir}/tokenizer={tokenizer.version}")
    existing_names = set(storage.list_names(spark, shared_dir))
    with mock.patch.object(
        token_counts, "map_batches", wraps=token_counts.map_batches
    ) as map_batches_spy:
        hits_df = count_tokens(
            frame(spark, [(1, "70"), (1, "70"), (None, "800")]), tokenizer, cache_dir
        )
        bytes_written = sum(
            storage.get_size_bytes(spark, f"{shared_dir}/{name}")
            for name in {*storage.list_names(spark, shared_dir)} - existing_names
        )
        assert collect_row_counts(hits_df) == Counter(
            [(1, 2, 70), (1, 2, 70), (None, 3, 800)]
        )
        assert (
            bytes_written < storage.get_size_bytes(spark, cache_dir) / 100
            and not map_batches_spy.called
        )
        assert count_tokens(frame(spark, []), tokenizer, cache_dir).collect() == []

        mixed_df = count_tokens(
            frame(spark, [(1, "70"), (2, "new")]), tokenizer, cache_dir
        )
        assert collect_row_counts(mixed_df) == Counter([(1, 2, 70), (2, 3, 1)])
    plan = (
        map_batches_spy.call_args.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan.rpartition("Exchange hashpartitioning")[2]


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
@settings(deadline=None)
def test_bin_packer_uses_best_fit_and_closes_fullest_bin(lengths, max_open_bins):
    packer, free_capacities = BinPacker(20, max_open_bins), []
    for length in lengths:
        available = min(
            (free for free in free_capacities if free >= length), default=20
        )
        if available < 20:
            free_capacities.remove(available)
        elif len(free_capacities) == max_open_bins and length < 20:
            free_capacities.remove(min(free_capacities))
        free_capacities += [available - length] * (available > length)
        assert packer.place(length)[1] == 20 - available


def check_packing(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


def test_best_fit_packing_handles_edge_cases(spark, odd_folder, odd_rows, library_ids):
    expected = Counter()
    for doc_id, text, _ in odd_rows:
        ids = [*library_ids(BYTE_TOKENIZER, text), 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(ids_to_bytes(ids[start:end])),
            ] += 1
    packed_rows = queries.best_fit_packing(spark, odd_folder).collect()
    assert Counter(row[:5] for row in packed_rows) == expected
    assert (
        check_packing(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )


def test_best_fit_packs_tightly_across_tasks_and_overwrites_conflicting_columns(spark):
    pieces_df = spark.range(20_000).selectExpr(
        "id", "id AS offset", "1 + pmod(hash(id), 300) AS length"
    )
    packed_rows = best_fit(
        pieces_df, capacity=512, open_bins=500, pieces_per_task=6_000
    ).collect()
    assert (
        len(packed_rows) == 20_000
        and check_packing(packed_rows, 512)
        < 1.005 * sum(row.length for row in packed_rows) / 512
    )
    with pytest.raises(ValueError, match="length from 1 to 200"):
        best_fit(pieces_df, capacity=200)


def test_assemble_sequences_concatenates_token_ids(spark, library_ids):
    texts = {doc_id: "word " * doc_id for doc_id in range(12)}
    pieces_df = cut_pieces(
        frame(spark, texts.items()),
        Tokenizer.load(spark, BYTE_TOKENIZER),
        end_id=0,
        capacity=16,
    )
    sequences = assemble_sequences(best_fit(pieces_df, capacity=16)).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(texts)
    for row in sequences:
        assert row.ids == b"".join(
            ids_to_bytes([*library_ids(BYTE_TOKENIZER, texts[doc_id]), 0])
            for doc_id in row.doc_ids
        )


def test_token_records_handle_edge_cases(spark, odd_folder, odd_rows, library_ids):
    records = queries.token_records(spark, odd_folder).orderBy("start").collect()
    tokenized_docs = [
        (doc_id, [*library_ids(WORD_TOKENIZER, text), 1])
        for doc_id, text, _ in odd_rows
    ]
    expected = Counter(
        (doc_id, len(ids), zlib.crc32(ids_to_bytes(ids)))
        for doc_id, ids in tokenized_docs
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in records)
        == expected
    )
    assert [row.doc_id for row in records] == sorted(
        (doc_id for doc_id, _ in tokenized_docs), key=id_order
    )
    assert [row.start for row in records] == [
        0,
        *accumulate(row.n_tokens for row in records[:-1]),
    ]


def test_read_records_shuffles_by_seed_and_detects_corruption(
    spark, tmp_path, library_ids
):
    rows = [
        (doc_id, f"text {'la ' * (doc_id % 9)}")
        for doc_id in random.Random(1).sample(range(300), 300)
    ]
    tokenizer = Tokenizer.load(spark, BYTE_TOKENIZER)
    output_dir = str(tmp_path)
    write_records(frame(spark, rows), tokenizer, 70_000, output_dir, file_bytes=2_000)
    files = sorted(Path(output_dir).glob("*.records"))
    # Simulate an orphaned file from a failed task attempt.
    (tmp_path / "00000000-000000-lost.records").write_bytes(b"half a record")

    shuffled, same_seed_rows, other_seed_rows = (
        read_records(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    )
    expected = [
        (doc_id, ids_to_bytes([*library_ids(BYTE_TOKENIZER, text), 70_000]))
        for doc_id, text in sorted(rows)
    ]
    assert [
        (row.doc_id, row.ids) for row in sorted(shuffled, key=lambda row: row.start)
    ] == expected
    assert (
        len(files) > 5
        and shuffled == same_seed_rows != other_seed_rows
        and shuffled != sorted(shuffled)
    )
    with pytest.raises(FileExistsError):
        write_records(frame(spark, rows), tokenizer, 0, output_dir)

    files[2].write_bytes(files[2].read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_records(spark, output_dir).collect()


def test_write_records_can_be_retried_after_interrupted_manifest_write(spark, tmp_path):
    docs_df = frame(spark, [(2, "b"), (1, "a")])
    tokenizer = Tokenizer.load(spark, BYTE_TOKENIZER)
    output_dir = str(tmp_path)
    # Simulate a job that was interrupted while writing the manifest.
    (tmp_path / "manifest" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_records(spark, output_dir)
    write_records(docs_df, tokenizer, 0, output_dir)
    assert collect_row_counts(
        read_records(spark, output_dir), "doc_id", "start"
    ) == Counter([(1, 0), (2, 2)])


def test_parse_record_detects_bit_flip_in_any_byte():
    record = serialize_record(-5, np.array([1, 65_535], np.uint32))
    assert len(record) == 16 + 10 + 4 and parse_record(record)[0] == -5
    for offset in range(len(record)):
        with pytest.raises(ValueError, match="damaged"):
            parse_record(
                record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
            )
