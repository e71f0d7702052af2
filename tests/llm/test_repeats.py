"""Tests for deduplicating repeated byte sequences and word sequences."""

import hashlib
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoloom.llm import queries
from geoloom.llm.anchors import MinimizerSampler
from geoloom.llm.relative_lz import ReferenceBlock, remove_repeated_words
from geoloom.llm.suffix_index import SuffixIndex, remove_repeated_bytes
from geoloom.llm.texts import TextBatch, bounds_of, window_hashes
from geoloom.runtime import storage
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import frame, generate_text, collect_row_counts, split_words


def collect_dedup_rows(df):
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row.text) for row in df.collect()
    )


def expected_byte_dedup(rows, min_length):
    return remove_duplicate_spans(
        [(row[0], (row[1] or "").encode()) for row in rows], min_length, bytes
    )


def expected_word_dedup(rows, min_length):
    return remove_duplicate_spans(
        [(row[0], tuple(split_words(row[1]))) for row in rows], min_length, " ".join
    )


def generate_overlapping_texts(seed, separator):
    """Generate texts from slices of earlier ones, using a small alphabet to produce all kinds of overlapping matches."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(120):
        text = []
        for _ in range(rng.randrange(6)):
            source = rng.choice(texts)
            start = rng.randrange(30)
            text += source[start : start + rng.randrange(40)] + rng.choices(
                "abc", k=rng.randrange(12)
            )
        texts.append(text)
    return list(zip(rng.sample(range(1000), len(texts)), map(separator.join, texts)))


def test_suffix_array_dedup_handles_edge_cases(spark, odd_folder, odd_rows):
    expected = Counter(
        (doc_id, size, removed, len(spans), hashlib.sha256(remaining).hexdigest())
        for doc_id, size, removed, spans, remaining in expected_byte_dedup(
            odd_rows, 50
        ).elements()
    )
    assert collect_row_counts(queries.suffix_array_dedup(spark, odd_folder)) == expected


def test_substring_dedup_handles_edge_cases(spark, odd_folder, odd_rows):
    expected = Counter(
        (doc_id, size, removed, hashlib.sha256(remaining.encode()).hexdigest())
        for doc_id, size, removed, _, remaining in expected_word_dedup(
            odd_rows, 50
        ).elements()
    )
    assert collect_row_counts(queries.substring_dedup(spark, odd_folder)) == expected


@pytest.mark.parametrize("shard_bytes", [600, 1 << 20])
def test_overlapping_byte_matches_with_many_shards_and_hot_seeds(spark, shard_bytes):
    rows = generate_overlapping_texts(1, "")
    assert collect_dedup_rows(
        remove_repeated_bytes(frame(spark, rows), 16, 3, shard_bytes)
    ) == expected_byte_dedup(rows, 16)


@pytest.mark.parametrize("block_words", [300, 1 << 20])
def test_overlapping_word_matches_with_many_blocks_and_hot_seeds(spark, block_words):
    rows = generate_overlapping_texts(2, " ")
    assert collect_dedup_rows(
        remove_repeated_words(frame(spark, rows), 12, block_words)
    ) == expected_word_dedup(rows, 12)


def test_suffix_index_updates_incrementally_and_compacts_levels(spark, tmp_path):
    rng = random.Random(3)
    shared_passages = [generate_text(rng, 30) for _ in range(4)]
    rows = [
        (doc_id, f"{generate_text(rng, 40)} {rng.choice(shared_passages)}")
        for doc_id in range(50)
    ]
    for batch_start in range(0, 50, 10):
        index = SuffixIndex.open(spark, str(tmp_path), shard_bytes=4096)
        index.add(frame(spark, rows[batch_start : batch_start + 10]))
        index.save()
    assert len(index.levels) == 2 and index.levels[0].bits > index.levels[1].bits

    deduped_df = index.remove_repeats(
        frame(spark, rows), newest=frame(spark, rows[40:])
    )
    assert collect_dedup_rows(deduped_df) == Counter(
        row for row in expected_byte_dedup(rows, 50) if row[0] >= 40
    )
    with pytest.raises(ValueError, match="50 bytes"):
        SuffixIndex.open(spark, str(tmp_path), min_length=20)


def test_interrupted_save_preserves_previous_index(spark, tmp_path):
    index = SuffixIndex.open(spark, str(tmp_path))
    write_bytes = storage.write_bytes
    index.add(frame(spark, [(1, generate_text(random.Random(1), 40))]))
    index.save()

    def fail_mid_write(spark, path, content):
        write_bytes(spark, path, content[: len(content) // 2])
        raise InterruptedError

    with mock.patch.object(storage, "write_bytes", fail_mid_write), pytest.raises(
        InterruptedError
    ):
        index.save()
    SuffixIndex.open(spark, str(tmp_path)).save()
    assert SuffixIndex.open(spark, str(tmp_path)).levels == index.levels


@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("ab", min_size=1, max_size=20)),
        min_size=1,
        max_size=7,
    )
)
@settings(deadline=None)
def test_lz_factors_are_longest_matches_in_earlier_documents(passages):
    ranks, texts = zip(*passages)
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1]
    block = ReferenceBlock(symbols, bounds_of(list(map(len, texts))), np.array(ranks))
    expected = []
    for rank, text, start in zip(ranks, texts, block.starts):
        reference, offset = (
            "|".join(
                other_text for other_rank, other_text in passages if other_rank < rank
            ),
            0,
        )
        while offset < len(text):
            length = max(
                n
                for n in range(len(text) - offset + 1)
                if text[offset : offset + n] in reference
            )
            expected.append((start + offset, length))
            offset += max(length, 1)
    assert list(zip(*block.factorise())) == expected


@given(
    st.lists(st.text("ab ", max_size=70), min_size=1, max_size=6),
    st.integers(1, 8),
    st.integers(0, 5),
)
@settings(deadline=None)
def test_identical_windows_select_same_anchor(texts, seed_length, max_offset):
    sampler = MinimizerSampler(seed_length + max_offset, seed_length)
    batch = TextBatch.of(pa.array(texts))
    word_spans = batch.words()
    words = [word for text in texts for word in text.split()]
    probe_hashes = window_hashes(
        batch.fingerprints(word_spans.starts, word_spans.ends), sampler.probe
    )
    offsets, window_count = {}, 0
    for anchor, span_start, span_end in zip(
        *sampler.choose(probe_hashes, word_spans.bounds)
    ):
        for start in range(span_start, span_end - sampler.window + 1):
            assert 0 <= anchor - start <= max_offset
            assert (
                offsets.setdefault(
                    tuple(words[start : start + sampler.window]), anchor - start
                )
                == anchor - start
            )
            window_count += 1
    assert window_count == sum(
        max(len(text.split()) - sampler.window + 1, 0) for text in texts
    )
