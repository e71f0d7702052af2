import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geoloom.llm import language_model, queries
from geoloom.llm.bloom import LogFrequencyFilter
from geoloom.llm.language_model import MODEL_BROADCAST_BYTES, BloomLanguageModel
from tests.llm.corpora import frame, id_order, lowered, split_words


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: (id_order(row[0]), *row[1:4]))


def test_exact_counts_and_baseline_on_edge_cases(spark, odd_folder, odd_rows):
    tokenized = [
        (doc_id, [*split_words(lowered(text)), None]) for doc_id, text, _ in odd_rows
    ]
    held_out = {
        doc_id
        for doc_id, _ in tokenized
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id not in held_out
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            doc_id in held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized
    ]
    scores = sort_rows(queries.language_model_scores(spark, odd_folder).collect())
    assert [row[:5] for row in scores] == [row[:5] for row in sort_rows(expected)]
    assert [row[5] for row in scores] == pytest.approx(
        [row[5] for row in sort_rows(expected)], rel=1e-9
    )
    assert all(-math.inf < row[6] < 0 for row in scores)


def test_sharded_scores_match_broadcast_scores(odd_docs, configure):
    model = BloomLanguageModel.train(
        odd_docs.filter("source = 'web'"), order=3, shard_bytes=10_000
    )
    broadcast = sort_rows(model.score(odd_docs).collect())
    configure({MODEL_BROADCAST_BYTES.key: 0})
    sharded = sort_rows(model.score(odd_docs).collect())
    assert model.shards.rows > 5 and [row[:3] for row in sharded] == [
        row[:3] for row in broadcast
    ]
    assert np.allclose(
        [row[3:] for row in sharded], [row[3:] for row in broadcast], rtol=1e-12
    )


def test_held_out_text_scores_above_shuffled_text_and_baseline(spark):
    rng = random.Random(4)

    def sample_markov_chain():
        state = rng.randrange(200)
        return [
            f"w{(state := (7 * state + rng.randrange(3)) % 200)}" for _ in range(60)
        ]

    model = BloomLanguageModel.train(
        frame(
            spark, [(doc_id, " ".join(sample_markov_chain())) for doc_id in range(300)]
        )
    )
    held_out = [sample_markov_chain() for _ in range(20)]
    texts = [*held_out, *(rng.sample(words, len(words)) for words in held_out)]
    scores = (
        model.score(frame(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        row.score > max(row.base_score, shuffled.score) + 30
        for row, shuffled in zip(scores[:20], scores[20:])
    )
    # Shuffled texts contain some valid bigrams by chance, so they only score below the baseline in aggregate.
    assert sum(shuffled.score - shuffled.base_score for shuffled in scores[20:]) < 0


def test_hot_shard_counts_are_aggregated_incrementally(monkeypatch):
    batch = pa.record_batch({"text": [b"the cat and the dog"]})
    partials = list(language_model._count_ngrams([batch] * 50, order=2, shards=1))
    expected_shard = next(language_model._build_shard(iter(partials)))
    monkeypatch.setattr(language_model, "_FOLD_BYTES", 200)
    assert next(language_model._build_shard(iter(partials))) == expected_shard
    assert sorted(np.frombuffer(expected_shard["counts"][0].as_py(), np.int64)) == [
        50,
        50,
        50,
        50,
        100,
    ]


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = BloomLanguageModel.train(frame(spark, []))
    assert list(
        map(tuple, model.score(frame(spark, [(1, "some words")])).collect())
    ) == [(1, 3, 0, 0.0, 0.0)]


def test_bloom_filter_errors_are_rare_and_one_sided():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.minimum(rng.zipf(1.5, len(keys)), 2**50)
    bloom_filter = LogFrequencyFilter.build(keys, counts)
    ratios = bloom_filter.counts(keys) / counts
    assert ratios.min() > 0.7 and np.mean(ratios > 1.42) < 0.02
    assert np.mean(bloom_filter.counts(absent_keys) > 0) < 0.02
