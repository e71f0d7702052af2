"""Test that every corpus job returns the same rows despite repeated shuffle file loss."""

import pytest

import corpus_pipeline
from geoloom.llm import queries
from tests.llm.corpora import collect_row_counts
from tests.support.faults import losing_workers

JOBS = [
    queries.best_fit_packing,
    queries.language_model_scores,
    queries.suffix_array_dedup,
    queries.minhash_near_dedup,
    queries.substring_dedup,
    queries.quality_rules,
    queries.source_mixing,
    queries.token_counts,
    queries.token_records,
    queries.exact_dedup,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_worker_loss(spark, odd_folder, job):
    expected = collect_row_counts(job(spark, odd_folder))
    with losing_workers(spark) as injected_failures:
        actual = collect_row_counts(job(spark, odd_folder))
    assert injected_failures and actual == expected
