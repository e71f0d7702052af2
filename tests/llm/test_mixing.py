import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geoloom.llm import queries
from geoloom.llm.mixing import mix_sources, plan_mix
from geoloom.llm.prefix_sums import with_prefix_sums
from tests.llm.brute_force import compute_mix_targets
from tests.llm.corpora import frame, collect_row_counts, split_words


def check_plan(plan, rows, weights, share=1.0):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_mix_targets(
        sizes,
        {source: weights.get(source, 0) for source in sizes},
        share * sizes.total(),
        3,
    )
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    for source, target in targets.items():
        source_rows, rate = [row for row in plan if row.source == source], target / (
            sizes[source] or 1
        )
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_weights_are_assigned_round_robin_by_source_name(
    spark, odd_folder, odd_rows, either_scale
):
    names = sorted(
        {source for *_, source in odd_rows}, key=lambda name: (name is None, name)
    )
    plan = queries.source_mixing(spark, odd_folder).collect()
    check_plan(plan, odd_rows, {name: 1 + i % 3 for i, name in enumerate(names)})
    assert all(row.taken == row.copies * row.size for row in plan)


@pytest.mark.parametrize("share", [0.1, 5.0])
def test_named_weights_and_infeasible_budgets(odd_docs, odd_rows, share):
    weights = {"web": 0.5, None: 2, "été": 1, "absent": 9}
    check_plan(plan_mix(odd_docs, weights, share).collect(), odd_rows, weights, share)


def test_mix_matches_planned_copies_regardless_of_partitioning(odd_docs):
    planned_copies = Counter()
    for row in plan_mix(odd_docs.repartition(7), (1, 2, 3)).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix_sources(odd_docs, (1, 2, 3))
    row_counts = collect_row_counts(mixed_df)
    assert mixed_df.dtypes == odd_docs.dtypes and set(row_counts) <= set(
        collect_row_counts(odd_docs)
    )
    assert Counter((row[0], row[3]) for row in row_counts.elements()) == +planned_copies


def test_different_seeds_produce_different_samples(spark):
    docs = frame(spark, [(doc_id, "one two", "web") for doc_id in range(200)])
    first, second = (
        collect_row_counts(
            plan_mix(docs, [1], 0.5, seed=seed).filter("copies = 1"), "doc_id"
        )
        for seed in (0, 1)
    )
    assert len(first) == len(second) == 100 and first != second


def test_prefix_sums_span_range_partitions_of_skewed_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(600).selectExpr("id", "IF(id % 10 = 0, 'rare', NULL) AS key")
    totals, expected = Counter(), Counter()
    for row_id, key in df.collect():
        expected[row_id, key, totals[key]] += 1
        totals[key] += row_id
    assert (
        collect_row_counts(with_prefix_sums(df, ["key"], ["id"], before=F.col("id")))
        == expected
    )
