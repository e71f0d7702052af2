import random
from collections import Counter

from geoloom.llm import queries
from geoloom.llm.quality import Rule, drop_low_quality, quality_report
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpora import frame, generate_text, collect_row_counts

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def test_counts_and_base_failed_flag_on_edge_cases(spark, odd_folder, odd_rows):
    report = queries.quality_rules(spark, odd_folder)
    counts = [(doc_id, *compute_quality_counts(text)) for doc_id, text, _ in odd_rows]
    expected = Counter(
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts
    )
    assert (
        collect_row_counts(report, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    )
    assert report.filter("base_failed AND kept").isEmpty()


def test_counts_on_highly_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", "\r\n", "#\t", "🙂\x0c"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(45))))
        for doc_id in range(400)
    ]
    expected = Counter((doc_id, *compute_quality_counts(text)) for doc_id, text in rows)
    assert (
        collect_row_counts(quality_report(frame(spark, rows)), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_each_rule_rejects_its_violating_document(spark):
    rng = random.Random(2)
    lines = [generate_text(rng, 20).replace("\n", " ") for _ in range(12)]
    # Synthetic low-quality documents, each violating exactly one rule.
    bad_docs = {
        "length": "Too short to keep.",
        "repetition": " ".join(lines[:3] * 2),
        "word_length": " ".join(f"the {'x' * 40}{i}" for i in range(30)),
        "symbols": " | ".join(" ".join(lines).split()),
        "stop_words": " ".join(f"item{i}" for i in range(80)),
        "duplicate_lines": "\nRead more\n".join(lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "...\r\n".join(lines),
    }
    report = (
        quality_report(frame(spark, enumerate([*bad_docs.values(), "\n".join(lines)])))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in report] == [*([name] for name in bad_docs), []]
    assert [row.kept for row in report] == [False] * len(bad_docs) + [True]


def test_ratio_thresholds_are_inclusive(spark):
    docs = frame(
        spark,
        [(count, "# " * count + "a " * (100 - count)) for count in (6, 7, 29, 30)],
    )
    filtered_df = drop_low_quality(
        docs, [Rule("symbols", "n_symbols", "n_words", least=0.07, most=0.29)]
    )
    assert collect_row_counts(filtered_df, "doc_id") == Counter([(7,), (29,)])


def test_filter_preserves_columns_and_uses_no_python_udfs(odd_docs, capsys):
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes and collect_row_counts(
        filtered_df
    ) <= collect_row_counts(odd_docs)
    assert collect_row_counts(filtered_df, "doc_id") == collect_row_counts(
        quality_report(odd_docs).filter("kept"), "doc_id"
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Generate") == 1 and "Python" not in plan and "Arrow" not in plan


def test_kept_flag_agrees_with_quality_labels(spark, sample):
    labels = spark.read.parquet(f"{sample.folder}/labels.parquet")
    report = queries.quality_rules(spark, sample.folder).filter("NOT base_failed")
    confusion = collect_row_counts(report.join(labels, "doc_id"), "quality", "kept")
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.15 * confusion[0, False]
    )
