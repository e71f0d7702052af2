"""Tests for corpus jobs on empty input, parity with reference SQL where available, and the end-to-end pipeline."""

import re
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from geoloom.llm import queries, sql
from geoloom.llm.__main__ import JOBS, main
from geoloom.llm.corpus import read_documents
from geoloom.llm.scratch import Tables, scratch_tables
from geoloom.runtime import storage
from tests.llm.corpora import collect_row_counts

EXPECTED_COLUMNS = {
    queries.best_fit_packing: "doc_id piece:int start length ids_crc32 sequence_id offset",
    queries.language_model_scores: """doc_id held_out:boolean n_tokens n_known train_tokens base_score:double
        score:double""",
    queries.suffix_array_dedup: "doc_id n_bytes n_removed n_spans kept_sha256:string",
    queries.minhash_near_dedup: "doc_id n_shingles component_id kept:boolean",
    queries.substring_dedup: "doc_id n_words n_removed kept_sha256:string",
    queries.quality_rules: """doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed:boolean
        kept:boolean failed_rules:string""",
    queries.source_mixing: "doc_id size source_size target:double taken copies:int source:string",
    queries.token_counts: "doc_id n_bytes n_tokens over_limit:boolean",
    queries.token_records: "doc_id start n_tokens ids_crc32",
    queries.exact_dedup: "doc_id keep_id group_size kept:boolean text_sha256:string",
    corpus_pipeline.run: "doc_id piece:int start length ids_crc32 sequence_id offset",
}


@pytest.mark.parametrize("job", EXPECTED_COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_folder, job
):
    result = job(spark, empty_folder)
    assert result.dtypes == [
        (*column.split(":"), "bigint")[:2] for column in EXPECTED_COLUMNS[job].split()
    ]
    assert result.collect() == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_dedup, sql.EXACT_DEDUP_SQL),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["exact_dedup", "substring_dedup"],
)
def test_jobs_match_reference_sql(spark, sample, job, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample.folder}/documents.parquet").create_view(
        "documents"
    )
    assert collect_row_counts(job(spark, sample.folder)) == Counter(
        connection.sql(statement).fetchall()
    )


def test_pipeline_matches_running_stages_sequentially(spark, odd_folder, tmp_path):
    docs = read_documents(spark, odd_folder)
    stage_outputs = [collect_row_counts(docs)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, odd_folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(collect_row_counts(docs))
    raw, filtered, deduped, near_deduped, mixed = stage_outputs
    assert (
        raw > filtered > deduped > near_deduped
        and set(mixed) <= set(near_deduped)
        and max(mixed.values()) == 3
    )

    packed_df = corpus_pipeline.run(spark, odd_folder)
    assert packed_df.collect() == packed_df.collect()
    assert collect_row_counts(packed_df.filter("piece = 0"), "doc_id") == Counter(
        row[:1] for row in mixed.elements()
    )


def test_documentation_example_runs(spark, odd_folder, tmp_path):
    guide = (Path(__file__).resolve().parents[2] / "docs/corpus.md").read_text("utf-8")
    exec(
        re.search("```python(.*?)```", guide, re.DOTALL)[1],
        {"spark": spark, "data": odd_folder, "out": tmp_path},
    )
    assert (
        spark.read.parquet(f"{tmp_path}/sequences")
        .selectExpr("max(octet_length(ids))")
        .first()[0]
        == 4 * 2048
    )


def test_cli_exposes_all_jobs_and_forwards_options(spark, odd_folder, tmp_path):
    assert {*JOBS, corpus_pipeline.run} == set(EXPECTED_COLUMNS)
    main(
        [
            "token_counts",
            odd_folder,
            "--cache",
            f"{tmp_path}/cache",
            "--limit",
            "9",
            "--result",
            f"{tmp_path}/rows",
        ]
    )
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/rows")
    ) == collect_row_counts(queries.token_counts(spark, odd_folder, limit=9))
    assert spark.read.parquet(f"{tmp_path}/cache").count()


def test_scratch_store_only_deletes_tables_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    Tables(spark, str(tmp_path)).discard("theirs")
    assert (tmp_path / "theirs").exists()
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as tables:
        path = tables.path(tables.write(spark.range(3), "numbers"))
        assert storage.exists(spark, path)
        raise ZeroDivisionError
    assert not storage.exists(spark, path)
