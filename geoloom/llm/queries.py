"""One job per corpus operator. Each reads a data folder's `documents` table and returns a row per document or chunk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.corpus import read_documents
from geoloom.llm.exact_dedup import exact_duplicates
from geoloom.llm.language_model import BloomLanguageModel
from geoloom.llm.minhash import MinHash
from geoloom.llm.mixing import plan_mix
from geoloom.llm.near_dedup import near_duplicates
from geoloom.llm.packing import best_fit, cut_pieces
from geoloom.llm.quality import BASE_RULES, quality_report
from geoloom.llm.records import read_records, write_records
from geoloom.llm.relative_lz import remove_repeated_words
from geoloom.llm.suffix_index import remove_repeated_bytes
from geoloom.llm.token_counts import count_tokens
from geoloom.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from geoloom.runtime.storage import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the placement of each chunk."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's placement, with a checksum in place of its token ids. Documents end with token id 0."""
    chunks = cut_pieces(
        docs, Tokenizer.load(docs.sparkSession, BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    return best_fit(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on 90% of them. A checksum of `doc_id` selects the held-out set."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.expr("crc32(string(doc_id)) % 10 <=> 0")
    model = BloomLanguageModel.train(docs.filter(~is_held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    columns = (
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(docs).select(*columns)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document. Return removal counts and a hash of the remaining text."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size AS n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(text, 256) AS kept_sha256",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% similarity over four-word shingles, and keep the smallest id in each cluster."""
    return near_duplicates(read_documents(spark, data_dir), MinHash(shingle_words=4))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences seen in an earlier document. Return removal counts and a hash of the remaining text."""
    deduplicated = remove_repeated_words(read_documents(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "size AS n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and list the rules it fails."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_report(read_documents(spark, data_dir)).select(
        "doc_id", *count_columns, base_failed, "kept", failed_rules
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with at most three copies of each."""
    plan = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count tokens per document and flag documents over `limit`. Pass a `cache` folder to reuse counts between runs."""
    tokenizer = Tokenizer.load(spark, BYTE_TOKENIZER, tokenizer_dir)
    counts = count_tokens(
        read_documents(spark, data_dir),
        tokenizer,
        resolve_output_folder(spark, cache, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document as a record of token ids ending with id 1, then read back and summarize each record."""
    folder = resolve_output_folder(spark, output, "records")
    tokenizer = Tokenizer.load(spark, WORD_TOKENIZER, tokenizer_dir)
    write_records(read_documents(spark, data_dir), tokenizer, end_id=1, folder=folder)
    n_tokens_expr = f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens"
    return read_records(spark, folder).selectExpr(
        "doc_id", "start", n_tokens_expr, "crc32(ids) AS ids_crc32"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts, and keep the document with the largest id in each group."""
    groups = exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
