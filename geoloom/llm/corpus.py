"""Shared schema and helpers for corpus operators. A document is a row with an integer `doc_id` and a `text` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from geoloom.operators.keyed import top_k_per_group
from geoloom.runtime.staging import get_shuffle_partitions, repartition_small_scan

# A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite join key that identifies a document even when ids are null or duplicated.
DOC_KEY_COLUMNS = ["rank", "variant"]

_NULL_ID_RANK = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def content() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_rank() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return F.coalesce(doc_id(), F.lit(_NULL_ID_RANK)).alias("rank")


def build_doc_key(*extra_columns: Column | str) -> tuple[Column, Column]:
    """Build the `DOC_KEY_COLUMNS`. Rows with the same id, text and `extra_columns` get the same key."""
    return doc_rank(), F.xxhash64(content(), *extra_columns).alias("variant")


def select_text_bytes(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` plus `text` as UTF-8 bytes, partitioned so that text-processing tasks use every core."""
    return repartition_small_scan(
        docs.select(*columns, content().cast("binary").alias("text"))
    )


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(content()))).first()[0] or 0


def group_by_round_robin(
    df: DataFrame, group_column: str, num_groups: int
) -> GroupedData:
    """Group by a zero-based id, partitioning similarly sized groups round-robin. Hash partitioning would cause skew."""
    return df.repartitionById(
        min(num_groups, get_shuffle_partitions(df.sparkSession)), group_column
    ).groupBy(group_column)


def join_documents(
    docs: DataFrame, selected_df: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Join each row of `selected_df` to one full row of `docs` on `DOC_KEY_COLUMNS`, added as the `document` struct."""
    keyed_df = docs.select(
        *build_doc_key(*extra_columns), F.struct("*").alias("document")
    )
    return (
        top_k_per_group(keyed_df, DOC_KEY_COLUMNS, [tie_breaker(docs)], 1, "_first")
        .drop("_first")
        .join(selected_df, DOC_KEY_COLUMNS)
    )


def tie_breaker(docs: DataFrame) -> Column:
    """Return a deterministic sort key for `document` structs with identical text, regardless of their field types."""
    non_text_fields = [
        F.col("document")[name] for name in docs.columns if name.lower() != "text"
    ]
    return F.xxhash64(F.struct(*non_text_fields).cast("string"))
