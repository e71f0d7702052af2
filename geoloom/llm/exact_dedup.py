"""Exact deduplication that tolerates heavy skew, such as one text making up much of the corpus.

Duplicates are aggregated in three stages: within each task, per digest and salt, and finally across salts. Every stage
groups by the full text as well as its digest, so hash collisions never merge distinct texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.llm import corpus
from geoloom.llm.scratch import MATERIALIZE_CONF
from geoloom.operators.keyed import salt_hot_keys
from geoloom.runtime.settings import HOT_KEY_ROWS, session_defaults
from geoloom.runtime.staging import stage

# If a text appears in a million tasks, each of the two merge stages sees about a thousand rows of it per group.
NUM_SALTS = 1024

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(
    docs: DataFrame, num_salts: int = NUM_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, digest)` for every row, marking the largest id per text as kept.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids sort lowest.
    Rows with the same id and text each count towards `group_size` and get the same `kept` flag. Other columns are
    ignored, and empty input produces empty output.
    """
    df = docs.select(
        corpus.doc_id(), corpus.content(), digest(corpus.content()).alias("digest")
    )
    groups_df = _aggregate_with_salt(
        df.withColumn("group_size", F.lit(1)), num_salts, doc_id=F.max, group_size=F.sum
    )
    collision_text_expr = (
        "IF(count(*) OVER (PARTITION BY digest) > 1, text, NULL) AS own"
    )
    groups_df = groups_df.selectExpr(
        "digest", "doc_id AS keep_id", "group_size", collision_text_expr
    )
    with session_defaults(docs.sparkSession, MATERIALIZE_CONF):
        staged = stage(groups_df, collisions=F.count("own"))

    # Shuffle the text a third time only if there is a digest collision to resolve.
    text_matches = (
        F.expr("own IS NULL OR own = text")
        if staged.metrics["collisions"]
        else F.lit(True)
    )
    df = df if staged.metrics["collisions"] else df.drop("text")
    num_splits = F.ceil(
        F.col("group_size") / HOT_KEY_ROWS.value(docs.sparkSession)
    ).alias("_pieces")
    df, groups_df, join_keys = salt_hot_keys(
        df, staged.frame, ["digest"], staged.frame.select("digest", num_splits)
    )
    joined_df = df.join(groups_df.hint("merge"), join_keys).filter(text_matches)
    return joined_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, num_salts: int = NUM_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Return exactly one unchanged row per distinct text, chosen from the rows `exact_duplicates` marks as kept."""
    df = docs.select(corpus.doc_id(), corpus.content(), F.struct("*").alias("document"))
    # Shuffle only one copy of the text, as the grouping key. The struct field just records whether it was null.
    stripped_doc = F.col("document").withField(
        "text", F.substring("document.text", 1, 0)
    )
    df = df.select(
        "text",
        digest(F.col("text")).alias("digest"),
        F.struct("doc_id", corpus.tie_breaker(docs)).alias("precedence"),
        stripped_doc.alias("document"),
    )
    deduplicated_df = _aggregate_with_salt(
        df,
        num_salts,
        precedence=F.max,
        document=lambda name: F.max_by(name, "precedence"),
    )
    restored_doc = F.col("document").withField(
        "text", F.concat("document.text", "text")
    )
    return deduplicated_df.select(restored_doc.alias("document")).select("document.*")


def _aggregate_with_salt(
    df: DataFrame, num_salts: int, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Aggregate to one row per `digest` and `text`, reducing each column in `agg_funcs` with its function.

    All rows in a task get the same salt, so Spark's partial aggregation leaves one row per text before the shuffle.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    salted_df = df.withColumn("salt", F.spark_partition_id() % num_salts)
    partial_df = salted_df.groupBy("digest", "text", "salt").agg(*agg_exprs)
    return partial_df.repartition("digest").groupBy("digest", "text").agg(*agg_exprs)
