"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Every document in a source has the same expected number of copies: the source's target size divided by its actual size.
The cumulative sum of these values, shifted by a random offset per source, assigns each document an interval. The
document is sampled once for each integer in that interval.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.llm import corpus
from geoloom.llm.prefix_sums import with_prefix_sums
from geoloom.operators.keyed import balanced_join
from geoloom.runtime.staging import (
    StagedFrame,
    checkpoint,
    repartition_small_scan,
    stage,
)

# A mapping of source to weight (0 if omitted), or a sequence of weights assigned round-robin to sources sorted by name.
Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so they do not depend on how rows are partitioned.
_DECIMAL_TYPE = "decimal(24, 12)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `(doc_id, source, size, source_size, target, copies)` for every row, with sizes in words.

    The word budget is `share` times the corpus word count, split across sources by weight. Each target is capped at
    `max_copies` times the source size, and the excess is redistributed to the other sources by weight. Documents are
    sorted by size, so a source's sampled word count differs from its target by less than its longest document.

    A null source is treated as a separate source and sorts last. Null or empty texts have size 0 and are sampled
    normally, unless their entire source has no words. Long texts are not truncated. Duplicate rows are sampled
    separately, and ties are broken by hash, so results are deterministic. Ids may be null, other columns are ignored,
    and empty input produces empty output.
    """
    plan = _build_sampling_plan(docs, weights, share, max_copies, seed)
    return plan.selectExpr(
        "doc_id", "source.name AS source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, as many times as `plan_mix` specifies.

    Rows with the same id, source and text are all represented by one of those rows.
    """
    sampled = _build_sampling_plan(docs, weights, share, max_copies, seed).filter(
        "copies > 0"
    )
    copies = sampled.groupBy(*corpus.DOC_KEY_COLUMNS).agg(
        F.sum("copies").alias("copies")
    )
    rows = corpus.join_documents(docs, copies, _source_join_key())
    return rows.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "document.*"
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to build a null-safe join key that sorts nulls last."""
    name = F.col("source").cast("string")
    return F.struct(name.isNull().alias("unnamed"), name.alias("name")).alias("source")


def _build_sampling_plan(
    docs: DataFrame, weights: Weights, share: float, max_copies: int, seed: int
) -> DataFrame:
    size = (
        F.regexp_count(corpus.content(), F.lit(corpus.WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    columns = (
        corpus.doc_id(),
        *corpus.build_doc_key(_source_join_key()),
        _source_join_key(),
        size,
        row_id,
    )
    doc_sizes = checkpoint(
        repartition_small_scan(docs.select("doc_id", "source", "text")).select(*columns)
    )
    sources = _assign_source_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )

    rows = balanced_join(
        doc_sizes, _compute_source_targets(sources, share, max_copies), ["source"]
    )
    rows = rows.withColumn(
        "expected",
        F.expr("coalesce(try_divide(target, source_size), 0)").cast(_DECIMAL_TYPE),
    )
    sort_keys = ["size", F.xxhash64(F.lit(seed), *corpus.DOC_KEY_COLUMNS), "row"]
    rows = with_prefix_sums(rows, ["source"], sort_keys, before=F.col("expected"))

    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / 10**9).cast(
        _DECIMAL_TYPE
    )
    start = F.col("before").cast(_DECIMAL_TYPE) + offset
    return rows.withColumn(
        "copies", (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    )


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mix needs weights, none of them negative")
    if isinstance(weights, Mapping):
        weight_index = (
            F.array_position(
                F.lit(list(weights)).cast("array<string>"), F.col("source.name")
            )
            - 1
        )
        null_source_index = list(weights).index(None) if None in weights else -1
        sources = sources.withColumn(
            "turn", F.coalesce(weight_index, F.lit(null_source_index))
        )
    else:
        sources = with_prefix_sums(sources, [], ["source"], turn=F.lit(1))
        sources = sources.withColumn("turn", F.col("turn") % len(values))
    weight = F.get(F.lit([float(value) for value in values]), F.col("turn").cast("int"))
    return sources.select(
        "source", "source_size", F.coalesce(weight, F.lit(0.0)).alias("weight")
    )


def _compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> StagedFrame:
    """Allocate the word budget by water-filling: each source gets the same words per unit of weight, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that only the first k are capped gives a lower
    bound on the fill level that is exact for the true k, so the level is the maximum over all k.
    """
    capped = sources.withColumn(
        "cap", F.expr(f"IF(weight > 0, {max_copies} * source_size, 0)")
    )
    staged = stage(capped, words=F.sum("source_size"), weight=F.sum("weight"))
    budget = share * (staged.metrics["words"] or 0)
    total_weight = staged.metrics["weight"] or 0.0

    sort_keys = [F.expr("try_divide(cap, weight)"), "source"]
    prefix_sums = with_prefix_sums(
        staged.frame.filter("weight > 0"),
        [],
        sort_keys,
        caps=F.col("cap"),
        weights=F.col("weight"),
    )
    level = (
        prefix_sums.agg(
            F.max(F.try_divide(budget - F.col("caps"), total_weight - F.col("weights")))
        ).first()[0]
        or 0.0
    )
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    return staged.derive(
        staged.frame.select("source", "source_size", target.alias("target"))
    )
