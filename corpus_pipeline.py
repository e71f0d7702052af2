"""Pipeline that turns raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every stage except the
last returns rows of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.llm.corpus import read_documents
from geoloom.llm.exact_dedup import drop_exact_duplicates
from geoloom.llm.mixing import mix_sources
from geoloom.llm.near_dedup import drop_near_duplicates
from geoloom.llm.quality import drop_low_quality
from geoloom.llm.queries import SOURCE_WEIGHTS, build_packing_plan
from geoloom.llm.scratch import scratch_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Documents with null or empty text are dropped."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share of the word count matches its weight.

    A document appears at most three times. Null is treated as a separate source.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign document chunks to positions in 2,048-token sequences. Copies from mixing are packed independently."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`. An empty table produces an empty result.

    Each intermediate result is written as Parquet to the shared directory, read back, and deleted once the next one
    has been written. The final stage checkpoints the data it needs.
    """
    docs = read_documents(spark, sf_dir)
    previous_tables = []
    with scratch_tables(spark) as tables:
        for name, stage in STAGES[:-1]:
            stage_df = stage(spark, docs, sf_dir)
            stage_table = tables.write(stage_df, name)
            tables.discard(*previous_tables)
            docs, previous_tables = spark.read.schema(stage_df.schema).parquet(
                tables.path(stage_table)
            ), [stage_table]
        return STAGES[-1][1](spark, docs, sf_dir)
