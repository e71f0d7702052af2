"""Cached token counting, so that each distinct text is encoded only once per tokenizer."""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import corpus
from geoloom.llm.exact_dedup import sha256
from geoloom.llm.scratch import MATERIALIZE_CONF
from geoloom.llm.texts import iter_text_chunks
from geoloom.llm.tokenizer import ENCODE_CHUNK_BYTES, Tokenizer
from geoloom.operators.keyed import top_k_per_group
from geoloom.runtime import storage
from geoloom.runtime.settings import session_defaults
from geoloom.runtime.staging import StagedFrame, checkpoint, stage
from geoloom.runtime.tasks import Batches, map_batches

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens)` for every row, encoding only the distinct texts missing from `cache`.

    The cache is a Parquet table of text digests and counts, partitioned by tokenizer version, and new counts are
    appended to it. Texts are normalised first: nulls become empty strings, then `normalise` is applied if provided.
    An existing cache is queried by digest first, so a small batch only scans it and a rerun shuffles no text.

    Empty texts have zero tokens, and long texts are never truncated. Null and duplicate ids pass through unchanged.
    Other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    folder = f"{storage.qualify_path(spark, cache)}/tokenizer={tokenizer.version}"
    text = (normalise(corpus.content()) if normalise else corpus.content()).cast(
        "binary"
    )
    rows = docs.select(
        corpus.doc_id(), text.alias("text"), sha256(text).alias("digest")
    )
    doc_sizes = rows.select(
        "doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")
    )

    with session_defaults(spark, MATERIALIZE_CONF):
        if storage.exists(spark, folder):
            doc_sizes = checkpoint(doc_sizes)
            digests = stage(doc_sizes.select("digest").distinct())
            cache_misses = stage(
                digests.frame.join(
                    _look_up_cached_counts(digests, folder).hint("merge"),
                    "digest",
                    "anti",
                )
            )
            if cache_misses.rows:
                _append_to_cache(
                    _get_uncached_texts(cache_misses, rows), tokenizer, folder
                )
            cache_entries = _look_up_cached_counts(digests, folder)
        else:
            _append_to_cache(_deduplicate_texts(rows), tokenizer, folder)
            cache_entries = _read_cache(spark, folder)
        # Deduplicate, since concurrent runs may each have appended an entry for the same text.
        token_counts = checkpoint(cache_entries.distinct())
    return doc_sizes.join(token_counts.hint("merge"), "digest").drop("digest")


def _read_cache(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CACHE_SCHEMA).parquet(folder)


def _look_up_cached_counts(wanted: StagedFrame, folder: str) -> DataFrame:
    return _read_cache(wanted.frame.sparkSession, folder).join(
        wanted.join_side(), "digest", "semi"
    )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    return top_k_per_group(
        rows.select("text", "digest"), ["digest"], ["digest"], 1, "_first"
    ).drop("_first")


def _get_uncached_texts(cache_misses: StagedFrame, rows: DataFrame) -> DataFrame:
    """Return one text per missing digest. Filter during the scan if the digests can be broadcast, else deduplicate first."""
    if cache_misses.fits_broadcast:
        return _deduplicate_texts(rows.join(cache_misses.join_side(), "digest", "semi"))
    return _deduplicate_texts(rows).join(cache_misses.join_side(), "digest", "semi")


def _append_to_cache(
    uncached_texts: DataFrame, tokenizer: Tokenizer, folder: str
) -> None:
    map_batches(
        uncached_texts,
        functools.partial(_count_batch_tokens, tokenizer=tokenizer),
        _CACHE_SCHEMA,
    ).write.parquet(folder, "append")


def _count_batch_tokens(batches: Batches, tokenizer: Tokenizer) -> Batches:
    for batch, texts in iter_text_chunks(batches, ENCODE_CHUNK_BYTES):
        _, offsets = tokenizer.encode(texts)
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": np.diff(offsets)})
