"""Skew-tolerant joins, row numbering and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.runtime.settings import HOT_KEY_ROWS, PAIRS_PER_TASK
from geoloom.runtime.staging import StagedFrame, repartition_for_compute, stage

# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
_ROW_BITS = 33

# Streaming rows cannot be counted in advance, so every key gets this many salt buckets.
_STREAM_SALTS = 16


def balanced_join(
    probe: DataFrame,
    build: StagedFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    many_to_many: bool = False,
) -> DataFrame:
    """Perform a skew-tolerant inner, left, semi or anti equi-join on `keys`, with an optional extra `condition`.

    If `build` is small enough, it is broadcast and `probe` is not shuffled. Otherwise both sides are shuffled, and each
    hot key in `probe` is salted across as many tasks as it needs. With `many_to_many`, a key that produces too many
    pairs also counts as hot, and is spread across tasks even if `build` is broadcast.
    """
    probe_cols, build_df, keys = probe.columns, build.frame, list(keys)
    if (
        many_to_many
        and (salt_counts := _estimate_salt_counts(probe, build, keys)) is not None
    ):
        probe, salted_build, salted_keys = salt_hot_keys(
            probe, build_df, keys, salt_counts
        )
        probe = (
            probe
            if salted_keys == keys
            else repartition_for_compute(probe, *salted_keys)
        )
        build_df, keys = (
            (build_df, keys) if build.fits_broadcast else (salted_build, salted_keys)
        )
    elif not build.fits_broadcast and probe.isStreaming:
        probe = probe.withColumn(
            "_salt", F.pmod(_content_hash(probe), F.lit(_STREAM_SALTS))
        )
        build_df, keys = build_df.withColumn(
            "_salt", F.expr(f"explode(sequence(0L, {_STREAM_SALTS - 1}))")
        ), [*keys, "_salt"]
    elif not build.fits_broadcast:
        salt_counts = F.ceil(
            F.count("*") / HOT_KEY_ROWS.value(probe.sparkSession)
        ).alias("_pieces")
        probe, build_df, keys = salt_hot_keys(
            probe, build_df, keys, probe.groupBy(*keys).agg(salt_counts)
        )
    key_aliases = {key: f"_build_{key}" for key in keys}
    keys_equal = F.expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in key_aliases.items())
    )
    build_df = build.derive(build_df.withColumnsRenamed(key_aliases)).join_side()
    joined = probe.join(
        build_df, keys_equal if condition is None else keys_equal & condition, how
    )
    excluded_cols = {"_salt", *key_aliases.values(), *probe_cols}
    return joined.select(
        *probe_cols, *(name for name in joined.columns if name not in excluded_cols)
    )


def _estimate_salt_counts(
    probe: DataFrame, build: StagedFrame, keys: list[str]
) -> DataFrame | None:
    """Estimate salt buckets per key from its pair count. Return None if no key has enough `build` rows to add skew."""
    max_pairs = PAIRS_PER_TASK.value(probe.sparkSession)
    threshold = max(max_pairs // HOT_KEY_ROWS.value(probe.sparkSession), 1)
    if build.rows <= threshold:
        return None
    hot_keys = stage(
        build.frame.groupBy(*keys)
        .agg(F.count("*").alias("_partners"))
        .filter(F.col("_partners") > threshold)
    )
    if not hot_keys.rows:
        return None
    counts = (
        probe.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .join(hot_keys.join_side(), keys, "left")
    )
    return counts.select(
        *keys,
        F.expr(
            f"least(ceil(_rows / {max_pairs} * coalesce(_partners, {threshold})), _rows) AS _pieces"
        ),
    )


def _content_hash(df: DataFrame) -> Column:
    """Hash the non-map columns into a deterministic salt, so a retried task sends each row to the same partition."""
    return F.xxhash64(
        *(name for name, data_type in df.dtypes if "map<" not in data_type)
    )


def salt_hot_keys(
    probe: DataFrame, build: DataFrame, keys: list[str], salt_counts: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt each hot key into the number of buckets in `salt_counts._pieces`. Return both sides and the join keys."""
    hot_keys = stage(salt_counts.filter("_pieces > 1"))
    if not hot_keys.rows:
        return probe, build, keys

    row_hash = _content_hash(probe)
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    salt = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, F.expr("coalesce(_pieces, 1)"))
    )
    all_salts = F.expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
    probe = (
        probe.join(hot_keys.join_side(), keys, "left")
        .withColumn("_salt", salt)
        .drop("_pieces")
    )
    build = (
        build.join(hot_keys.join_side(), keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_pieces")
    )
    return probe, build, [*keys, "_salt"]


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `row_number()` partitioned by `keys`, without sorting an entire group in one task.

    `order` must be a total ordering. Rows are range-partitioned and sorted, and the window function runs only over each
    group's per-partition row counts.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    staged = stage(sorted_df.withColumn("_row", F.monotonically_increasing_id()))
    rows = staged.frame.withColumn(
        "_slice", F.struct(*keys, F.shiftright("_row", _ROW_BITS).alias("_range"))
    )
    slice_stats = rows.groupBy("_slice").agg(
        F.count("*").alias("_size"), F.max("_row").alias("_last")
    )
    running_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._range"
    )
    offsets = staged.derive(
        slice_stats.select(
            "_slice",
            (F.sum("_size").over(running_window) - F.col("_last")).alias("_shift"),
        )
    )
    return rows.join(offsets.join_side(), "_slice").select(
        *df.columns, F.expr("_row + _shift").alias(output_col)
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that ranks highest by the `precedence` columns. Nulls rank lowest."""
    return top_k_per_group(
        df, keys, [F.desc_nulls_last(column) for column in precedence], 1, "_rank"
    ).drop("_rank")


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Upsert `changes` into `target`, keeping the row with the highest `precedence` for each key.

    `target` must have one row per non-null key. Rows with no matching change bypass the merge. Stale changes,
    duplicates and arrival order do not affect the result.
    """
    latest_changes = stage(
        get_latest_records(changes.select(*target.columns), keys, precedence)
    )
    changed_keys = latest_changes.select(*keys).join_side()
    unmatched, matched = (
        target.join(changed_keys, list(keys), how) for how in ("anti", "semi")
    )
    return unmatched.unionByName(
        get_latest_records(matched.unionByName(latest_changes.frame), keys, precedence)
    ).select(*target.columns)
