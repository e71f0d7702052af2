"""Stream sessionization that supports arbitrarily late events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoloom.runtime.staging import stage
from geoloom.streaming.sinks import UpsertTable, process_available_batches


def sessionize_stream(
    events_df: DataFrame,
    root: str,
    key_cols: Sequence[str],
    time_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Process all available events and return one `(*key_cols, started_at, ended_at, num)` row per session.

    Consecutive events for a key share a session if they are at most `gap_seconds` apart.

    Spark's session windows require a watermark and drop late events, so sessions are persisted in a table instead.
    Each micro-batch is pre-aggregated into gap-length time buckets, whose events always share a session. This limits
    skew: a hot key has no more buckets than a low-volume key seen just as regularly. Buckets are merged with the stored
    sessions for their keys, and only changed sessions are upserted. A session merged into an earlier one remains as a
    tombstone with `num = 0`.
    """
    gap_micros = gap_seconds * 1_000_000
    session_table = UpsertTable(
        events_df.sparkSession, f"{root}/table", [*key_cols, "started_at"]
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        buckets = batch_df.groupBy(
            *key_cols, F.floor(F.unix_micros(time_col) / gap_micros).alias("slot")
        )
        time_bounds = F.min(time_col).alias("started_at"), F.max(time_col).alias(
            "ended_at"
        )
        buckets = stage(buckets.agg(*time_bounds, F.count("*").alias("num")))
        intervals_df = buckets.frame.drop("slot").withColumn("is_new", F.lit(True))
        if batch_id:
            stored_df = session_table.read(batch_id - 1, only=buckets.select(*key_cols))
            intervals_df = intervals_df.unionByName(
                stored_df.withColumn("is_new", F.lit(False))
            )
        session_table.upsert(
            _merge_changed_sessions(intervals_df, key_cols, gap_micros), batch_id
        )

    process_available_batches(events_df, root, upsert_sessions)
    return (
        session_table.read()
        .filter("num > 0")
        .select(*key_cols, "started_at", "ended_at", "num")
    )


def _merge_changed_sessions(
    intervals_df: DataFrame, key_cols: Sequence[str], gap_micros: int
) -> DataFrame:
    key_window = Window.partitionBy(*key_cols).orderBy("started_at", "is_new")
    prev_max_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.unix_micros("started_at") - F.unix_micros(prev_max_end) > gap_micros,
        F.lit(True),
    )
    sessionized_df = intervals_df.withColumn("opens", is_session_start).withColumn(
        "session", F.count_if("opens").over(key_window)
    )
    session_window = Window.partitionBy(*key_cols, "session")
    merged_df = sessionized_df.select(
        *key_cols,
        "started_at",
        F.max("ended_at").over(session_window).alias("ended_at"),
        F.when(F.col("opens"), F.sum("num").over(session_window))
        .otherwise(0)
        .alias("num"),
        (
            F.max("is_new").over(session_window) & (F.col("opens") | ~F.col("is_new"))
        ).alias("changed"),
    )
    return merged_df.filter("changed").drop("changed")
