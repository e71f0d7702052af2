"""Distributed prefix sums that avoid shuffling an entire group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from geoloom.runtime.staging import checkpoint, stage


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **sums: Column
) -> DataFrame:
    """Add a column for each entry in `sums` with its exclusive prefix sum within the group (0 for the first row).

    Rows are range-partitioned by `keys` and `order`, which must be a total ordering. Each slice of a group (at most one
    per partition) is summed independently, then offset by the totals of the preceding slices.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    rows = checkpoint(
        partitioned.withColumn(
            "_slice", F.struct(*keys, F.spark_partition_id().alias("_range"))
        )
    )
    slice_totals = rows.groupBy("_slice").agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._range"
    )
    offsets = F.struct(
        *(
            _exclusive_running_sum(F.col(name), group_window).alias(name)
            for name in sums
        )
    )
    slice_offsets = stage(slice_totals.select("_slice", offsets.alias("_carried")))

    slice_window = Window.partitionBy("_slice").orderBy(*order)
    prefix_sums = {
        name: F.col("_carried")[name] + _exclusive_running_sum(value, slice_window)
        for name, value in sums.items()
    }
    return (
        rows.join(slice_offsets.join_side(), "_slice")
        .withColumns(prefix_sums)
        .drop("_slice", "_carried")
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
