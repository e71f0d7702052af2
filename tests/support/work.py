"""Helpers for inspecting how Spark partitions and batches a DataFrame."""

import re

import pyarrow as pa

from tests.support.compare import get_physical_plan


def count_scan_batches(df):
    """Count the columnar batches produced by the DataFrame's only Parquet scan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    (scan,) = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return scan.executeColumnar().count()


def get_shuffle_partition_counts(df, column):
    """Return the partition count of each planned hash shuffle whose input includes `column`."""
    shuffles = re.findall(
        r"\) Exchange\nInput.*?: (.*)\nArguments: hashpartitioning\(.*, (\d+)\), ",
        get_physical_plan(df),
    )
    return [
        int(num_partitions)
        for columns, num_partitions in shuffles
        if re.search(rf"\b{column}#", columns)
    ]


def get_max_python_batch_bytes(df):
    """Return the size in bytes of the largest Arrow batch sent to Python when one task processes all rows."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return (
        df.coalesce(1)
        .mapInArrow(get_batch_sizes, "size bigint")
        .groupBy()
        .max()
        .first()[0]
    )
