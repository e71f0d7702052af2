"""Helpers for comparing results while ignoring row order."""

import math
from collections import defaultdict

import pyarrow as pa


def collect_rows(result):
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, rel=1e-9, absolute=1e-18):
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), (actual_row, expected_row)
        assert all(
            _values_match(a, b, rel, absolute) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def group_by_key(pairs):
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def max_non_null(values):
    return max((value for value in values if value is not None), default=None)


def least(values):
    return min((value for value in values if value is not None), default=None)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as untruncated text."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _values_match(a, b, rel, absolute):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]
