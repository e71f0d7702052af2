"""Weighted sums of min-max scaled features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.runtime.staging import stage

Bounds = tuple[float | None, float | None]


@dataclass(frozen=True)
class Term:
    """A min-max scaled feature multiplied by `weight`. `bounds` defaults to the feature's observed range."""

    feature: str
    weight: float
    bounds: Bounds | None = None


def min_max_scale(feature: str, bounds: Bounds) -> Column:
    """Return `(x - low) / (high - low)`, unclamped, or 0 if x is null or the bounds are missing or equal."""
    low, high = bounds
    if low is None or low == high:
        return F.lit(0.0)
    return F.expr(
        f"coalesce(({feature} - {float(low)!r}D) / {float(high - low)!r}D, 0D)"
    )


def with_score(
    df: DataFrame, name: str, terms: Sequence[Term], base: float = 0.0
) -> DataFrame:
    """Add column `name` as `base` plus the sum of the terms. Any missing bounds are computed in a single pass."""
    ranges = {
        term.feature: _min_max(term.feature) for term in terms if term.bounds is None
    }
    if ranges:
        staged = stage(df, **ranges)
        df, ranges = staged.frame, staged.metrics
    weighted_terms = (
        term.weight * min_max_scale(term.feature, term.bounds or ranges[term.feature])
        for term in terms
    )
    return df.withColumn(name, sum(weighted_terms, F.lit(base)))


def feature_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one `(feature, n_values, min_value, max_value)` row per feature, using a single aggregation."""
    summaries = ", ".join(
        f"""named_struct('feature', '{name}', 'n_values', count({name}),
            'min_value', double(min({name})), 'max_value', double(max({name})))"""
        for name in features
    )
    return df.selectExpr(f"array({summaries}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def _min_max(feature: str) -> Column:
    return F.expr(f"array(double(min({feature})), double(max({feature})))")
