"""Spatial functions exposed to Spark SQL under their conventional, case-insensitive `ST_` and `RS_` names.

Native expressions are registered as SQL functions, which Catalyst inlines and constant-folds; the rest are Arrow UDFs.
A SQL join on a spatial predicate has no grid index and compares all row pairs, so use `spatial_join` or `AreaIndex`
for large tables.
"""

from __future__ import annotations

import re
import weakref

from pyspark.sql import DataFrame, SparkSession

from geoloom.runtime.tasks import BatchFunction
from geoloom.sql.definitions import DEFINITIONS

_registered = weakref.WeakKeyDictionary()


def register_functions(spark: SparkSession) -> None:
    """Register all spatial functions in the session."""
    _register_referenced_functions(spark, " ".join(DEFINITIONS))


def spatial_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Register the spatial functions a query references and run it, binding `params` to its `:name` markers."""
    _register_referenced_functions(spark, text)
    return spark.sql(text, args=params)


def _register_referenced_functions(spark: SparkSession, text: str) -> None:
    registered_names = _registered.setdefault(spark, set())
    for name in dict.fromkeys(re.findall(r"\w+", text.lower())):
        if name not in DEFINITIONS or name in registered_names:
            continue
        definition = DEFINITIONS[name]
        if isinstance(definition, BatchFunction):
            spark.udf.register(name, definition.udf(spark))
        else:
            _register_referenced_functions(spark, definition)
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
        registered_names.add(name)
