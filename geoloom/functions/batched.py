"""Wrappers for Python geometry UDFs that prepare their arguments to work around two Spark 4.1 limitations.

Spark takes quadratic time to serialise consecutive null arrays to Arrow, so nulls are replaced with a placeholder
geometry. Spark also cannot plan a Python UDF whose argument contains nested lambdas, so the argument is referenced
twice, which prevents Catalyst from inlining the underlying expression.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.formula import formula
from geoloom.functions.geometry import GEOMETRY, from_fields
from geoloom.runtime.tasks import BatchFunction


@formula
def only_if(condition: str, g: str) -> str:
    """Return `g` if `condition` is true, otherwise a placeholder geometry that the Python UDFs treat as null."""
    return f"IF({condition}, {g}, {from_fields.sql(*['NULL'] * 5, 'array()')})"


@formula
def for_python(g: str) -> str:
    """Prepare `g` as a Python UDF argument, replacing null with the placeholder geometry."""
    return only_if.sql(f"{g}.kind IS NOT NULL", g)


class GeometryFunction(BatchFunction):
    """A `BatchFunction` whose arguments are all geometries."""

    def __call__(self, *geometries: Column | str) -> Column:
        return super().__call__(*map(_to_udf_argument, geometries))


def geometry_function(
    return_type: str,
) -> Callable[[Callable[..., pa.Array]], GeometryFunction]:
    """Return a decorator that wraps a function in a `GeometryFunction`."""
    return lambda kernel: GeometryFunction(kernel, return_type)


def _to_udf_argument(geometry: Column | str) -> Column:
    if isinstance(geometry, str):
        return for_python(geometry)
    if "->" not in str(geometry):
        return geometry
    # Spark evaluates a SQL function's argument in a separate projection, as it would a named column.
    definition = f"geoloom_for_python(g {GEOMETRY}) RETURN {for_python.sql('g')}"
    SparkSession.active().sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    return F.call_function("geoloom_for_python", geometry)
