"""Spark SQL templates that define a native function once for use in both the Column API and SQL strings."""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


class SqlTemplate:
    """Wraps a function that builds a SQL expression from SQL fragments.

    `area("shape")` returns a Column, and `area.sql("shape")` returns the SQL string for use in other templates.
    Arguments can be column names, other SQL strings, numbers or Columns. Strings are inlined so that Catalyst can
    apply pushdown and code generation; a Column is evaluated once per row, however often the template references it.
    """

    def __init__(self, template: Callable[..., str]):
        functools.update_wrapper(self, template)
        self._template = template

    def sql(self, *args: str | float) -> str:
        return f"({self._template(*map(_to_sql_operand, args))})"

    def __call__(self, *args: Column | str | float) -> Column:
        columns = {i: arg for i, arg in enumerate(args) if isinstance(arg, Column)}
        body = self.sql(
            *(f"_bound.a{i}" if i in columns else arg for i, arg in enumerate(args))
        )
        if not columns:
            return F.expr(body)
        bound_args = F.array(
            F.struct(*(column.alias(f"a{i}") for i, column in columns.items()))
        )
        return F.get(
            F.call_function("transform", bound_args, F.expr(f"_bound -> {body}")), 0
        )


def formula(template: Callable[..., str]) -> SqlTemplate:
    """Decorate a function as a `SqlTemplate`. Prefix SQL lambda variables with `_` to avoid shadowing columns."""
    return SqlTemplate(template)


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def typed_struct(types: Mapping[str, str], values: Iterable[str | int]) -> str:
    """Return SQL for a struct of exactly the declared type.

    The `IF` makes each field nullable and is removed by the optimiser.
    """
    fields = (
        f"'{name}', IF(true, CAST({value} AS {types[name]}), NULL)"
        for name, value in zip(types, values)
    )
    return f"named_struct({', '.join(fields)})"


def struct_type(types: Mapping[str, str]) -> str:
    return f"struct<{','.join(f'{name}:{data_type}' for name, data_type in types.items())}>"


def _to_sql_operand(value: str | float) -> str | int:
    """Format a value as a precedence-safe SQL operand. Integers pass through so templates can use them in loops."""
    if isinstance(value, float):
        return f"({float(value)!r}D)"
    return (
        f"({value})"
        if isinstance(value, str) and not re.fullmatch(r"[\w.]+", value)
        else value
    )
