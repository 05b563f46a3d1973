"""Small general-purpose column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column] | str) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark's subexpression elimination only applies outside conditionals, filters and lambdas.
    ``body`` is a function of one column, or a SQL lambda such as ``"n -> n * n"``.
    """
    if isinstance(body, str):
        return F.call_function("transform", F.array(value), F.expr(body))[0]
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def first_match(*cases: tuple[Column, str], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    result = F.when(*cases[0])
    for condition, label in cases[1:]:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def backticked(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
