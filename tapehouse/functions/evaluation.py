"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    get,
    lit,
    regexp_extract_all,
    transform,
)


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters don't recompute `expr`.

    Spark pushes a filter below a projection by inlining the projected expression, but never
    below a generator. A `select` can contain one such column.
    """
    return explode(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(expr)`, evaluating `expr` once no matter how often `body` references it."""
    return transform(array(expr), lambda x: body(x))[0]


def extract_first_match(text: Column, pattern: str) -> Column:
    """Return group 1 of the first regex match, or null (not an empty string) if there is none."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)
