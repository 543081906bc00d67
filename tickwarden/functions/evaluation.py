"""Helpers that prevent an expensive expression from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so it is evaluated once per row. Intended for use in `withColumn`.

    The optimizer inlines a regular column's expression into every filter on it, so parsing could be repeated
    for each predicate on its fields. Filters on a generator's output are not pushed down past the generator.
    """
    return F.explode(F.array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once, even inside array functions where intermediate columns are unavailable."""
    return F.transform(F.array(expr), func)[0]
