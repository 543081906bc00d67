"""Helpers for handling null, NaN and infinite values, and for computing exactly rounded percentages.

Spark treats NaN as greater than every number, so it passes a plain `price > 0` check. These helpers reject it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return (column(value) > -math.inf) & (column(value) < math.inf)


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and greater than zero, or null for null input."""
    return (column(value) > 0) & (column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    return F.when(is_positive(value), column(value))


def is_true(condition: Column | str) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can hold NaN or infinity."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, FloatType | DoubleType)
    ]


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Return whether the value is null, or NaN in a floating-point column. The string "NaN" is not treated as missing."""
    return (
        F.isnull(col_name) | F.isnan(col_name)
        if col_name in float_columns(df)
        else F.isnull(col_name)
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts as a percentage rounded half up to 2 decimals, or null if `denominator` is 0.

    Integer arithmetic prevents values such as 1.005% from rounding down due to floating-point error.
    """
    numerator = column(numerator).cast("long")
    denominator = column(denominator).cast("long")
    return (
        F.call_function(
            "div", numerator * 20_000 + denominator, F.nullifzero(denominator * 2)
        )
        / 100.0
    )


def exact_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator` without rounding, or null if `denominator` is 0."""
    return F.try_divide(column(numerator) * 100.0, denominator)
