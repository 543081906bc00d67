"""Exact and approximate quartiles for groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.operators.joins import (
    null_safe_join,
    lookup_join,
    materialize_with_size,
    get_rows_per_task,
)
from tickwarden.operators.ordering import Ordering
from tickwarden.session import checkpoint

QUARTILES = {"q1": 0.25, "q3": 0.75}
RANK_ERROR = 0.001
# Fraction of a large group that is ranked exactly on each side of a quartile.
_BRACKET_MARGIN = 0.002
_BRACKET_COLUMNS = ("_low1", "_high1", "_low3", "_high3")


def compute_exact_quartiles(
    df: DataFrame, key: str, value_col: str, **extra_aggs: Column
) -> DataFrame:
    """Compute `group_count`, `extra_aggs`, `q1` and `q3` per key, interpolating linearly at position `p * (n - 1)`.

    Spark's `percentile` holds all distinct values of a group in one task's memory, so the first pass gets group sizes.
    The second computes quartiles for small groups and sketches large ones. Only large groups need a third pass.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("_size"))
    large_keys = materialize_with_size(
        key_counts.filter(F.col("_size") > get_rows_per_task(df.sparkSession))
    )
    aggs = [
        F.count("*").alias("group_count"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    ]
    if not large_keys.row_count:
        return df.groupBy(key).agg(*aggs, *_in_memory_quartiles(F.col(value_col)))

    probabilities = [
        p + sign * _BRACKET_MARGIN for p in QUARTILES.values() for sign in (-1, 1)
    ]
    estimates = approx_quantiles(
        F.when(F.isnotnull("_size"), F.col(value_col)),
        probabilities,
        _BRACKET_MARGIN / 2,
    )
    bounds = [estimates[i].alias(name) for i, name in enumerate(_BRACKET_COLUMNS)]
    groups = lookup_join(df, large_keys, [key], size="_size").groupBy(key)
    summary = checkpoint(
        groups.agg(
            *aggs,
            *_in_memory_quartiles(F.when(F.isnull("_size"), F.col(value_col))),
            *bounds
        )
    )
    brackets = summary.filter(F.isnull("q1")).drop(*QUARTILES)
    quartiles = _bracketed_quartiles(
        df,
        brackets.select(key, F.col("group_count").alias("_size"), *_BRACKET_COLUMNS),
        key,
        value_col,
    )
    return (
        summary.filter(F.isnotnull("q1"))
        .unionByName(null_safe_join(brackets, quartiles, [key], "inner"))
        .drop(*_BRACKET_COLUMNS)
    )


def approx_quantiles(
    value: Column | str, probabilities: list[float], rank_error: float = RANK_ERROR
) -> Column:
    """Build an aggregate expression for an array of quantiles with a rank error of at most `rank_error * n`."""
    # Request half the error to allow for rank rounding in small groups.
    return F.percentile_approx(value, probabilities, round(2 / rank_error))


def _in_memory_quartiles(value: Column) -> list[Column]:
    quartiles = F.percentile(value, list(QUARTILES.values()))
    return [quartiles[i].alias(name) for i, name in enumerate(QUARTILES)]


def _bracketed_quartiles(
    df: DataFrame, brackets: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Compute exact quartiles for the groups in `brackets`, ranking only values within the bracket bounds.

    All other values are clamped to a bound. This preserves ranks within each bracket and lets partial aggregation
    reduce nearly all rows to a few counts. Ranks come from a sliced running sum of those counts.
    """
    clamped = F.when(
        F.col(value_col) <= F.col("_high1"), F.greatest(value_col, "_low1")
    )
    clamped = clamped.otherwise(F.least(F.greatest(value_col, "_low3"), "_high3"))
    # A bracket is only guaranteed to contain its quartile if it spans several ranks beyond the sketch's error.
    clamped = F.when(F.col("_size") * _BRACKET_MARGIN >= 8, clamped).otherwise(
        F.col(value_col)
    )

    ordering = Ordering([key], [value_col])
    joined_df = lookup_join(df, brackets, [key], "inner", size="_size")
    counts = checkpoint(
        joined_df.groupBy(key, "_size", clamped.alias(value_col)).agg(
            F.count("*").alias("_copies")
        )
    )
    ranked_df = ordering.scan(
        ordering.cut(counts), _first=ordering.sum_before("_copies")
    )

    def get_value_at(position: Column) -> Column:
        contains_position = (F.col("_first") <= position) & (
            position < F.col("_first") + F.col("_copies")
        )
        return F.max(F.when(contains_position, F.col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("_size") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked_df.groupBy(key).agg(
        *(interpolate_quantile(p).alias(name) for name, p in QUARTILES.items())
    )
