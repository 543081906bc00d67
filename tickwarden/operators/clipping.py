"""Compute price baselines by iteratively removing z-score outliers (sigma clipping).

One extreme outlier inflates the standard deviation and masks smaller ones, which the next pass detects.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.config import Z_THRESHOLD
from tickwarden.functions.evaluation import bind_once
from tickwarden.functions.outliers import reaches_threshold, population_stddev
from tickwarden.operators.joins import (
    SizedTable,
    apply_by_group_size,
    lookup_join,
    materialize_with_size,
)
from tickwarden.session import cached


def compute_clipped_baselines(
    ticks: DataFrame, threshold: float = Z_THRESHOLD, max_passes: int = 10
) -> DataFrame:
    """Compute each symbol's sigma-clipped mean and standard deviation. `rounds` counts passes that removed prices."""
    if threshold <= 1 or max_passes < 1:
        raise ValueError(
            "threshold must exceed 1, or no price may remain, and max_passes must be at least 1"
        )
    return apply_by_group_size(
        ticks.select("tick_id", "symbol", "price"),
        "symbol",
        small=lambda prices: _clip_arrays(prices, threshold, max_passes),
        large=lambda prices: _clip_by_aggregation(prices, threshold, max_passes),
    )


def _clip_arrays(prices: DataFrame, threshold: float, max_passes: int) -> DataFrame:
    """Collect each symbol's prices into an array once and run all clipping passes on it."""

    def build_state(values: Column, passes: Column) -> Column:
        def with_mean(mean: Column) -> Column:
            sum_of_squares = F.aggregate(
                values,
                F.lit(0.0),
                lambda acc, price: acc + (price - mean) * (price - mean),
            )
            std = F.when(F.array_min(values) == F.array_max(values), 0.0).otherwise(
                F.sqrt(sum_of_squares / F.size(values))
            )
            return F.struct(
                values.alias("kept"),
                passes.alias("rounds"),
                mean.alias("mean"),
                std.alias("std"),
            )

        return bind_once(
            F.aggregate(values, F.lit(0.0), lambda acc, price: acc + price)
            / F.size(values),
            with_mean,
        )

    def clip(state: Column, pass_num: Column) -> Column:
        inliers = F.filter(
            state["kept"],
            lambda price: ~_is_outlier(price, state["mean"], state["std"], threshold),
        )
        next_state = bind_once(
            inliers,
            lambda arr: F.when(
                F.size(arr) < F.size(state["kept"]), build_state(arr, pass_num)
            ),
        )
        return F.coalesce(F.when(state["rounds"] == pass_num - 1, next_state), state)

    passes = F.sequence(F.lit(1), F.lit(max_passes))
    return (
        prices.groupBy("symbol")
        .agg(F.collect_list("price").alias("prices"))
        .withColumn(
            "end", F.aggregate(passes, build_state(F.col("prices"), F.lit(0)), clip)
        )
        .selectExpr(
            "symbol",
            "bigint(size(prices)) AS tick_count",
            "bigint(size(end.kept)) AS kept_count",
            "end.rounds AS rounds",
            "end.mean AS mean_price",
            "end.std AS std_price",
        )
    )


def _clip_by_aggregation(
    prices: DataFrame, threshold: float, max_passes: int
) -> DataFrame:
    """Clip with one aggregation per pass, keeping the prices distributed.

    A symbol's retained prices always form an interval, so each pass only carries that interval forward. A
    symbol has converged once neither its minimum nor its maximum is an outlier.
    """

    def is_outlier(column: str) -> Column:
        return _is_outlier(
            F.col(column), F.col("mean_price"), F.col("std_price"), threshold
        )

    has_outliers = is_outlier("lowest") | is_outlier("highest")
    is_inlier = F.col("price").between(F.col("lowest"), F.col("highest")) & ~is_outlier(
        "price"
    )

    def summarize(df: DataFrame, tick_count: Column, passes: Column) -> SizedTable:
        summary = df.groupBy("symbol").agg(
            tick_count.alias("tick_count"),
            F.count("*").alias("kept_count"),
            passes.alias("rounds"),
            F.avg("price").alias("mean_price"),
            population_stddev("price").alias("std_price"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        return materialize_with_size(summary, among=has_outliers)

    converged = []
    with cached(prices):
        current = summarize(prices, F.count("*"), F.lit(0))
        while current.row_count and len(converged) < max_passes:
            converged.append(current.table.filter(~has_outliers))
            unconverged = current._replace(table=current.table.filter(has_outliers))
            inliers = lookup_join(prices, unconverged, ["symbol"], "inner").filter(
                is_inlier
            )
            current = summarize(inliers, F.max("tick_count"), F.max("rounds") + 1)
    return reduce(DataFrame.unionByName, converged, current.table).drop(
        "lowest", "highest"
    )


def _is_outlier(price: Column, mean: Column, std: Column, threshold: float) -> Column:
    return reaches_threshold(F.try_divide(price - mean, std), threshold)
