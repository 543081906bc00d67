"""Anomaly detectors that compare a tick's price with all prices for its symbol, or any other value with its group.

Statistics are aggregated per symbol and joined back rather than computed over a window partitioned by symbol.
This avoids skew: even a symbol with a third of all ticks stays distributed across the cluster.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.config import IQR_MULTIPLIER, Z_THRESHOLD
from tickwarden.functions.numeric import finite_or_null, is_finite, percent
from tickwarden.functions.outliers import (
    iqr_fences,
    is_above,
    is_below,
    is_outside,
    reaches_threshold,
    population_stddev,
    z_score,
)
from tickwarden.operators.joins import lookup_join, materialize_with_size
from tickwarden.operators.quantiles import (
    QUARTILES,
    RANK_ERROR,
    compute_exact_quartiles,
    approx_quantiles,
)


def compute_price_baselines(
    ticks: DataFrame, key: str = "symbol", value: str = "price"
) -> DataFrame:
    """Compute `price_count`, `mean_price` and `std_price` over the finite values of each `key`.

    For another `value` column, its name replaces "price" in the output names. A z-score cannot exceed
    `sqrt(price_count - 1)`, so groups with fewer than ten values never reach 3.
    """
    finite_value = finite_or_null(F.col(value).cast("double"))
    statistics = {
        f"{value}_count": F.count(finite_value),
        f"mean_{value}": F.avg(finite_value),
        f"std_{value}": population_stddev(finite_value),
    }
    return ticks.groupBy(key).agg(
        *(statistic.alias(name) for name, statistic in statistics.items())
    )


def with_anomaly_flags(
    ticks: DataFrame, threshold: float = Z_THRESHOLD, value: str = "price"
) -> DataFrame:
    """Add `z_score`, `is_anomaly` and `anomaly_reason` to ticks already joined with `compute_price_baselines` output."""
    return (
        ticks.withColumn("z_score", z_score(value, f"mean_{value}", f"std_{value}"))
        .withColumn("is_anomaly", reaches_threshold("z_score", threshold))
        .withColumn("anomaly_reason", F.when(F.col("is_anomaly"), f"{value}_zscore"))
    )


def flag_by_zscore(
    ticks: DataFrame,
    threshold: float = Z_THRESHOLD,
    baselines: DataFrame | None = None,
    key: str = "symbol",
    value: str = "price",
) -> DataFrame:
    """Score each row's `value` against the `baselines` for its `key`, computed from `ticks` by default."""
    baselines = (
        compute_price_baselines(ticks, key, value) if baselines is None else baselines
    )
    return with_anomaly_flags(lookup_join(ticks, baselines, [key]), threshold, value)


def flag_by_unguarded_zscore(
    ticks: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Flag anomalies without excluding non-finite prices, for comparison with tables built that way in SQL.

    One NaN or infinite price makes every z-score for its symbol NaN, which Spark treats as above any threshold.
    """
    std = F.when(F.bool_and(is_finite("price")), population_stddev("price")).otherwise(
        F.stddev_pop("price")
    )
    baselines = ticks.groupBy("symbol").agg(
        F.avg("price").alias("mean_price"), std.alias("std_price")
    )
    return (
        lookup_join(ticks, baselines, ["symbol"])
        .withColumn(
            "z_score", F.try_divide(F.col("price") - F.col("mean_price"), "std_price")
        )
        .withColumn("is_anomaly", reaches_threshold("z_score", threshold))
    )


def find_iqr_outliers(
    ticks: DataFrame,
    multiplier: float = IQR_MULTIPLIER,
    key: str = "symbol",
    value: str = "price",
    id_column: str = "tick_id",
) -> DataFrame:
    """Return rows whose finite `value` is outside the exact IQR fences for their `key`, with a low or high `side`."""
    finite_df = ticks.select(id_column, key, value).filter(is_finite(value))
    fences = _with_fences(
        compute_exact_quartiles(finite_df, key, value), multiplier
    ).drop(*QUARTILES)
    return (
        lookup_join(finite_df, fences, [key], "inner", size="group_count")
        .filter(is_outside(value, "lower_fence", "upper_fence"))
        .withColumn(
            "side", F.when(F.col(value) < F.col("lower_fence"), "low").otherwise("high")
        )
        .drop("group_count")
    )


def compute_approx_fences(
    ticks: DataFrame, multiplier: float = IQR_MULTIPLIER, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Compute each symbol's IQR fences from approximate quartiles, and the exact count of ticks outside them."""
    estimates = approx_quantiles("price", list(QUARTILES.values()), rank_error)
    quartiles = ticks.groupBy("symbol").agg(
        F.count("*").alias("tick_count"),
        estimates[0].alias("q1"),
        estimates[1].alias("q3"),
    )
    # Quantile sketches depend on merge order. Materialize the fences so the counts match the reported values.
    fences = materialize_with_size(_with_fences(quartiles, multiplier))
    is_outlier = ~F.col("price").between(F.col("lower_fence"), F.col("upper_fence"))
    return (
        lookup_join(_select_prices(ticks), fences, ["symbol"], "inner")
        .groupBy(*fences.table.columns)
        .agg(F.count_if(is_outlier).alias("outlier_count"))
    )


def sweep_thresholds(
    ticks: DataFrame,
    z_thresholds: Sequence[float] = (2.0, 2.5, 3.0, 3.5, 4.0),
    iqr_multipliers: Sequence[float] = (1.5, 3.0),
) -> DataFrame:
    """Count ticks flagged by both detectors, only one, or neither, for each z-score threshold and IQR multiplier."""
    mean = F.col("mean_price")
    std = F.col("std_price")
    z_flags = {
        f"_z{i}": (std > 0)
        & ~(is_above("price", mean - std * z) & is_below("price", mean + std * z))
        for i, z in enumerate(z_thresholds)
    }
    iqr_flags = {
        f"_iqr{i}": is_outside("price", *iqr_fences("q1", "q3", k))
        for i, k in enumerate(iqr_multipliers)
    }
    flag_counts = (
        lookup_join(
            _select_prices(ticks),
            _compute_price_stats(ticks),
            ["symbol"],
            "inner",
            size="group_count",
        )
        .withColumns(z_flags | iqr_flags)
        .groupBy(*z_flags, *iqr_flags)
        .count()
    )

    def count_ticks_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    param_grid = product(
        zip(z_thresholds, map(F.col, z_flags)),
        zip(iqr_multipliers, map(F.col, iqr_flags)),
    )
    result_structs = [
        F.struct(
            F.lit(float(threshold)).alias("z_threshold"),
            F.lit(float(multiplier)).alias("iqr_multiplier"),
            count_ticks_where(z & iqr).alias("both_count"),
            count_ticks_where(z & ~iqr).alias("z_only_count"),
            count_ticks_where(~z & iqr).alias("iqr_only_count"),
            count_ticks_where(~z & ~iqr).alias("neither_count"),
        )
        for (threshold, z), (multiplier, iqr) in param_grid
    ]
    return flag_counts.agg(F.array(*result_structs).alias("_settings")).select(
        F.inline("_settings")
    )


def evaluate_detectors(
    ticks: DataFrame,
    labels: DataFrame,
    z_threshold: float = Z_THRESHOLD,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute precision and recall for the z-score and IQR detectors, where a true `label` marks an anomaly."""
    labelled_df = _select_prices(ticks).join(labels, "tick_id")
    flags = {
        "zscore": reaches_threshold(
            z_score("price", "mean_price", "std_price"), z_threshold
        ),
        "iqr": is_outside("price", *iqr_fences("q1", "q3", multiplier)),
    }
    predicted = F.col("flagged")
    actual = F.col("label")
    return (
        lookup_join(
            labelled_df,
            _compute_price_stats(ticks),
            ["symbol"],
            "inner",
            size="group_count",
        )
        .withColumns(flags)
        .unpivot("label", list(flags), "detector", "flagged")
        .groupBy("detector")
        .agg(
            F.count("*").alias("labelled_count"),
            F.count_if(predicted & actual).alias("caught_count"),
            F.count_if(~predicted & actual).alias("missed_count"),
            F.count_if(predicted & ~actual).alias("false_alarm_count"),
            percent(F.count_if(predicted & actual), F.count_if(predicted)).alias(
                "precision_pct"
            ),
            percent(F.count_if(predicted & actual), F.count_if(actual)).alias(
                "recall_pct"
            ),
        )
    )


def _compute_price_stats(ticks: DataFrame) -> DataFrame:
    return compute_exact_quartiles(
        ticks,
        "symbol",
        "price",
        mean_price=F.avg("price"),
        std_price=population_stddev("price"),
    )


def _select_prices(ticks: DataFrame) -> DataFrame:
    """Select prices, always keeping `tick_id` so a lookup join can distribute a hot symbol's rows with equal prices."""
    return ticks.select("tick_id", "symbol", "price")


def _with_fences(quartiles: DataFrame, multiplier: float) -> DataFrame:
    lower, upper = iqr_fences("q1", "q3", multiplier)
    return quartiles.withColumns({"lower_fence": lower, "upper_fence": upper})
