"""Outlier detection based on the joint distribution of each ticker's log return and log volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.numeric import is_true, is_positive
from tickwarden.operators.joins import lookup_join

# The 99.9th percentile of the squared Mahalanobis distance if the two features are jointly normal.
DISTANCE_LIMIT = 13.8155
MIN_BARS = 20
# Below this standard deviation, or above this squared correlation, the covariance matrix can't be inverted safely.
MIN_SPREAD = 1e-9
MAX_SQUARED_CORRELATION = 0.999


def fit(curated: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and correlation of log return and log volume per ticker.

    Tickers with too few bars or a near-singular covariance matrix are excluded.
    """
    return (
        _build_features(curated)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bar_count"),
            F.avg("move").alias("mean_move"),
            F.stddev_pop("move").alias("std_move"),
            F.avg("size").alias("mean_size"),
            F.stddev_pop("size").alias("std_size"),
            F.expr(
                "try_divide(covar_pop(move, size), stddev_pop(move) * stddev_pop(size))"
            ).alias("correlation"),
        )
        .filter(F.col("bar_count") >= MIN_BARS)
        .filter(F.least("std_move", "std_size") > MIN_SPREAD)
        .filter(F.pow("correlation", 2) < MAX_SQUARED_CORRELATION)
    )


def score(
    bars: DataFrame, models: DataFrame, threshold: float = DISTANCE_LIMIT
) -> DataFrame:
    """Flag outliers among valid bars by squared Mahalanobis distance, which is null if the ticker has no model."""
    return_zscore = F.expr("(move - mean_move) / std_move")
    volume_zscore = F.expr("(size - mean_size) / std_size")
    correlation = F.col("correlation")
    residual = volume_zscore - correlation * return_zscore
    distance_sq = return_zscore * return_zscore + residual * residual / (
        1 - correlation * correlation
    )
    return (
        lookup_join(
            _build_features(bars).select("bar_id", "ticker", "move", "size"),
            models,
            ["ticker"],
        )
        .select("bar_id", "ticker", distance_sq.alias("distance_sq"))
        .withColumn("is_outlier", is_true(F.col("distance_sq") > threshold))
    )


def _build_features(bars: DataFrame) -> DataFrame:
    is_valid = (
        F.isnotnull("ticker")
        & is_positive("open_price")
        & is_positive("close_price")
        & (F.col("volume") > 0)
    )
    return bars.filter(is_valid).withColumns(
        {"move": F.expr("ln(close_price / open_price)"), "size": F.log("volume")}
    )
