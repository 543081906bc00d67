"""Baseline price levels per symbol and each tick's deviation from them, used as anomaly detection features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import utc_week
from tickwarden.functions.numeric import is_positive, positive_or_null
from tickwarden.operators.joins import SizedTable, lookup_join, materialize_with_size

# Log prices are binned to keep their cardinality per symbol low, regardless of the tick count.
_LOG_PRICE_BIN_WIDTH = 0.005
_MIN_TICKS_PER_WEEK = 5


def compute_price_levels(ticks: DataFrame) -> SizedTable:
    """Compute each symbol's weekly median log price, plus the tick-weighted median and IQR across its weeks.

    Ticks are aggregated once, so the subsequent window processes only one row per symbol and week.
    """
    weekly_stats = (
        _with_week(ticks.filter(is_positive("price")))
        .withColumn("step", F.rint(F.log("price") / _LOG_PRICE_BIN_WIDTH))
        .groupBy("symbol", "week")
        .agg(
            (F.median("step") * _LOG_PRICE_BIN_WIDTH).alias("median"),
            F.count("*").alias("ticks"),
        )
    )
    symbol_window = Window.partitionBy("symbol")
    quartiles = F.percentile("median", [0.25, 0.5, 0.75], F.col("ticks")).over(
        symbol_window
    )
    return materialize_with_size(
        weekly_stats.withColumns(
            {"quartiles": quartiles, "level_ticks": F.sum("ticks").over(symbol_window)}
        ).select(
            "symbol",
            "week",
            F.when(F.col("ticks") >= _MIN_TICKS_PER_WEEK, F.col("median")).alias(
                "week_level"
            ),
            F.expr("quartiles[1]").alias("level"),
            F.expr("quartiles[2] - quartiles[0]").alias("level_spread"),
            "level_ticks",
        )
    )


def with_deviations(ticks: DataFrame, levels: SizedTable) -> DataFrame:
    """Join the price levels and add the log deviations `off_level` and `off_week`, which are null for invalid prices."""
    log_price = F.log(positive_or_null("price"))
    return lookup_join(_with_week(ticks), levels, ["symbol", "week"]).withColumns(
        {
            "off_level": log_price - F.col("level"),
            "off_week": log_price - F.coalesce("week_level", "level"),
        }
    )


def _with_week(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn(
        "week", utc_week(F.coalesce("event_time", "ingestion_timestamp"))
    )
