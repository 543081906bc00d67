"""Aggregate ticks into open, high, low, close (OHLC) bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.functions.clock import utc_date
from tickwarden.functions.numeric import positive_or_null


def bar_aggregates() -> list[Column]:
    """Return the aggregate expressions that build a bar from its ticks."""
    sort_key = F.struct("event_time", "tick_id")
    return [
        F.min_by("price", sort_key).alias("open_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.zeroifnull(F.sum(positive_or_null("volume"))).alias("volume"),
        F.count("*").alias("tick_count"),
    ]


def partial_bar_aggregates() -> list[Column]:
    """Return `bar_aggregates` plus the opening and closing tick keys needed to merge partial bars."""
    sort_key = F.struct("event_time", "tick_id")
    return [
        *bar_aggregates(),
        F.min(sort_key).alias("opening_tick"),
        F.max(sort_key).alias("closing_tick"),
    ]


def merged_bar_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial bars, with the same columns as `partial_bar_aggregates`."""
    return [
        F.min_by("open_price", "opening_tick").alias("open_price"),
        F.max_by("close_price", "closing_tick").alias("close_price"),
        *(F.max(name).alias(name) for name in ("high_price", "closing_tick")),
        *(F.min(name).alias(name) for name in ("low_price", "opening_tick")),
        *(F.sum(name).alias(name) for name in ("volume", "tick_count")),
    ]


def aggregate_daily_bars(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and aggregate them into one bar per symbol, UTC day and source."""
    deduplicated = ticks.groupBy(*schemas.TICK.names).agg(
        F.min("tick_id").alias("tick_id")
    )
    group_keys = [
        F.col("symbol").alias("ticker"),
        utc_date("event_time").alias("trade_date"),
        "source_system",
    ]
    return deduplicated.groupBy(*group_keys).agg(*bar_aggregates())
