"""Reconcile the close prices that different sources report for the same bar.

Each source is first deduplicated to one close per bar, so group size is bounded by the number of sources
regardless of how often a bar was delivered.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.operators.dedup import keep_latest
from tickwarden.operators.joins import SizedTable, lookup_join, materialize_with_size
from tickwarden.schemas import BAR_KEY_COLUMNS, BAR_VERSION_COLUMNS
from tickwarden.session import cached

# Cap on the relative error of a single close, so that one spike can't dominate a source's mean error.
MAX_ERROR = 0.05
# Added to a source's mean error, so that a source with zero error doesn't get infinite weight.
ERROR_FLOOR = 0.001


def get_latest_source_closes(valid_bars: DataFrame) -> DataFrame:
    """Return the latest close for each ticker, day and non-null source."""
    keys = [*BAR_KEY_COLUMNS, "source_system"]
    source_closes = valid_bars.filter(F.isnotnull("source_system")).select(
        *keys, *BAR_VERSION_COLUMNS, "close_price"
    )
    return keep_latest(source_closes, keys, BAR_VERSION_COLUMNS).drop(
        *BAR_VERSION_COLUMNS
    )


def find_conflicts(source_closes: DataFrame, max_spread_pct: float = 0.5) -> DataFrame:
    """Find bars whose closes differ across sources by more than `max_spread_pct` percent of their median."""
    return (
        source_closes.groupBy(*BAR_KEY_COLUMNS)
        .agg(
            F.count("*").alias("source_count"),
            F.min("close_price").alias("min_close"),
            F.max("close_price").alias("max_close"),
            F.median("close_price").alias("median_close"),
        )
        .withColumn(
            "spread_pct",
            100 * (F.col("max_close") - F.col("min_close")) / F.col("median_close"),
        )
        .filter(F.col("spread_pct") > max_spread_pct)
    )


def compute_source_weights(source_closes: DataFrame, iterations: int = 10) -> DataFrame:
    """Iteratively weight each source by the inverse of its mean error against the weighted consensus close."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    bar_window = Window.partitionBy(*BAR_KEY_COLUMNS)
    close = F.col("close_price")
    weight = F.col("weight")
    consensus = F.sum(weight * close).over(bar_window) / F.sum(weight).over(bar_window)

    def update_weights(weighted_closes: DataFrame) -> SizedTable:
        error = F.least(
            F.lit(MAX_ERROR), F.abs(close - F.col("consensus")) / F.col("consensus")
        )
        sources = (
            weighted_closes.withColumn("consensus", consensus)
            .groupBy("source_system")
            .agg(F.count("*").alias("claim_count"), F.avg(error).alias("mean_error"))
        )
        return materialize_with_size(
            sources.withColumn("weight", 1 / (F.col("mean_error") + ERROR_FLOOR))
        )

    multi_source = (
        source_closes.withColumn("rivals", F.count("*").over(bar_window) - 1)
        .filter("rivals > 0")
        .drop("rivals")
    )
    # Caching keeps the closes partitioned and sorted by bar, which avoids shuffling them on each iteration.
    with cached(multi_source) as cached_closes:
        sources = update_weights(cached_closes.withColumn("weight", F.lit(1.0)))
        for _ in range(iterations - 1):
            sources = update_weights(
                lookup_join(cached_closes, sources, ["source_system"], "inner")
            )
    normalized_weight = weight / sources.table.agg(F.sum(weight)).scalar()
    return sources.table.withColumn("trust_share", normalized_weight).drop("weight")
