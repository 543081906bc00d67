"""Record reconciliation across layers, across feeds and over time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import in_date_range, utc_date
from tickwarden.functions.numeric import finite_or_null
from tickwarden.operators.dedup import keep_latest
from tickwarden.operators.joins import lookup_join
from tickwarden.operators.metrics import dq_score
from tickwarden.operators.ordering import Ordering
from tickwarden.operators.rules import filter_valid
from tickwarden.schemas import BAR_KEY_COLUMNS, BAR_VERSION_COLUMNS, PRICE_COLUMNS


def reconcile_bar_counts(validated_df: DataFrame) -> DataFrame:
    """Count the bars in each batch that were quarantined, superseded by a newer version, or kept."""
    latest_bars = keep_latest(
        filter_valid(validated_df).select(
            *BAR_KEY_COLUMNS, *BAR_VERSION_COLUMNS, "batch_id"
        ),
        BAR_KEY_COLUMNS,
        BAR_VERSION_COLUMNS,
    )
    kept_count = F.zeroifnull("count")
    return (
        dq_score(validated_df, ["batch_id"])
        .join(latest_bars.groupBy("batch_id").count(), "batch_id", "left")
        .select(
            "batch_id",
            F.col("total_records").alias("landed_count"),
            (F.col("total_records") - F.col("valid_records")).alias(
                "quarantined_count"
            ),
            (F.col("valid_records") - kept_count).alias("superseded_count"),
            kept_count.alias("kept_count"),
        )
    )


def reconcile_ticks_with_bars(
    ticks: DataFrame, curated_bars: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count ticks outside the bar's low-high range per ticker and day in the period, and flag missing bars or ticks."""
    bounds = finite_or_null("low_price").alias("low"), finite_or_null(
        "high_price"
    ).alias("high")
    bar_ranges = curated_bars.filter(
        F.col("trade_date").between(start_date, end_date)
    ).select(*BAR_KEY_COLUMNS, *bounds)
    tick_prices = ticks.filter(
        in_date_range("event_time", start_date, end_date)
    ).select(
        "tick_id",
        F.col("symbol").alias("ticker"),
        utc_date("event_time").alias("trade_date"),
        "price",
    )
    daily_counts = (
        lookup_join(tick_prices, bar_ranges, BAR_KEY_COLUMNS)
        # Append each bar as a row with a null price to retain days that have no ticks.
        .unionByName(bar_ranges, allowMissingColumns=True)
        .groupBy(*BAR_KEY_COLUMNS)
        .agg(
            F.count("price").alias("tick_count"),
            F.count_if(F.col("price") < F.col("low")).alias("below_low_count"),
            F.count_if(F.col("price") > F.col("high")).alias("above_high_count"),
            F.bool_or(F.isnull("price")).alias("has_bar"),
        )
    )
    status = (
        F.when(~F.col("has_bar"), "no_bar")
        .when(F.col("tick_count") == 0, "no_ticks")
        .when(F.col("below_low_count") + F.col("above_high_count") > 0, "mismatch")
        .otherwise("ok")
    )
    return daily_counts.withColumn("status", status).drop("has_bar")


def build_revision_history(valid_bars: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each bar. Records with unchanged values do not create a new version."""
    ordering = Ordering(BAR_KEY_COLUMNS, BAR_VERSION_COLUMNS)
    values = F.struct(*PRICE_COLUMNS, "volume")
    sliced_df = ordering.cut_hot(
        valid_bars.select(
            *BAR_KEY_COLUMNS, *BAR_VERSION_COLUMNS, *PRICE_COLUMNS, "volume"
        )
    )
    changes = ordering.scan(sliced_df, last=ordering.previous(values)).filter(
        ~values.eqNullSafe(F.col("last"))
    )
    versions = ordering.scan(
        changes,
        earlier=ordering.sum_before(F.lit(1)),
        valid_to=ordering.following("ingestion_timestamp"),
    )
    return versions.select(
        *BAR_KEY_COLUMNS,
        (F.col("earlier") + 1).alias("version_no"),
        "bar_id",
        "close_price",
        "volume",
        F.col("ingestion_timestamp").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )
