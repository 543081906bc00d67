"""Incrementally refresh gold after late-arriving bars and corrections, logging changes to anomaly flags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.config import IQR_MULTIPLIER, Z_THRESHOLD, TableLocations
from tickwarden.operators.bar_anomalies import flag_bar_anomalies
from tickwarden.operators.joins import lookup_join, materialize_with_size
from tickwarden.operators.rules import filter_valid_bars
from tickwarden.operators.scorecards import build_bar_scorecard
from tickwarden.plans.gold import BAR_RECORD_SCHEMA
from tickwarden.plans.silver import merge_bars
from tickwarden.schemas import (
    BAR_KEY_COLUMNS,
    LANDED_BAR_LAYOUT,
    SILVER_BARS,
    BarLayout,
)
from tickwarden.session import cached, checkpoint, checkpoint_with_metrics
from tickwarden.sources import tables

CHANGE_LOG_SCHEMA = schemas.schema(
    ticker=schemas.TEXT,
    trade_date=schemas.DATE,
    change=schemas.TEXT,
    close_price=schemas.NUMBER,
    volume=schemas.INTEGER,
    was_anomaly=schemas.FLAG,
    is_anomaly=schemas.FLAG,
)


def refresh_gold(
    incoming_df: DataFrame,
    listed_tickers: DataFrame,
    locations: TableLocations,
    log_path: str,
    z_threshold: float = Z_THRESHOLD,
    iqr_multiplier: float | None = IQR_MULTIPLIER,
    layout: BarLayout = LANDED_BAR_LAYOUT,
) -> DataFrame:
    """Upsert valid incoming bars into silver, rescore the changed tickers, and return the change log.

    A bar is logged as "inserted" or "updated", or as "rescored" if only its flag changed due to a new ticker baseline.
    Records for other tickers are left unchanged, including their detection timestamp.

    Changes are detected by comparing silver with the anomaly records, and are logged before those records are
    replaced in a single rewrite. A retry therefore finds either the same changes, which aren't logged twice, or none.
    """
    spark = incoming_df.sparkSession
    with cached(filter_valid_bars(incoming_df, listed_tickers)) as valid_df:
        incoming_tickers = materialize_with_size(valid_df.select("ticker").distinct())
        merge_bars(valid_df, locations.silver, layout)
    tables.recover_rewrite(spark, locations.anomalies)
    records = tables.read(spark, locations.anomalies, BAR_RECORD_SCHEMA)
    curated_df = checkpoint(
        lookup_join(
            tables.read(spark, locations.silver, SILVER_BARS),
            incoming_tickers,
            ["ticker"],
            "semi",
        )
    )
    changes_df = _detect_changes(
        flag_bar_anomalies(curated_df, z_threshold, iqr_multiplier),
        lookup_join(records, incoming_tickers, ["ticker"], "semi"),
    )
    rescored_df, metrics = checkpoint_with_metrics(
        changes_df, days=tables.collect_partition_values("trade_date")
    )

    if metrics["days"]:
        trade_month = F.trunc("trade_date", "month").alias("trade_month")
        log_entries = rescored_df.filter(F.isnotnull("change")).select(
            *CHANGE_LOG_SCHEMA.names, "revision", "anomaly_detected_ts", trade_month
        )
        tables.append_new(
            log_entries, log_path, [*BAR_KEY_COLUMNS, "revision"], "trade_month"
        )
        affected_partitions_df = records.filter(
            F.col("trade_date").cast("string").isin(list(metrics["days"]))
        )
        unchanged_df = lookup_join(
            affected_partitions_df, rescored_df.select("ticker"), ["ticker"], "anti"
        )
        tables.rewrite(
            unchanged_df.unionByName(rescored_df.select(*BAR_RECORD_SCHEMA.names)),
            locations.anomalies,
            "trade_date",
        )
    tables.replace(
        build_bar_scorecard(tables.read(spark, locations.anomalies, BAR_RECORD_SCHEMA)),
        locations.scorecard,
    )
    return read_changes(spark, log_path)


def read_changes(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the full change log across all refreshes."""
    return tables.read(spark, log_path, CHANGE_LOG_SCHEMA)


def _detect_changes(flagged_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return all bars for tickers that differ from their stored records, with each bar's `change` type, if any.

    `revision` is a hash of what caused the change: the bar itself, or the ticker's full history for a rescored bar.
    """
    row_hash = F.xxhash64(*SILVER_BARS.names)
    ticker_window = Window.partitionBy("ticker")
    previous_df = records.select(
        *BAR_KEY_COLUMNS,
        row_hash.alias("was_content"),
        F.col("is_anomaly").alias("was_anomaly")
    )
    is_upserted = ~row_hash.eqNullSafe(F.col("was_content"))
    change_type = (
        F.when(F.isnull("was_content"), "inserted")
        .when(is_upserted, "updated")
        .when(F.col("is_anomaly") != F.col("was_anomaly"), "rescored")
    )
    change_columns = {
        "change": change_type,
        "revision": F.when(is_upserted, row_hash).otherwise(
            F.bit_xor(row_hash).over(ticker_window)
        ),
        "has_changed": F.bool_or(is_upserted).over(ticker_window),
        "anomaly_detected_ts": F.current_timestamp(),
    }
    return (
        flagged_df.join(previous_df, list(BAR_KEY_COLUMNS), "left")
        .withColumns(change_columns)
        .filter("has_changed")
    )
