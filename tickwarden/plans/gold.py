"""Gold jobs: anomaly records and their scorecards."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.config import IQR_MULTIPLIER, Z_THRESHOLD
from tickwarden.functions.clock import in_date_range, utc_date
from tickwarden.operators import tick_history
from tickwarden.operators.bar_anomalies import flag_bar_anomalies, flag_valid_bars
from tickwarden.operators.bars_from_ticks import aggregate_daily_bars
from tickwarden.operators.joins import lookup_join
from tickwarden.operators.rules import filter_priced_ticks
from tickwarden.operators.scorecards import build_bar_scorecard, build_tick_scorecard
from tickwarden.operators.tick_anomalies import with_anomaly_flags, flag_by_zscore
from tickwarden.plans.silver import SILVER_TICKS
from tickwarden.sources import tables

DAILY_MOMENTS_SCHEMA = schemas.schema(
    tick_history.SYMBOL_MOMENTS, load_date=schemas.DATE, load_month=schemas.DATE
)
_ANOMALY_SCHEMA = schemas.schema(
    is_anomaly=schemas.FLAG,
    anomaly_reason=schemas.TEXT,
    anomaly_detected_ts=schemas.INSTANT,
)
TICK_RECORD_SCHEMA = schemas.schema(
    SILVER_TICKS,
    _ANOMALY_SCHEMA,
    **dict.fromkeys(("mean_price", "std_price", "z_score"), schemas.NUMBER),
)
BAR_RECORD_SCHEMA = schemas.schema(
    schemas.SILVER_BARS,
    _ANOMALY_SCHEMA,
    **dict.fromkeys(("price_z", "volume_z"), schemas.NUMBER),
    **dict.fromkeys(("is_price_anomaly", "is_volume_anomaly"), schemas.FLAG),
)


class GoldTables(NamedTuple):
    """The anomaly records and scorecard, read back after writing."""

    records: DataFrame
    scorecard: DataFrame


def detect_price_anomalies(
    spark: SparkSession,
    ticks_path: str,
    gold_path: str,
    z_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Score every tick against its symbol's baseline and overwrite the gold table."""
    return tables.overwrite(
        _with_detection_timestamp(
            flag_by_zscore(spark.read.parquet(ticks_path), z_threshold)
        ),
        gold_path,
    )


def detect_bar_anomalies(
    spark: SparkSession,
    silver_path: str,
    records_path: str,
    scorecard_path: str,
    z_threshold: float = Z_THRESHOLD,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> GoldTables:
    """Run `score_curated_bars` on the silver table at `silver_path`."""
    curated_df = spark.read.schema(schemas.SILVER_BARS).parquet(silver_path)
    return score_curated_bars(
        curated_df, records_path, scorecard_path, z_threshold, iqr_multiplier
    )


def score_curated_bars(
    curated_df: DataFrame,
    records_path: str,
    scorecard_path: str,
    z_threshold: float = Z_THRESHOLD,
    iqr_multiplier: float | None = IQR_MULTIPLIER,
) -> GoldTables:
    """Flag curated bars by z-score and, if `iqr_multiplier` is set, by IQR, then overwrite both gold tables."""
    records = tables.overwrite(
        _with_detection_timestamp(
            flag_bar_anomalies(curated_df, z_threshold, iqr_multiplier)
        ),
        records_path,
        "trade_date",
    )
    return GoldTables(
        records, tables.overwrite(build_bar_scorecard(records), scorecard_path)
    )


def score_landed_bars(
    bars: DataFrame,
    listed_tickers: DataFrame,
    records_path: str,
    scorecard_path: str,
    z_threshold: float = Z_THRESHOLD,
) -> GoldTables:
    """Flag valid bronze bars by z-score, keeping duplicates so that each source is scored on what it sent.

    Records stay in ingestion order, which avoids a shuffle. File statistics still let date filters skip most data.
    """
    records = tables.overwrite(
        _with_detection_timestamp(flag_valid_bars(bars, listed_tickers, z_threshold)),
        records_path,
    )
    return GoldTables(
        records, tables.overwrite(build_bar_scorecard(records), scorecard_path)
    )


def score_ticks(
    ticks: DataFrame,
    records_path: str,
    scorecard_path: str,
    z_threshold: float = Z_THRESHOLD,
) -> GoldTables:
    """Flag curated ticks by z-score, and overwrite both gold tables."""
    records = tables.overwrite(
        _with_detection_timestamp(flag_by_zscore(ticks, z_threshold)),
        records_path,
        "event_date",
    )
    return GoldTables(
        records, tables.overwrite(build_tick_scorecard(records), scorecard_path)
    )


def build_daily_bars(ticks: DataFrame, bars_path: str) -> DataFrame:
    """Aggregate priced ticks into daily bars and overwrite the table, partitioned by trade date."""
    return tables.overwrite(
        aggregate_daily_bars(filter_priced_ticks(ticks)), bars_path, "trade_date"
    )


def append_days(
    ticks: DataFrame,
    gold_path: str,
    start_date: date,
    end_date: date,
    z_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Score ticks ingested in the inclusive date range against point-in-time baselines, and return the gold table.

    Only partitions in the range are overwritten. Daily price moments are stored inside the table, so ticks
    from earlier dates are read only if they haven't been aggregated yet.
    """
    priced_ticks = filter_priced_ticks(ticks).withColumn(
        "load_date", utc_date("ingestion_timestamp")
    )
    daily_moments = _refresh_daily_moments(
        priced_ticks, f"{gold_path}/_daily/moments", start_date, end_date
    )
    baselines = tick_history.compute_cumulative_baselines(
        daily_moments, "load_date"
    ).filter(F.col("load_date") >= start_date)
    ticks_in_range = priced_ticks.filter(
        in_date_range("ingestion_timestamp", start_date, end_date)
    )
    records = _with_detection_timestamp(
        with_anomaly_flags(
            lookup_join(ticks_in_range, baselines, ["symbol", "load_date"]), z_threshold
        )
    )
    tables.replace_partitions(records, gold_path, "load_date")
    dates_with_ticks = daily_moments.agg(
        tables.collect_partition_values("load_date")
    ).first()[0]
    dates_without_ticks = set(map(str, _date_range(start_date, end_date))).difference(
        dates_with_ticks
    )
    tables.clear_partitions(
        ticks.sparkSession, gold_path, records.schema, "load_date", dates_without_ticks
    )
    return tables.read(ticks.sparkSession, gold_path, records.schema)


def _refresh_daily_moments(
    ticks: DataFrame, path: str, start_date: date, end_date: date
) -> DataFrame:
    """Recompute daily moments for the range, backfill earlier unprocessed dates, and return all through `end_date`."""
    spark = ticks.sparkSession
    load_date = F.col("load_date")
    tables.recover_rewrite(spark, path)
    existing_moments = tables.read(spark, path, DAILY_MOMENTS_SCHEMA)
    last_aggregated_date = (
        existing_moments.filter(load_date < start_date).agg(F.max(load_date)).first()[0]
    )
    refresh_start = (
        last_aggregated_date + timedelta(days=1) if last_aggregated_date else date.min
    )
    ticks_to_aggregate = ticks.filter(
        in_date_range("ingestion_timestamp", refresh_start, end_date)
    )
    new_moments = tick_history.compute_price_moments(ticks_to_aggregate, ["load_date"])
    affected_partitions_df = existing_moments.filter(
        F.col("load_month").between(refresh_start.replace(day=1).isoformat(), end_date)
    )
    unchanged_moments = affected_partitions_df.filter(
        ~load_date.between(refresh_start.isoformat(), end_date)
    )
    months = {str(day.replace(day=1)) for day in _date_range(start_date, end_date)}
    merged_moments = unchanged_moments.unionByName(
        new_moments.withColumn("load_month", F.trunc(load_date, "month"))
    )
    tables.rewrite(merged_moments, path, "load_month", covering=months)
    return (
        tables.read(spark, path, DAILY_MOMENTS_SCHEMA)
        .filter(load_date <= end_date)
        .drop("load_month")
    )


def _date_range(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _with_detection_timestamp(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.withColumn("anomaly_detected_ts", F.current_timestamp())
