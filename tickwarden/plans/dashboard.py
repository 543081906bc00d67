"""Build the rolling statistics and the four dashboard tables from a run's stored layers."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.config import Z_THRESHOLD
from tickwarden.functions.numeric import percent
from tickwarden.operators.bar_anomalies import count_flag_combinations
from tickwarden.operators.bar_history import rolling_stats
from tickwarden.operators.bars_from_ticks import bar_aggregates
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.reports import sla_compliance
from tickwarden.operators.scorecards import score_trend
from tickwarden.operators.tick_anomalies import flag_by_zscore
from tickwarden.plans.gold import GoldTables
from tickwarden.session import run_concurrently
from tickwarden.sources import tables


class Dashboard(NamedTuple):
    """The published dashboard tables. Field names are used as table names."""

    rolling_stats: DataFrame
    score_trend: DataFrame
    anomaly_heatmap: DataFrame
    quarantine_rate: DataFrame
    sla_compliance: DataFrame


def build_bar_dashboard(
    bronze_df: DataFrame, quarantine_df: DataFrame, gold_tables: GoldTables
) -> Dashboard:
    """Build the dashboard for bars from their bronze, quarantine and gold tables."""
    return Dashboard(
        rolling_stats(gold_tables.records),
        score_trend(gold_tables.scorecard),
        count_flag_combinations(gold_tables.records),
        _quarantine_rate(bronze_df, quarantine_df),
        sla_compliance(bronze_df),
    )


def build_message_dashboard(
    bronze_df: DataFrame,
    quarantine_df: DataFrame,
    gold_tables: GoldTables,
    z_threshold: float = Z_THRESHOLD,
) -> Dashboard:
    """Build the dashboard for messages from their bronze, quarantine and gold tables.

    Rolling statistics use ticks aggregated into daily bars. The quarantine rate counts each message once.
    """
    ticks = gold_tables.records.withColumnsRenamed(
        {"symbol": "ticker", "is_anomaly": "is_price_anomaly"}
    )
    flagged_df = flag_by_zscore(ticks, z_threshold, key="ticker", value="volume")
    return Dashboard(
        rolling_stats(
            ticks.groupBy("ticker", F.col("event_date").alias("trade_date")).agg(
                *bar_aggregates()
            )
        ),
        score_trend(gold_tables.scorecard),
        count_flag_combinations(
            flagged_df.withColumnRenamed("is_anomaly", "is_volume_anomaly")
        ),
        _quarantine_rate(
            bronze_df.select("message_id", "source_system").distinct(), quarantine_df
        ),
        sla_compliance(bronze_df),
    )


def publish(dashboard: Dashboard, path: str) -> None:
    """Overwrite each dashboard table under `path`."""
    writes = (
        partial(tables.replace, df, f"{path}/{name}")
        for name, df in dashboard._asdict().items()
    )
    run_concurrently(dashboard.score_trend.sparkSession, *writes)


def read(spark: SparkSession, path: str) -> Dashboard:
    """Read the most recently published dashboard tables."""
    return Dashboard(
        *(spark.read.parquet(f"{path}/{name}") for name in Dashboard._fields)
    )


def _quarantine_rate(bronze_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    total_counts, quarantined_counts = (
        df.groupBy("source_system").agg(F.count("*").alias(alias))
        for df, alias in (
            (bronze_df, "total_records"),
            (quarantine_df, "quarantined_count"),
        )
    )
    counts = null_safe_join(
        total_counts, quarantined_counts, ["source_system"], "left"
    ).fillna({"quarantined_count": 0})
    return counts.withColumn(
        "quarantine_rate_pct", percent("quarantined_count", "total_records")
    )
