"""Input DataFrames and setup helpers shared by multiple queries."""

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickwarden.config import TableLocations, RunConfig
from tickwarden.operators import rules
from tickwarden.operators.bar_anomalies import flag_valid_bars
from tickwarden.operators.tick_anomalies import flag_by_zscore
from tickwarden.session import new_temp_path
from tickwarden.sources.dataset import load, get_table_path
from tickwarden.streaming.replay import replay


def validated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bronze bars with per-rule results and an overall validity flag."""
    return rules.validate_bars(
        load(spark, data_dir, "bronze_bars"), load(spark, data_dir, "listed_tickers")
    )


def valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze bars that pass validation, including duplicates."""
    return rules.filter_valid_bars(
        load(spark, data_dir, "bronze_bars"), load(spark, data_dir, "listed_tickers")
    )


def flagged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid bronze bars with z-score anomaly flags."""
    return flag_valid_bars(
        load(spark, data_dir, "bronze_bars"), load(spark, data_dir, "listed_tickers")
    )


def priced_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze ticks that have a symbol, an event time and a finite positive price."""
    return rules.filter_priced_ticks(load(spark, data_dir, "bronze_ticks"))


def flagged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced ticks with z-score anomaly flags."""
    return flag_by_zscore(priced_ticks(spark, data_dir))


def replay_deliveries(
    spark: SparkSession,
    data_dir: str,
    table: str,
    work_dir: str,
    *columns: str,
    at_least: int = 2,
) -> Iterator[str]:
    """Replay a table in arrival order. If `columns` is given, select only those and the arrival timestamp."""
    arrival_column = (
        "enqueued_time" if table == "hub_messages" else "ingestion_timestamp"
    )
    df = load(spark, data_dir, table)
    return replay(
        df.select(arrival_column, *columns) if columns else df,
        f"{work_dir}/source",
        arrival_column,
        at_least,
    )


def build_run_config(
    spark: SparkSession,
    data_dir: str,
    source_mode: str,
    source_table: str,
    **options: Any,
) -> RunConfig:
    """Build the config for a full run that reads `source_table` and writes to a new temporary directory."""
    locations = TableLocations.under(new_temp_path(spark, "full-run"))
    source_path = get_table_path(data_dir, source_table)
    tickers_path = get_table_path(data_dir, "listed_tickers")
    return RunConfig(source_mode, source_path, tickers_path, locations, **options)
