"""Reporting jobs: register the layer tables as SQL views, publish reports and raise alerts."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.config import AlertLimits, TableLocations
from tickwarden.operators import metrics, reports
from tickwarden.operators.alerts import check_feed_thresholds, check_batch_thresholds
from tickwarden.operators.bar_anomalies import validate_and_flag_bars
from tickwarden.operators.rules import IS_VALID_COLUMN
from tickwarden.plans import gold, quarantine
from tickwarden.session import cached, checkpoint, run_concurrently
from tickwarden.sources import tables


class Layers(NamedTuple):
    """The input tables for reports. Field names are used as SQL view names."""

    bronze_raw: DataFrame
    silver_validated: DataFrame
    silver_quarantine: DataFrame
    gold_anomaly_records: DataFrame
    gold_dq_scorecard: DataFrame

    def expose(self) -> None:
        """Register each table as a temporary view."""
        for name, df in self._asdict().items():
            df.createOrReplaceTempView(name)


def read_message_layers(
    spark: SparkSession,
    bronze_path: str,
    quarantine_path: str,
    records_path: str,
    scorecard_path: str,
) -> Layers:
    """Read the layer tables of a message pipeline. `silver_validated` has one row per message."""
    bronze_df = spark.read.schema(schemas.BRONZE_MESSAGES).parquet(bronze_path)
    quarantine_df = quarantine.read_messages(spark, quarantine_path)
    messages = bronze_df.select(
        "message_id", "enqueued_time", *schemas.TICK.names, "status"
    ).distinct()
    validated_df = messages.join(
        quarantine_df.select("message_id", "failed_rules"), "message_id", "left"
    )
    records = tables.read(spark, records_path, gold.TICK_RECORD_SCHEMA)
    return Layers(
        bronze_raw=bronze_df,
        silver_validated=validated_df.withColumn(
            IS_VALID_COLUMN, F.isnull("failed_rules")
        ),
        silver_quarantine=quarantine_df,
        gold_anomaly_records=records.withColumns(
            {"ticker": F.col("symbol"), "trade_date": F.col("event_date")}
        ),
        gold_dq_scorecard=spark.read.parquet(scorecard_path),
    )


def build_standard_reports(spark: SparkSession, as_of: date) -> Mapping[str, DataFrame]:
    """Build the seven standard reports from the registered layer views, for either bars or messages."""
    validated_df = spark.table("silver_validated")
    if "message_id" in validated_df.columns:
        completeness = reports.message_completeness(validated_df)
        violations = reports.message_violations(validated_df)
    else:
        completeness = reports.completeness_check(validated_df)
        violations = reports.rule_violations(validated_df)
    return {
        "overall_dq_score": reports.overall_dq_score(spark.table("gold_dq_scorecard")),
        "ticker_anomaly_rate": reports.ticker_anomaly_rate(
            spark.table("gold_anomaly_records"), as_of
        ),
        "quarantine_summary": reports.quarantine_summary(
            spark.table("silver_quarantine")
        ),
        "completeness_check": completeness,
        "rule_violations": violations,
        "rolling_dq_7rows": reports.rolling_dq_score(spark.table("gold_dq_scorecard")),
        "sla_compliance": reports.sla_compliance(spark.table("bronze_raw")),
    }


def publish_reports(
    spark: SparkSession, layers: Layers, reports_path: str, as_of: date
) -> DataFrame:
    """Register the layer views, overwrite each report table, and return the row count per report."""
    layers.expose()
    reports_by_name = build_standard_reports(spark, as_of)
    published_reports = run_concurrently(
        spark,
        *(
            partial(tables.overwrite, reports_by_name[name], f"{reports_path}/{name}")
            for name in reports_by_name
        ),
    )
    row_counts = (df.agg(F.count("*").alias("row_count")) for df in published_reports)
    return metrics.union_with_label(
        "report_name", dict(zip(reports_by_name, row_counts, strict=True))
    )


def raise_alerts(
    bars: DataFrame,
    listed_tickers: DataFrame,
    alerts_path: str,
    limits: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Check every batch against the alert thresholds, write the breaches, and return all check results."""
    checks = checkpoint(
        check_batch_thresholds(validate_and_flag_bars(bars, listed_tickers), limits)
    )
    tables.replace(checks.filter("breached"), alerts_path)
    return checks


def raise_feed_alerts(
    layers: Layers, alerts_path: str, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Write and return the threshold breaches per day and source, given layers from `read_message_layers`."""
    checks = check_feed_thresholds(
        layers.silver_validated, layers.gold_anomaly_records, limits
    )
    return tables.overwrite(checks.filter("breached"), alerts_path)


def publish_message_reports(
    spark: SparkSession,
    locations: TableLocations,
    reports_path: str,
    as_of: date,
    limits: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Run `publish_reports` for a message pipeline, and write breaches of `limits` to an additional `alerts` table."""
    layers = read_message_layers(
        spark,
        locations.bronze,
        locations.quarantine,
        locations.anomalies,
        locations.scorecard,
    )
    with cached(layers.silver_validated):
        raise_feed_alerts(layers, f"{reports_path}/alerts", limits)
        return publish_reports(spark, layers, reports_path, as_of)
