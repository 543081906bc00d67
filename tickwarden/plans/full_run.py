"""End-to-end pipeline run through bronze, silver and gold, with retries, alerts and failure notices."""

import time
from collections.abc import Callable
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.config import RunConfig
from tickwarden.functions.clock import utc_date
from tickwarden.functions.numeric import percent
from tickwarden.logs import StageLogger, new_run_id
from tickwarden.operators.alerts import check_thresholds
from tickwarden.operators.metrics import with_ingestion_date
from tickwarden.operators.rules import BAR_RULES, MESSAGE_RULES, Rule
from tickwarden.plans import bronze, dashboard, gold, quarantine, silver
from tickwarden.sources import tables
from tickwarden.sources.streams import Pace
from tickwarden.streaming.ingest import start_ingest

Result = TypeVar("Result")

NOTICES = schemas.schema(
    run_id=schemas.TEXT,
    status=schemas.TEXT,
    trigger_time=schemas.INSTANT,
    stage=schemas.TEXT,
    error=schemas.TEXT,
)


def run_all(
    spark: SparkSession, config: RunConfig, run_id: str | None = None
) -> DataFrame:
    """Process new source data through all three stages and return the scorecard.

    Each stage reads only the previous stage's table and is idempotent, so a failed stage can be retried
    without creating duplicates, and the next run completes any work left by an interrupted one.
    """
    run_id = run_id or new_run_id()
    trigger_time = datetime.now(UTC)

    def run_with_retries(
        stage: str, stage_fn: Callable[[SparkSession, RunConfig, str], Result]
    ) -> Result:
        log = StageLogger(stage, run_id)
        retry_policy = config.retries[stage]
        for _ in range(retry_policy.times):
            try:
                return stage_fn(spark, config, run_id)
            except Exception:
                log.warning(
                    "failed; trying again in %s seconds",
                    retry_policy.wait_seconds,
                    exc_info=True,
                )
                time.sleep(retry_policy.wait_seconds)
        try:
            return stage_fn(spark, config, run_id)
        except Exception as error:
            failure_notice = spark.createDataFrame(
                [(run_id, "FAILED", trigger_time, stage, repr(error))], NOTICES
            )
            tables.append(failure_notice.coalesce(1), config.locations.notices)
            raise

    run_with_retries("bronze", land)
    run_with_retries("silver", curate)
    gold_tables = run_with_retries("gold", detect)
    if config.dashboard:
        run_with_retries("gold", lambda *_: publish(spark, config, gold_tables))
    return gold_tables.scorecard


def land(spark: SparkSession, config: RunConfig, run_id: str) -> None:
    """Run the bronze stage: ingest all currently available data, then stop."""
    locations = config.locations
    if config.source_mode == "messages":
        limits = {
            name: getattr(config, name)
            for name in ("rows_per_trigger", "rows_per_file", "bytes_per_trigger")
        }
        trigger = Pace(drain=True, **limits)
        start_ingest(
            spark, config.source, locations.bronze, locations.progress, trigger, run_id
        ).awaitTermination()
    elif config.source_mode != "bars":
        bronze.ingest_csv(
            spark,
            config.source,
            locations.bronze,
            run_id,
            archived=config.source_mode == "csv_lines",
        )


def curate(spark: SparkSession, config: RunConfig, run_id: str) -> None:
    """Run the silver stage on the bronze rows not yet processed by a completed run."""
    locations = config.locations
    targets = silver.SilverTables(
        locations.silver, locations.quarantine, locations.metrics
    )
    unprocessed_df = _read_unprocessed(spark, config)
    custom_rules = [Rule(*rule) for rule in config.rules.items()]
    listed_tickers = config.tickers
    if isinstance(listed_tickers, str):
        listed_tickers = spark.read.schema(schemas.LISTED_TICKERS).parquet(
            listed_tickers
        )
    if unprocessed_df.isEmpty():
        StageLogger("silver", run_id).info("nothing new in bronze")
    elif config.source_mode == "messages":
        silver.curate_ticks(
            unprocessed_df,
            listed_tickers,
            targets,
            run_id,
            [*MESSAGE_RULES, *custom_rules],
        )
    else:
        layout = (
            schemas.LANDED_BAR_LAYOUT
            if config.source_mode == "bars"
            else schemas.DELIVERED_BAR_LAYOUT
        )
        silver.curate_bars(
            unprocessed_df,
            listed_tickers,
            targets,
            run_id,
            layout,
            [*BAR_RULES, *custom_rules],
        )


def detect(spark: SparkSession, config: RunConfig, run_id: str) -> gold.GoldTables:
    """Run the gold stage. New rows change the baselines, so the entire silver table is rescored."""
    locations = config.locations
    StageLogger("gold", run_id).info("scoring %s", locations.silver)
    output_paths = locations.anomalies, locations.scorecard
    if config.source_mode == "messages":
        ticks = tables.read(spark, locations.silver, silver.SILVER_TICKS)
        gold_tables = gold.score_ticks(ticks, *output_paths, config.z_threshold)
    else:
        bars = tables.read(spark, locations.silver, schemas.SILVER_BARS)
        gold_tables = gold.score_curated_bars(
            bars, *output_paths, config.z_threshold, config.iqr_multiplier
        )
    _write_breaches(spark, config, gold_tables.scorecard)
    return gold_tables


def publish(spark: SparkSession, config: RunConfig, written: gold.GoldTables) -> None:
    """Rebuild and overwrite the rolling statistics and dashboard tables from the run's stored layers."""
    locations = config.locations
    bronze_df = _read_bronze(spark, config)
    if config.source_mode == "messages":
        quarantine_df = quarantine.read_messages(spark, locations.quarantine)
        dashboard_tables = dashboard.build_message_dashboard(
            bronze_df, quarantine_df, written, config.z_threshold
        )
    else:
        dashboard_tables = dashboard.build_bar_dashboard(
            bronze_df, quarantine.read_bars(spark, locations.quarantine), written
        )
    dashboard.publish(dashboard_tables, locations.dashboard)


def _write_breaches(
    spark: SparkSession, config: RunConfig, scorecard: DataFrame
) -> None:
    """Write threshold breaches for the latest silver run's metrics and the scorecard's overall anomaly rate."""
    latest_metrics = (
        silver.read_metrics(spark, config.locations.metrics)
        .orderBy(F.desc("landed_until"))
        .limit(1)
    )
    anomaly_rate = scorecard.agg(
        percent(F.sum("anomaly_count"), F.sum("total_records"))
    ).scalar()
    checks = check_thresholds(
        latest_metrics.withColumn("anomaly_rate_pct", anomaly_rate),
        ["run_id"],
        config.limits,
    )
    tables.replace_partitions(
        checks.filter("breached"), config.locations.run_alerts, "run_id", gather=False
    )


def _read_bronze(spark: SparkSession, config: RunConfig) -> DataFrame:
    if config.source_mode == "bars":
        return with_ingestion_date(
            schemas.enforce_schema(
                spark.read.parquet(config.source), schemas.BRONZE_BARS
            )
        )
    schema = (
        schemas.BRONZE_MESSAGES
        if config.source_mode == "messages"
        else schemas.BRONZE_CSV_BARS
    )
    return tables.read(spark, config.locations.bronze, schema)


def _read_unprocessed(spark: SparkSession, config: RunConfig) -> DataFrame:
    bronze_df = _read_bronze(spark, config)
    watermark_micros = (
        silver.read_metrics(spark, config.locations.metrics)
        .agg(F.unix_micros(F.max("landed_until")))
        .first()[0]
    )
    if watermark_micros is not None:
        watermark = F.timestamp_micros(F.lit(watermark_micros))
        bronze_df = bronze_df.filter(
            (F.col("ingestion_date") >= utc_date(watermark))
            & (F.col("ingestion_timestamp") > watermark)
        )
    return bronze_df
