"""Streaming jobs, each run until its source table is fully processed; most restart between deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.config import AlertLimits
from tickwarden.plans.silver import SilverTables
from tickwarden.queries.inputs import replay_deliveries
from tickwarden.queries.reports import SLA_COMPLIANCE_SQL
from tickwarden.queries.shared_sql import (
    BAR_AGGREGATES,
    DECODED_MESSAGES,
    IS_PRICED,
    IS_VALID_TICK,
    PRICED_TICKS,
    is_z_outlier,
    pct,
    period_index,
    snap_to_zero,
    stddev_pop,
    count_if,
    utc_day,
    z_score,
)
from tickwarden.queries.silver import SILVER_VALIDATION_RUN_SQL
from tickwarden.session import new_temp_path
from tickwarden.sources import tables
from tickwarden.sources.dataset import load, get_table_path
from tickwarden.sources.streams import AVAILABLE_NOW_TRIGGER
from tickwarden.streaming import curation, ingest, monitors, scoring


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the bronze bars in micro-batches, and return the final silver table."""
    work_dir = new_temp_path(spark, "silver-stream")
    targets = SilverTables.under(work_dir)
    tickers_path = get_table_path(data_dir, "listed_tickers")
    for source in replay_deliveries(
        spark, data_dir, "bronze_bars", work_dir, at_least=3
    ):
        curation.start_silver(
            spark,
            source,
            tickers_path,
            targets,
            f"{work_dir}/progress",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    return tables.read(spark, targets.silver, schemas.BRONZE_BARS)


STREAM_SILVER_UPSERT_SQL = SILVER_VALIDATION_RUN_SQL


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once message stream, and return each stored message's metadata and body size."""
    work_dir = new_temp_path(spark, "dedup-stream")
    for source in replay_deliveries(spark, data_dir, "hub_messages", work_dir):
        ingest.start_dedup(
            spark,
            source,
            f"{work_dir}/messages",
            f"{work_dir}/progress",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    messages = tables.read(spark, f"{work_dir}/messages", schemas.MESSAGES)
    return messages.withColumn("body_bytes", F.octet_length("body").cast("long")).drop(
        "body"
    )


STREAM_DEDUP_SQL = """
SELECT DISTINCT message_id, shard_id, sequence_number, enqueued_time, octet_length(body) AS body_bytes
FROM hub_messages
"""


def stream_dq_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a daily DQ score per source from the tick stream, and return the final scores."""
    work_dir = new_temp_path(spark, "daily-score-stream")
    listed_tickers = load(spark, data_dir, "listed_tickers")
    scores_path = f"{work_dir}/scores"
    for source in replay_deliveries(
        spark, data_dir, "bronze_ticks", work_dir, "tick_id", *schemas.TICK.names
    ):
        monitors.start_daily_scores(
            spark,
            source,
            listed_tickers,
            scores_path,
            f"{work_dir}/progress",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    return tables.read(spark, scores_path, monitors.DAILY_SCORES)


STREAM_DQ_DAILY_SQL = f"""
WITH checked AS (SELECT *, {IS_VALID_TICK} AS is_valid FROM bronze_ticks)
SELECT {utc_day("coalesce(event_time, ingestion_timestamp)")} AS report_date, source_system,
    count(*) AS total_records, {count_if("is_valid")} AS valid_records, {pct(count_if("is_valid"), "count(*)")} AS dq_score
FROM checked GROUP BY ALL
"""


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Monitor each source's tick quarantine rate over a sliding one-hour window, and return the active alerts."""
    work_dir = new_temp_path(spark, "alert-stream")
    listed_tickers = load(spark, data_dir, "listed_tickers")
    alerts_path = f"{work_dir}/alerts"
    checkpoint_path = f"{work_dir}/progress"
    for source in replay_deliveries(
        spark, data_dir, "bronze_ticks", work_dir, "tick_id", *schemas.TICK.names
    ):
        monitors.start_quality_alerts(
            spark,
            source,
            listed_tickers,
            alerts_path,
            checkpoint_path,
            AVAILABLE_NOW_TRIGGER,
            limits,
        ).awaitTermination()
    return monitors.read_active_alerts(spark, alerts_path)


STREAM_QUALITY_ALERTS_SQL = f"""
WITH checked AS (SELECT *, {IS_VALID_TICK} AS is_valid FROM bronze_ticks),
spread_out AS (SELECT *, ({period_index("ingestion_timestamp", 900)} - unnest([0, 1, 2, 3])) * 900 AS opens FROM checked)
SELECT to_timestamp(opens) AS window_start, to_timestamp(opens + 3600) AS window_end, source_system,
    count(*) AS total_records, {count_if("NOT is_valid")} AS invalid_records,
    {pct(count_if("NOT is_valid"), "count(*)")} AS quarantine_rate_pct, quarantine_rate_pct > 15 AS score_breached
FROM spread_out GROUP BY opens, source_system HAVING quarantine_rate_pct > 10
"""


def stream_sla_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily SLA compliance from the tick stream, and return the final compliance table."""
    work_dir = new_temp_path(spark, "sla-stream")
    for source in replay_deliveries(
        spark, data_dir, "bronze_ticks", work_dir, "batch_id"
    ):
        monitors.start_sla_monitor(
            spark,
            source,
            f"{work_dir}/compliance",
            f"{work_dir}/progress",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    return tables.read(spark, f"{work_dir}/compliance", monitors.COMPLIANCE)


STREAM_SLA_MONITOR_SQL = f"""
SELECT {utc_day("batch_start")} AS start_date, count(*) AS batch_count, {count_if("duration_minutes > 5")} AS failed_count,
    max(duration_minutes) AS max_duration_minutes, {pct(count_if("duration_minutes <= 5"), "count(*)")} AS compliance_pct
FROM ({SLA_COMPLIANCE_SQL}) GROUP BY ALL
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's ticks by gaps in ingestion time, and return all sessions."""
    work_dir = new_temp_path(spark, "session-stream")
    for source in replay_deliveries(
        spark, data_dir, "bronze_ticks", work_dir, "source_system"
    ):
        monitors.start_feed_sessions(
            spark,
            source,
            f"{work_dir}/sessions",
            f"{work_dir}/progress",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    return tables.read(spark, f"{work_dir}/sessions", monitors.SESSIONS)


STREAM_FEED_SESSIONS_SQL = """
WITH landings AS (
    SELECT source_system, ingestion_timestamp AS landed_at, count(*) AS ticks FROM bronze_ticks GROUP BY ALL),
spaced AS (
    SELECT *,
        epoch_us(landed_at) - lag(epoch_us(landed_at)) OVER (PARTITION BY source_system ORDER BY landed_at) AS silence
    FROM landings),
numbered AS (
    SELECT *, count(*) FILTER (silence > 300e6) OVER (PARTITION BY source_system ORDER BY landed_at) AS session_no
    FROM spaced)
SELECT source_system, min(landed_at) AS session_start, max(landed_at) AS session_end, sum(ticks)::BIGINT AS tick_count
FROM numbered GROUP BY source_system, session_no
"""


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars from the on-time ticks as they arrive, and return the final bars."""
    work_dir = new_temp_path(spark, "minute-bar-stream")
    bars_path = f"{work_dir}/bars"
    rejected_path = f"{work_dir}/set_aside"
    checkpoint_path = f"{work_dir}/progress"
    for source in replay_deliveries(spark, data_dir, "bronze_ticks", work_dir):
        curation.start_minute_bars(
            spark,
            source,
            bars_path,
            rejected_path,
            checkpoint_path,
            AVAILABLE_NOW_TRIGGER,
            hourly=False,
        ).awaitTermination()
    return curation.read_minute_bars(spark, bars_path)


STREAM_MINUTE_BARS_SQL = f"""
WITH {PRICED_TICKS}
SELECT symbol, to_timestamp({period_index("event_time", 60)} * 60) AS minute_start, {BAR_AGGREGATES}
FROM priced WHERE epoch_us(ingestion_timestamp) - epoch_us(event_time) BETWEEN 0 AND 300e6 GROUP BY ALL
"""


def stream_baseline_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream against baselines from the bronze ticks, and return the scored messages."""
    work_dir = new_temp_path(spark, "scoring-stream")
    source = get_table_path(data_dir, "hub_messages")
    baselines_path = f"{work_dir}/baselines"
    gold_path = f"{work_dir}/gold"
    scoring.store_baselines(load(spark, data_dir, "bronze_ticks"), baselines_path)
    scoring.start_baseline_scoring(
        spark,
        source,
        baselines_path,
        gold_path,
        f"{work_dir}/progress",
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return tables.read(spark, gold_path, scoring.SCORED_MESSAGES)


STREAM_BASELINE_SCORING_SQL = f"""
WITH {DECODED_MESSAGES},
baselines AS (
    SELECT symbol, avg(price) AS mean, {stddev_pop("price")} AS std FROM bronze_ticks
    WHERE isfinite(price) AND price > 0 GROUP BY ALL),
scored AS (
    SELECT DISTINCT message_id, symbol, event_time, price, (price - mean) / nullif(std, 0) AS z
    FROM decoded LEFT JOIN baselines USING (symbol) WHERE {IS_PRICED})
SELECT message_id, symbol, event_time, price, {snap_to_zero("z")} AS z_score, {is_z_outlier("z")} AS is_anomaly FROM scored
"""


def stream_running_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's price z-score against all earlier ticks for its symbol, and return the alerts."""
    work_dir = new_temp_path(spark, "running-score-stream")
    for source in replay_deliveries(
        spark,
        data_dir,
        "bronze_ticks",
        work_dir,
        "tick_id",
        "symbol",
        "event_time",
        "price",
    ):
        scoring.start_running_zscore(
            spark,
            source,
            f"{work_dir}/alerts",
            f"{work_dir}/progress",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    return tables.read(spark, f"{work_dir}/alerts", scoring.PRICE_ALERTS)


STREAM_RUNNING_ZSCORE_SQL = f"""
WITH {PRICED_TICKS}
SELECT tick_id, symbol, price, count(*) OVER history AS history_count, {z_score("price", "OVER history")} AS z_score
FROM priced
WINDOW history AS (
    PARTITION BY symbol ORDER BY ingestion_timestamp, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 20 AND {is_z_outlier("z_score")}
"""
