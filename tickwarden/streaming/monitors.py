"""Streaming data quality monitors for ingested ticks.

Each micro-batch is pre-aggregated per task, so a dominant source does not cause skew, and then merged into the affected
table partitions. There is no watermark or streaming state, so late-arriving ticks are always counted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.config import SLA_MINUTES, AlertLimits
from tickwarden.functions.clock import (
    HOUR,
    MINUTE,
    period_index,
    seconds_between,
    utc_date,
    utc_month,
)
from tickwarden.functions.numeric import is_true, percent
from tickwarden.operators.joins import lookup_join
from tickwarden.operators.metrics import count_valid_ticks, with_ingestion_date
from tickwarden.operators.ordering import before
from tickwarden.operators.reports import batch_durations
from tickwarden.schemas import (
    BRONZE_TICKS,
    DATE,
    FLAG,
    INSTANT,
    INTEGER,
    NUMBER,
    TEXT,
    schema,
)
from tickwarden.session import checkpoint_with_metrics
from tickwarden.sources import streams, tables
from tickwarden.sources.streams import Pace
from tickwarden.streaming.totals import (
    LAST_BATCH_COLUMN,
    merge_partial_aggregates,
    contains_batch,
)

DAILY_SCORES = schema(
    report_date=DATE,
    source_system=TEXT,
    total_records=INTEGER,
    valid_records=INTEGER,
    dq_score=NUMBER,
)
QUALITY_ALERTS = schema(
    window_start=INSTANT,
    window_end=INSTANT,
    source_system=TEXT,
    total_records=INTEGER,
    invalid_records=INTEGER,
    quarantine_rate_pct=NUMBER,
    score_breached=FLAG,
    is_active=FLAG,
)
COMPLIANCE = schema(
    start_date=DATE,
    batch_count=INTEGER,
    failed_count=INTEGER,
    max_duration_minutes=INTEGER,
    compliance_pct=NUMBER,
)
SESSIONS = schema(
    source_system=TEXT, session_start=INSTANT, session_end=INSTANT, tick_count=INTEGER
)

_BATCH_DAYS = schema(
    batch_id=TEXT,
    ingestion_date=DATE,
    first_landed=INSTANT,
    last_landed=INSTANT,
    last_batch=TEXT,
)
_QUARTER_HOUR = 15 * MINUTE


def start_all_monitors(
    spark: SparkSession,
    source: str,
    listed_tickers: DataFrame,
    root: str,
    pace: Pace = Pace(),
    limits: AlertLimits = AlertLimits(),
) -> list[StreamingQuery]:
    """Start all four monitors, each with its own table and checkpoint location under `root`."""

    def get_paths(name: str) -> tuple[str, str]:
        return f"{root}/{name}", f"{root}/progress/{name}"

    return [
        start_daily_scores(spark, source, listed_tickers, *get_paths("scores"), pace),
        start_quality_alerts(
            spark, source, listed_tickers, *get_paths("alerts"), pace, limits
        ),
        start_sla_monitor(spark, source, *get_paths("compliance"), pace),
        start_feed_sessions(spark, source, *get_paths("sessions"), pace),
    ]


def start_daily_scores(
    spark: SparkSession,
    source: str,
    listed_tickers: DataFrame,
    scores_path: str,
    progress: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that maintains the data quality score per source and event date."""
    report_date = utc_date(F.coalesce("event_time", "ingestion_timestamp"))

    def process_batch(ticks: DataFrame, batch_name: str) -> None:
        counts = count_valid_ticks(
            ticks.withColumn("report_date", report_date),
            listed_tickers,
            ["report_date", "source_system"],
        )
        counts = counts.withColumn("month", F.trunc("report_date", "month"))
        score = percent("valid_records", "total_records")
        merge_partial_aggregates(
            counts,
            scores_path,
            "month",
            batch_name,
            _sums("total_records", "valid_records"),
            dq_score=score,
        )

    return _start_monitor(spark, source, process_batch, progress, pace)


def start_quality_alerts(
    spark: SparkSession,
    source: str,
    listed_tickers: DataFrame,
    alerts_path: str,
    progress: str,
    pace: Pace = Pace(),
    limits: AlertLimits = AlertLimits(),
) -> StreamingQuery:
    """Alert when a source's quarantine rate exceeds the limit in a one-hour window sliding every 15 minutes.

    The table has one row per window and source. `is_active` is set without waiting for the window to close, and is
    cleared if later ticks bring the rate back within the limit.
    """
    quarter_hour = period_index("ingestion_timestamp", _QUARTER_HOUR)
    quarantine_rate = percent("invalid_records", "total_records")
    window_start_indexes = F.sequence(
        F.col("quarter") - HOUR // _QUARTER_HOUR + 1, "quarter"
    )
    derived_columns = {
        "window_end": F.timestamp_seconds(F.unix_seconds("window_start") + HOUR),
        "quarantine_rate_pct": quarantine_rate,
        "score_breached": quarantine_rate > round(100 - limits.min_dq_score, 10),
        "is_active": quarantine_rate > limits.max_quarantine_rate_pct,
    }

    def process_batch(ticks: DataFrame, batch_name: str) -> None:
        quarter_hour_counts = count_valid_ticks(
            ticks.withColumn("quarter", quarter_hour),
            listed_tickers,
            ["quarter", "source_system"],
        )
        counts = quarter_hour_counts.withColumn(
            "opening", F.explode(window_start_indexes)
        ).select(
            F.timestamp_seconds(F.col("opening") * _QUARTER_HOUR).alias("window_start"),
            "source_system",
            "total_records",
            (F.col("total_records") - F.col("valid_records")).alias("invalid_records"),
        )
        counts = counts.withColumn("month", utc_month("window_start"))
        merge_partial_aggregates(
            counts,
            alerts_path,
            "month",
            batch_name,
            _sums("total_records", "invalid_records"),
            **derived_columns,
        )

    return _start_monitor(spark, source, process_batch, progress, pace)


def read_active_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Return the quality alerts that are still active."""
    return (
        tables.read(spark, alerts_path, QUALITY_ALERTS)
        .filter("is_active")
        .drop("is_active")
    )


def start_sla_monitor(
    spark: SparkSession,
    source: str,
    compliance_path: str,
    progress: str,
    pace: Pace = Pace(),
    limit_minutes: int = SLA_MINUTES,
) -> StreamingQuery:
    """Start a query that maintains the daily percentage of ingestion batches that meet the SLA.

    A late-arriving row can turn a pass into a failure or move its batch to an earlier date, so an auxiliary table
    tracks each batch's first and last ingestion timestamp per day. Only dates on which a changed batch has rows are
    recomputed and rewritten; batches from other dates are filtered out on read.
    """
    batch_days_path = f"{compliance_path}/_batches/days"

    def build_time_range_aggs(start_col: str, end_col: str) -> list[Column]:
        return [
            F.min(start_col).alias("first_landed"),
            F.max(end_col).alias("last_landed"),
        ]

    def filter_batches_with_any(batch_days: DataFrame, condition: Column) -> DataFrame:
        return lookup_join(
            batch_days,
            batch_days.filter(condition).select("batch_id"),
            ["batch_id"],
            "semi",
        )

    def process_batch(ticks: DataFrame, batch_name: str) -> None:
        by_batch_day = with_ingestion_date(ticks).groupBy("batch_id", "ingestion_date")
        time_ranges = by_batch_day.agg(
            *build_time_range_aggs("ingestion_timestamp", "ingestion_timestamp")
        )
        merge_partial_aggregates(
            time_ranges,
            batch_days_path,
            "ingestion_date",
            batch_name,
            build_time_range_aggs("first_landed", "last_landed"),
        )

        batch_days = tables.read(ticks.sparkSession, batch_days_path, _BATCH_DAYS)
        changed_batches = filter_batches_with_any(
            batch_days, F.col(LAST_BATCH_COLUMN) == batch_name
        )
        affected_dates = list(
            changed_batches.agg(
                tables.collect_partition_values("ingestion_date")
            ).first()[0]
        )
        batch_bounds = filter_batches_with_any(
            batch_days, F.col("ingestion_date").cast("string").isin(affected_dates)
        ).select(
            "batch_id",
            F.explode(F.array("first_landed", "last_landed")).alias(
                "ingestion_timestamp"
            ),
        )
        compliance = _compute_daily_compliance(
            batch_durations(batch_bounds, limit_minutes)
        )
        tables.recover_rewrite(ticks.sparkSession, compliance_path)
        compliance_updates = compliance.filter(
            F.col("start_date").cast("string").isin(affected_dates)
        )
        tables.rewrite(
            compliance_updates, compliance_path, "start_date", covering=affected_dates
        )

    return _start_monitor(spark, source, process_batch, progress, pace)


def start_feed_sessions(
    spark: SparkSession,
    source: str,
    sessions_path: str,
    progress: str,
    pace: Pace = Pace(),
    gap_seconds: int = 300,
) -> StreamingQuery:
    """Sessionize each source's ticks, splitting on gaps longer than `gap_seconds`. Open sessions are included.

    Sessions are partitioned by end date. Each batch reads the partitions from `gap_seconds` before its earliest tick
    onward, and rewrites only those whose sessions change.
    """
    ingestion_ts = F.col("ingestion_timestamp")
    lookback_date = utc_date(
        F.timestamp_seconds(F.min(F.unix_seconds("session_start")) - gap_seconds)
    )

    def process_batch(ticks: DataFrame, batch_name: str) -> None:
        session = ticks.sparkSession
        # Ticks in a `gap_seconds` bucket cannot be more than `gap_seconds` apart, so they share a session.
        buckets = ticks.groupBy(
            "source_system", period_index(ingestion_ts, gap_seconds)
        ).agg(
            F.min(ingestion_ts).alias("session_start"),
            F.max(ingestion_ts).alias("session_end"),
            F.count("*").alias("tick_count"),
        )
        partial_sessions = buckets.select(
            *SESSIONS.names,
            utc_date("session_end").alias("end_date"),
            F.lit(batch_name).alias(LAST_BATCH_COLUMN),
        )
        partial_sessions, metrics = checkpoint_with_metrics(
            partial_sessions, since=lookback_date.cast("string")
        )
        if metrics["since"] is None:
            return
        tables.recover_rewrite(session, sessions_path)
        candidate_dates = [
            day
            for day in tables.list_partitions(session, sessions_path, "end_date")
            if day >= metrics["since"]
        ]
        existing_sessions = tables.read_partitions(
            session, sessions_path, partial_sessions.schema, "end_date", candidate_dates
        )
        if contains_batch(existing_sessions, batch_name):
            return
        affected_dates = F.flatten(
            F.collect_set(F.when(F.col(LAST_BATCH_COLUMN) == batch_name, F.col("days")))
        )
        merged_sessions, metrics = checkpoint_with_metrics(
            _merge_partial_sessions(
                existing_sessions.union(partial_sessions), gap_seconds, batch_name
            ),
            days=affected_dates,
        )
        session_updates = merged_sessions.filter(
            F.col("end_date").cast("string").isin(list(metrics["days"]))
        ).drop("days")
        tables.rewrite(
            session_updates, sessions_path, "end_date", covering=metrics["days"]
        )

    return _start_monitor(spark, source, process_batch, progress, pace)


def _start_monitor(
    spark: SparkSession,
    source: str,
    process_batch: Callable[[DataFrame, str], None],
    progress: str,
    pace: Pace,
) -> StreamingQuery:
    ticks = streams.read_parquet_stream(spark, source, BRONZE_TICKS, pace)
    return streams.start_foreach_batch(
        ticks,
        lambda batch_df, batch_id: process_batch(
            batch_df, streams.get_batch_name(batch_df, batch_id)
        ),
        progress,
        pace,
    )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _compute_daily_compliance(batches: DataFrame) -> DataFrame:
    meets_sla = F.col("sla_status") == "PASS"
    return batches.groupBy(utc_date("batch_start").alias("start_date")).agg(
        F.count("*").alias("batch_count"),
        F.count_if(~meets_sla).alias("failed_count"),
        F.max("duration_minutes").alias("max_duration_minutes"),
        percent(F.count_if(meets_sla), F.count("*")).alias("compliance_pct"),
    )


def _merge_partial_sessions(
    partial_sessions: DataFrame, gap_seconds: int, batch_name: str
) -> DataFrame:
    """Merge partial sessions, collecting their end dates in `days`. The time span bounds the window's row count."""
    source_window = Window.partitionBy("source_system").orderBy(
        "session_start", "session_end"
    )
    idle_seconds = seconds_between(
        F.max("session_end").over(before(source_window)), "session_start"
    )
    return (
        partial_sessions.withColumn("opens", ~is_true(idle_seconds <= gap_seconds))
        .withColumn("session_no", F.count_if("opens").over(source_window))
        .groupBy("source_system", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            *(F.max(column).alias(column) for column in ("session_end", "end_date")),
            *_sums("tick_count"),
            F.max_by(LAST_BATCH_COLUMN, F.col(LAST_BATCH_COLUMN) == batch_name).alias(
                LAST_BATCH_COLUMN
            ),
            tables.collect_partition_values("end_date").alias("days"),
        )
        .drop("session_no")
    )
