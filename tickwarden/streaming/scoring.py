"""Streaming jobs that score incoming prices for anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.config import Z_THRESHOLD
from tickwarden.functions.clock import utc_date, utc_month
from tickwarden.functions.numeric import is_positive
from tickwarden.operators.rules import filter_priced_ticks
from tickwarden.operators.tick_anomalies import compute_price_baselines, flag_by_zscore
from tickwarden.operators.tick_history import SYMBOL_MOMENTS, find_running_anomalies
from tickwarden.schemas import (
    BRONZE_TICKS,
    FLAG,
    INSTANT,
    INTEGER,
    NUMBER,
    TEXT,
    TICK_ORDER_COLUMNS,
    schema,
)
from tickwarden.session import run_concurrently
from tickwarden.sources import messages, streams, tables
from tickwarden.sources.streams import Pace
from tickwarden.streaming.totals import overwrite_batch_partition

BASELINES = schema(
    symbol=TEXT, price_count=INTEGER, mean_price=NUMBER, std_price=NUMBER
)
SCORED_MESSAGES = schema(
    message_id=INTEGER,
    symbol=TEXT,
    event_time=INSTANT,
    price=NUMBER,
    z_score=NUMBER,
    is_anomaly=FLAG,
)
PRICE_ALERTS = schema(
    tick_id=INTEGER, symbol=TEXT, price=NUMBER, history_count=INTEGER, z_score=NUMBER
)
_TICK_POSITION = schema(micros=INTEGER, tick_id=INTEGER)


class OutOfOrderBatchError(ValueError):
    """Raised when a batch contains ticks that precede the last scored tick."""


def store_baselines(ticks: DataFrame, baselines_path: str) -> DataFrame:
    """Write the mean and standard deviation of each symbol's finite positive prices."""
    return tables.overwrite(
        compute_price_baselines(ticks.filter(is_positive("price"))), baselines_path
    )


def start_baseline_scoring(
    spark: SparkSession,
    source: str,
    baselines_path: str,
    gold_path: str,
    checkpoint_path: str,
    trigger: Pace = Pace(),
    z_threshold: float = Z_THRESHOLD,
) -> StreamingQuery:
    """Score each priced message against the stored baselines exactly once, even if it is late or redelivered."""
    partition_col = "enqueued_date"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        baselines = batch_df.sparkSession.read.schema(BASELINES).parquet(baselines_path)
        ticks = filter_priced_ticks(messages.decode(batch_df)).select(
            "message_id", "symbol", "event_time", "price", partition_col
        )
        scored = flag_by_zscore(ticks.distinct(), z_threshold, baselines)
        tables.append_new(
            scored.select(*SCORED_MESSAGES.names, partition_col),
            gold_path,
            ["message_id"],
            partition_col,
        )

    raw_messages = streams.read_messages(spark, source, trigger).select(
        "message_id", "body", utc_date("enqueued_time").alias(partition_col)
    )
    return streams.start_foreach_batch(
        raw_messages, process_batch, checkpoint_path, trigger
    )


def start_running_zscore(
    spark: SparkSession,
    source: str,
    alerts_path: str,
    checkpoint_path: str,
    trigger: Pace = Pace(),
    z_threshold: float = Z_THRESHOLD,
    min_history: int = 20,
    set_aside_path: str | None = None,
) -> StreamingQuery:
    """Alert on ticks whose price is a z-score outlier relative to all earlier ticks for the same symbol.

    Alerts are never revised, so batches must arrive in ingestion order. An out-of-order batch fails the query with
    `OutOfOrderBatchError` before any write. If `set_aside_path` is set, the late ticks are written there instead.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = detect_running_anomalies(
            batch_df,
            batch_id,
            checkpoint_path,
            z_threshold,
            min_history,
            set_aside_path,
        )
        store_running_alerts(alerts, alerts_path)

    ticks = filter_priced_ticks(
        streams.read_parquet_stream(spark, source, BRONZE_TICKS, trigger)
    )
    return streams.start_foreach_batch(
        ticks.select("symbol", "price", *TICK_ORDER_COLUMNS),
        process_batch,
        checkpoint_path,
        trigger,
    )


def detect_running_anomalies(
    ticks: DataFrame,
    batch_id: int,
    checkpoint_path: str,
    z_threshold: float = Z_THRESHOLD,
    min_history: int = 20,
    set_aside_path: str | None = None,
) -> DataFrame:
    """Return a batch's anomalous ticks, continuing from the running statistics saved by the previous batch.

    Per-key streaming state would send all ticks for a symbol through one task, so the batch is scanned in slices
    instead. Per-symbol statistics and the last tick's position alternate between two directories under
    `checkpoint_path`. Each batch reads one and writes the other, so a retried batch starts from the same state.
    """
    spark = ticks.sparkSession
    previous_path, current_path = (
        f"{checkpoint_path}/carried/{version % 2}"
        for version in (batch_id - 1, batch_id)
    )
    previous_stats, position_df = (
        (
            spark.read.schema(state_schema).parquet(f"{previous_path}/{name}")
            if batch_id
            else tables.empty(spark, state_schema)
        )
        for name, state_schema in (
            ("statistics", SYMBOL_MOMENTS),
            ("position", _TICK_POSITION),
        )
    )
    micros = F.unix_micros("ingestion_timestamp")
    if last_scored := position_df.first():
        is_late = (micros < last_scored.micros) | (
            (micros == last_scored.micros) & (F.col("tick_id") < last_scored.tick_id)
        )
        if late_count := ticks.filter(is_late).count():
            if set_aside_path is None:
                raise OutOfOrderBatchError(
                    f"{late_count} ticks of batch {batch_id} belong before tick {last_scored.tick_id}"
                )
            overwrite_batch_partition(
                ticks.filter(is_late),
                set_aside_path,
                streams.get_batch_name(ticks, batch_id),
            )
            ticks = ticks.filter(~is_late)

    alerts, updated_stats = find_running_anomalies(
        ticks, previous_stats, z_threshold, min_history
    )
    updated_position_df = (
        position_df.union(ticks.select(micros, "tick_id"))
        .orderBy(*map(F.desc, _TICK_POSITION.names))
        .limit(1)
    )
    run_concurrently(
        spark,
        lambda: tables.replace(updated_stats, f"{current_path}/statistics"),
        lambda: tables.replace(updated_position_df, f"{current_path}/position"),
    )
    return alerts


def store_running_alerts(alerts: DataFrame, alerts_path: str) -> None:
    """Append alerts from `detect_running_anomalies`, skipping any that are already stored."""
    alerts_with_month = alerts.withColumn("month", utc_month("ingestion_timestamp"))
    tables.append_new(
        alerts_with_month, alerts_path, ["tick_id", "ingestion_timestamp"], "month"
    )
