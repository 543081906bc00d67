"""Streaming jobs that build curated tables: silver bars, and minute bars aggregated from ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden import schemas
from tickwarden.config import LATE_AFTER_SECONDS
from tickwarden.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    utc_date,
)
from tickwarden.operators.bars_from_ticks import (
    merged_bar_aggregates,
    partial_bar_aggregates,
)
from tickwarden.operators.feeds import lag_seconds
from tickwarden.operators.rules import filter_priced_ticks
from tickwarden.plans.silver import SilverTables, curate_bars
from tickwarden.session import cached, run_concurrently
from tickwarden.sources import streams, tables
from tickwarden.sources.streams import Pace
from tickwarden.streaming.totals import (
    merge_partial_aggregates,
    overwrite_batch_partition,
)

MINUTE_BARS = schemas.schema(
    symbol=schemas.TEXT,
    minute_start=schemas.INSTANT,
    **dict.fromkeys(schemas.PRICE_COLUMNS, schemas.NUMBER),
    volume=schemas.NUMBER,
    tick_count=schemas.INTEGER,
)


def start_silver(
    spark: SparkSession,
    source: str,
    tickers_path: str,
    targets: SilverTables,
    progress: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Run the silver job on each micro-batch of bars. Bars may arrive out of order.

    The ticker list is reloaded for every batch. The run id combines the query id and batch id, which are
    both stable across restarts, so replaying a batch is idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tickers_df = batch_df.sparkSession.read.schema(schemas.LISTED_TICKERS).parquet(
            tickers_path
        )
        curate_bars(
            batch_df, tickers_df, targets, streams.get_batch_name(batch_df, batch_id)
        )

    return streams.start_foreach_batch(
        streams.read_parquet_stream(spark, source, schemas.BRONZE_BARS, pace),
        process_batch,
        progress,
        pace,
    )


def start_minute_bars(
    spark: SparkSession,
    source: str,
    bars_path: str,
    set_aside_path: str,
    progress: str,
    pace: Pace = Pace(),
    late_after_seconds: int = LATE_AFTER_SECONDS,
    hourly: bool = True,
) -> StreamingQuery:
    """Aggregate on-time ticks into one-minute bars, and write late or future-dated ticks to `set_aside_path`.

    Lateness is based on each tick's ingestion time, regardless of its micro-batch. There is no watermark,
    so files may arrive in any order: every priced tick goes to either a bar or the side output.
    """
    is_on_time = lag_seconds().between(0, late_after_seconds)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = streams.get_batch_name(batch_df, batch_id)
        with cached(batch_df) as ticks_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: add_to_minute_bars(
                    ticks_df.filter(is_on_time), bars_path, batch_name, hourly
                ),
                lambda: overwrite_batch_partition(
                    ticks_df.filter(~is_on_time), set_aside_path, batch_name
                ),
            )

    priced_ticks_df = filter_priced_ticks(
        streams.read_parquet_stream(spark, source, schemas.BRONZE_TICKS, pace)
    )
    return streams.start_foreach_batch(priced_ticks_df, process_batch, progress, pace)


def add_to_minute_bars(
    ticks: DataFrame, bars_path: str, batch_name: str, hourly: bool, **flag_cols: str
) -> None:
    """Merge a batch of ticks into the table, one row per bar. `flag_cols` maps output columns to flags to count.

    Each batch rewrites the affected partitions, so prefer `hourly` partitioning for live tables and daily
    partitioning for multi-week backfills. An existing table's partitioning cannot be changed.
    """
    day = utc_date("event_time")
    hour = F.pmod(period_index("event_time", HOUR), F.lit(DAY // HOUR))
    partition_by, partition_expr = (
        ("trade_hour", F.concat_ws("_", day, F.lpad(hour, 2, "0")))
        if hourly
        else ("trade_date", day)
    )
    by_minute = ticks.groupBy(
        "symbol",
        period_start("event_time", MINUTE).alias("minute_start"),
        partition_expr.alias(partition_by),
    )
    count_aggs = [
        F.count_if(flag_col).alias(count_col)
        for count_col, flag_col in flag_cols.items()
    ]
    merge_aggs = [
        *merged_bar_aggregates(),
        *(F.sum(count_col).alias(count_col) for count_col in flag_cols),
    ]
    merge_partial_aggregates(
        by_minute.agg(*partial_bar_aggregates(), *count_aggs),
        bars_path,
        partition_by,
        batch_name,
        merge_aggs,
    )


def read_minute_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """Read the current contents of the minute bars table."""
    return tables.read(spark, bars_path, MINUTE_BARS)
