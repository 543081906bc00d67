"""Tests for streaming jobs across micro-batches, interruptions and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import market
from tests.builders import (
    timestamp_at,
    bar,
    make_message_body,
    date_at,
    append_parquet_file,
    make_listed_tickers_df,
    message,
    make_tick_series,
    stopped_at,
    tick,
    ticks,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tickwarden import schemas
from tickwarden.operators.rules import filter_priced_ticks
from tickwarden.plans import silver
from tickwarden.queries.catalog import QUERY_SQL
from tickwarden.sources import tables
from tickwarden.sources.streams import AVAILABLE_NOW_TRIGGER, Pace, await_all
from tickwarden.streaming import curation, ingest, monitors, scoring
from tickwarden.streaming.replay import replay

MONITOR_OUTPUTS = {
    "scores": monitors.DAILY_SCORES,
    "alerts": monitors.QUALITY_ALERTS,
    "compliance": monitors.COMPLIANCE,
    "sessions": monitors.SESSIONS,
}


def make_ingested_tick(tick_id, ingestion_second, **overrides):
    return tick(
        tick_id, ingestion_timestamp=timestamp_at(seconds=ingestion_second), **overrides
    )


def test_ingest_fails_fast_without_source(spark, tmp_path):
    with pytest.raises(ValueError, match="source is required"):
        ingest.start_ingest(spark, "", f"{tmp_path}/bronze", f"{tmp_path}/progress")


def test_ingest_respects_batch_limit_and_uses_one_run_id(spark, tmp_path):
    for message_id in range(3):
        source_path = append_parquet_file(
            tmp_path / "source", schemas.MESSAGES, message(message_id)
        )
    trigger = Pace("10 milliseconds", rows_per_trigger=2, rows_per_file=1)
    query = ingest.start_ingest(
        spark, source_path, f"{tmp_path}/bronze", f"{tmp_path}/progress", trigger, "run"
    )
    query.processAllAvailable()
    query.stop()
    batch_counts_df = (
        spark.read.parquet(f"{tmp_path}/bronze")
        .groupBy("batch_id", "ingestion_timestamp")
        .count()
    )
    assert_rows_equal(
        batch_counts_df.drop("ingestion_timestamp"), [("run", 2), ("run", 1)]
    )


def test_ingest_recovers_partial_batch_and_keeps_source_duplicates(spark, tmp_path):
    messages = [
        message(i // 2, None if i > 9 else make_message_body()) for i in range(12)
    ]
    source_path = append_parquet_file(tmp_path / "source", schemas.MESSAGES, *messages)

    def run():
        ingest.start_ingest(
            spark,
            source_path,
            f"{tmp_path}/bronze",
            f"{tmp_path}/progress",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()

    with stopped_at(tables, "append", after=True):
        run()
    # Simulate a crash while the batch's files were being moved into the table.
    next(tmp_path.glob("bronze/*/*.parquet")).unlink()
    run()
    append_parquet_file(tmp_path / "source", schemas.MESSAGES, messages[0])
    run()
    run()
    expected = [(row["message_id"],) for row in [*messages, messages[0]]]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bronze").select("message_id"), expected
    )


def test_dedup_drops_old_duplicates_and_keeps_unseen_late_messages(spark, tmp_path):
    old = message(1, None)
    new = message(2, enqueued_time=timestamp_at(days=400))
    late = message(3, enqueued_time=timestamp_at(days=-400))
    for batch in ([old, old, new], [late, old]):
        source_path = append_parquet_file(tmp_path / "source", schemas.MESSAGES, *batch)
        ingest.start_dedup(
            spark,
            source_path,
            f"{tmp_path}/once",
            f"{tmp_path}/progress",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    deduplicated_df = spark.read.parquet(f"{tmp_path}/once").select(
        "message_id", "body"
    )
    assert_rows_equal(
        deduplicated_df, [(1, None), (2, make_message_body()), (3, make_message_body())]
    )


def test_silver_handles_out_of_order_and_replayed_batches(spark, tmp_path):
    targets = silver.SilverTables.under(str(tmp_path))
    tickers_path = append_parquet_file(
        tmp_path / "tickers", schemas.LISTED_TICKERS, {"ticker": "AAA"}
    )

    def run():
        curation.start_silver(
            spark,
            source_path,
            tickers_path,
            targets,
            f"{tmp_path}/progress",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()

    source_path = append_parquet_file(
        tmp_path / "source",
        schemas.BRONZE_BARS,
        bar(1),
        bar(2, trade_date=date_at(1)),
        bar(3, volume=0),
    )
    with stopped_at(curation, "curate_bars", after=True):
        run()
    append_parquet_file(
        tmp_path / "source",
        schemas.BRONZE_BARS,
        bar(4),
        bar(5, trade_date=date_at(1), ingestion_timestamp=timestamp_at()),
    )
    run()
    assert_rows_equal(spark.read.parquet(targets.silver).select("bar_id"), [(2,), (4,)])
    assert collect_rows(spark.read.parquet(targets.quarantine), "bar_id") == [(3,)]
    assert_rows_equal(
        silver.read_metrics(spark, targets.metrics).select("dq_score"),
        [(66.67,), (100.0,)],
    )


def test_monitors_update_output_tables_after_restart(spark, tmp_path):
    def append_and_monitor(*rows):
        source_path = append_parquet_file(
            tmp_path / "source", schemas.BRONZE_TICKS, *rows
        )
        await_all(
            monitors.start_all_monitors(
                spark,
                source_path,
                make_listed_tickers_df("AAA"),
                str(tmp_path),
                AVAILABLE_NOW_TRIGGER,
            )
        )

    def read_output(name):
        return tables.read(spark, f"{tmp_path}/{name}", MONITOR_OUTPUTS[name])

    append_and_monitor(make_ingested_tick(0, 0), make_ingested_tick(1, 0, price=None))
    assert_rows_equal(read_output("compliance"), [(date_at(0), 1, 0, 0, 100.0)])
    active_alerts_df = monitors.read_active_alerts(spark, f"{tmp_path}/alerts").select(
        "window_start", "score_breached"
    )
    assert_rows_equal(
        active_alerts_df, [(timestamp_at(minutes=-15 * i), True) for i in range(4)]
    )

    append_and_monitor(
        *(make_ingested_tick(tick_id, 300) for tick_id in range(2, 9)),
        make_ingested_tick(9, 601, event_time=timestamp_at(days=-900)),
    )
    assert_rows_equal(read_output("compliance"), [(date_at(0), 1, 1, 10, 0.0)])
    assert_rows_equal(
        read_output("scores"),
        [(date_at(0), "north", 9, 8, 88.89), (date_at(-900), "north", 1, 1, 100.0)],
    )
    expected_sessions = [
        ("north", timestamp_at(), timestamp_at(seconds=300), 9),
        ("north", timestamp_at(seconds=601), timestamp_at(seconds=601), 1),
    ]
    assert_rows_equal(read_output("sessions"), expected_sessions)
    assert_rows_equal(
        read_output("alerts").select("quarantine_rate_pct", "is_active"),
        [(10.0, False)] * 4,
    )


def test_monitor_uses_no_state_store_and_rejects_table_from_another_checkpoint(
    spark, tmp_path
):
    source_path = append_parquet_file(
        tmp_path / "source", schemas.BRONZE_TICKS, tick(1)
    )
    monitors.start_sla_monitor(
        spark,
        source_path,
        f"{tmp_path}/sla",
        f"{tmp_path}/progress",
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    assert not list(tmp_path.glob("progress/state/*"))
    with pytest.raises(StreamingQueryException, match="another progress log"):
        monitors.start_sla_monitor(
            spark,
            source_path,
            f"{tmp_path}/sla",
            f"{tmp_path}/other",
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()


def test_monitors_rewrite_only_affected_partitions_and_include_late_rows(
    spark, tmp_path
):
    def append_and_monitor(*arrivals):
        rows = (
            tick(0, ingestion_timestamp=ingested_at, batch_id=batch_id)
            for ingested_at, batch_id in arrivals
        )
        source_path = append_parquet_file(
            tmp_path / "source", schemas.BRONZE_TICKS, *rows
        )
        start_fns = {
            "compliance": monitors.start_sla_monitor,
            "sessions": monitors.start_feed_sessions,
        }
        await_all(
            [
                start_fns[name](
                    spark,
                    source_path,
                    f"{tmp_path}/{name}",
                    f"{tmp_path}/p/{name}",
                    AVAILABLE_NOW_TRIGGER,
                )
                for name in start_fns
            ]
        )
        return set(tmp_path.glob(f"*/*={date_at(9)}/*.parquet"))

    latest_partition_files = append_and_monitor(
        (timestamp_at(minutes=-4), "a"),
        (timestamp_at(minutes=4), "b"),
        (timestamp_at(days=9), "c"),
    )
    assert (
        len(latest_partition_files) == 2
        and append_and_monitor((timestamp_at(minutes=-1), "b"))
        == latest_partition_files
    )
    compliance_df = tables.read(spark, f"{tmp_path}/compliance", monitors.COMPLIANCE)
    assert_rows_equal(
        compliance_df, [(date_at(-1), 2, 0, 5, 100.0), (date_at(9), 1, 0, 0, 100.0)]
    )
    sessions_df = tables.read(spark, f"{tmp_path}/sessions", monitors.SESSIONS)
    assert_rows_equal(
        sessions_df,
        [
            ("north", timestamp_at(minutes=-4), timestamp_at(minutes=4), 3),
            ("north", timestamp_at(days=9), timestamp_at(days=9), 1),
        ],
    )


def test_out_of_order_files_lose_no_ticks_at_default_batch_limit(spark, tmp_path):
    old_timestamp = timestamp_at(days=-20_000)
    bronze_rows = [
        row
        for row in market.make_skewed_tables()["bronze_ticks"]
        if row["ingestion_timestamp"] >= timestamp_at(days=7)
    ]
    bronze_rows += [
        tick(
            -n,
            symbol="HOT",
            volume=-1.0,
            event_time=old_timestamp,
            ingestion_timestamp=old_timestamp,
        )
        for n in (1, 2)
    ]
    for file_index in range(40):
        source_path = append_parquet_file(
            tmp_path / "source", schemas.BRONZE_TICKS, *bronze_rows[file_index::40]
        )
    bars_path, dead_letter_path, alerts_path = (
        f"{tmp_path}/{name}" for name in ("bars", "aside", "alerts")
    )
    trigger = Pace(drain=True)
    bars_query = curation.start_minute_bars(
        spark, source_path, bars_path, dead_letter_path, f"{tmp_path}/building", trigger
    )
    alerts_query = monitors.start_quality_alerts(
        spark, source_path, ["HOT"], alerts_path, f"{tmp_path}/watching", trigger
    )
    await_all([bars_query, alerts_query])

    assert bars_query.lastProgress.batchId == alerts_query.lastProgress.batchId == 3
    batch_data_dir = market.write(
        {"bronze_ticks": bronze_rows, "listed_tickers": [{"ticker": "HOT"}]}, tmp_path
    )
    assert_matches_sql(
        curation.read_minute_bars(spark, bars_path),
        QUERY_SQL["stream_minute_bars"],
        batch_data_dir,
    )
    assert_matches_sql(
        monitors.read_active_alerts(spark, alerts_path),
        QUERY_SQL["stream_quality_alerts"],
        batch_data_dir,
    )
    aggregated_tick_count = (
        spark.read.parquet(bars_path).agg(F.sum("tick_count")).first()[0]
    )
    assert (
        aggregated_tick_count + spark.read.parquet(dead_letter_path).count()
        == filter_priced_ticks(ticks(*bronze_rows)).count()
    )


def test_minute_bars_update_after_restart_and_dead_letter_late_or_future_ticks(
    spark, tmp_path
):
    paths = (
        f"{tmp_path}/source",
        f"{tmp_path}/bars",
        f"{tmp_path}/aside",
        f"{tmp_path}/progress",
    )
    append_parquet_file(
        tmp_path / "source",
        schemas.BRONZE_TICKS,
        make_ingested_tick(30, 31, price=12.0),
        make_ingested_tick(40, 39, price=99.0),
    )
    with stopped_at(tables, "rewrite", after=True):
        curation.start_minute_bars(
            spark, *paths, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    append_parquet_file(
        tmp_path / "source",
        schemas.BRONZE_TICKS,
        make_ingested_tick(5, 305, volume=None),
        make_ingested_tick(6, 307, price=1.0),
    )
    curation.start_minute_bars(spark, *paths, AVAILABLE_NOW_TRIGGER).awaitTermination()
    expected = [("AAA", timestamp_at(), 10.0, 12.0, 12.0, 10.0, 5.0, 2)]
    assert_rows_equal(curation.read_minute_bars(spark, paths[1]), expected)
    assert_rows_equal(
        spark.read.parquet(paths[1]).select(*curation.MINUTE_BARS.names), expected
    )
    assert_rows_equal(spark.read.parquet(paths[2]).select("tick_id"), [(6,), (40,)])


def test_messages_are_scored_once_against_stored_baselines(spark, tmp_path):
    paths = (
        f"{tmp_path}/source",
        f"{tmp_path}/baselines",
        f"{tmp_path}/gold",
        f"{tmp_path}/progress",
    )
    scoring.store_baselines(ticks(*make_tick_series([9.0, 11.0, -500.0])), paths[1])
    spike = message(1, make_message_body(price=13))
    for batch in (
        [spike, message(2, make_message_body(price=0))],
        [spike, message(3, make_message_body(symbol="NEW"))],
    ):
        append_parquet_file(tmp_path / "source", schemas.MESSAGES, *batch)
        scoring.start_baseline_scoring(
            spark, *paths, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    scored_df = spark.read.parquet(paths[2]).select(
        "message_id", "z_score", "is_anomaly"
    )
    assert_rows_equal(scored_df, [(1, 3.0, True), (3, None, False)])


def test_retried_batch_updates_running_statistics_once(spark, tmp_path):
    paths = f"{tmp_path}/source", f"{tmp_path}/alerts", f"{tmp_path}/progress"
    append_parquet_file(
        tmp_path / "source", schemas.BRONZE_TICKS, *make_tick_series([9.0, 11.0] * 10)
    )
    scoring.start_running_zscore(
        spark, *paths, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    append_parquet_file(tmp_path / "source", schemas.BRONZE_TICKS, tick(20, price=14.0))
    with stopped_at(tables, "replace", after=True):
        scoring.start_running_zscore(
            spark, *paths, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    append_parquet_file(tmp_path / "source", schemas.BRONZE_TICKS, tick(21, price=99.0))
    scoring.start_running_zscore(
        spark, *paths, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(paths[1]).select("tick_id", "history_count"),
        [(20, 20), (21, 21)],
    )


def test_running_zscore_fails_on_out_of_order_ticks_unless_dead_lettered(
    spark, tmp_path
):
    paths = f"{tmp_path}/source", f"{tmp_path}/alerts", f"{tmp_path}/progress"
    append_parquet_file(
        tmp_path / "source",
        schemas.BRONZE_TICKS,
        *make_tick_series([9.0, 11.0] * 10, first_id=1),
    )
    scoring.start_running_zscore(
        spark, *paths, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    append_parquet_file(
        tmp_path / "source",
        schemas.BRONZE_TICKS,
        tick(0, price=500.0),
        tick(21, price=14.0),
    )
    with pytest.raises(
        StreamingQueryException, match="1 ticks of batch 1 belong before tick 20"
    ):
        scoring.start_running_zscore(
            spark, *paths, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert tables.read(spark, paths[1], scoring.PRICE_ALERTS).isEmpty()
    scoring.start_running_zscore(
        spark, *paths, AVAILABLE_NOW_TRIGGER, set_aside_path=f"{tmp_path}/aside"
    ).awaitTermination()
    assert collect_rows(spark.read.parquet(paths[1]), "tick_id", "history_count") == [
        (21, 20)
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/aside"), "tick_id") == [(0,)]


def test_replay_delivers_each_row_once_oldest_first(spark, tmp_path):
    ticks_df = ticks(
        *reversed(make_tick_series([1.0] * 90)), tick(-1, ingestion_timestamp=None)
    )
    delivery_stats = [
        spark.read.parquet(source_path).agg(F.count("*"), F.max("tick_id")).first()
        for source_path in replay(
            ticks_df, f"{tmp_path}/source", "ingestion_timestamp", rows_per_delivery=40
        )
    ]
    assert len(set(delivery_stats)) == 3 and all(
        count == max_tick_id + 2 for count, max_tick_id in delivery_stats
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/source"), ticks_df)
