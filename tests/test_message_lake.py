"""Redelivery and restart tests for the audit trail, dead letters and streaming pipeline. Malformed bodies are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    make_message_body,
    date_at,
    append_parquet_file,
    make_df,
    message,
    make_tick_series,
    stopped_at,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.test_full_run import run_command
from tickwarden import schemas
from tickwarden.config import TableLocations, RunConfig
from tickwarden.plans import dashboard, dead_letters, full_run, quarantine, silver
from tickwarden.plans.audit_trail import write_audit_trail
from tickwarden.sources import tables
from tickwarden.streaming import curation
from tickwarden.streaming.live_feed import LIVE_BARS


def test_redelivered_invalid_message_is_quarantined_and_counted_once(spark, tmp_path):
    locations = TableLocations.under(str(tmp_path))
    config = RunConfig("messages", f"{tmp_path}/source", ["AAA"], locations)
    malformed = message(7, b"\xff{oops")
    append_parquet_file(
        tmp_path / "source", schemas.MESSAGES, message(5), malformed, malformed
    )
    full_run.land(spark, config, "first")
    with stopped_at(silver, "_record"):
        full_run.curate(spark, config, "stopped")
    full_run.curate(spark, config, "first")
    append_parquet_file(
        tmp_path / "source",
        schemas.MESSAGES,
        malformed,
        message(2),
        message(8, make_message_body(price=0)),
    )
    full_run.run_all(spark, config, "second")

    quarantined_df = quarantine.read_messages(spark, locations.quarantine)
    assert_rows_equal(
        quarantined_df.select("message_id", "body"),
        [(7, malformed["body"]), (8, make_message_body(price=0))],
    )
    counts_df = silver.read_metrics(spark, locations.metrics).select(
        "run_id", "quarantined_count"
    )
    assert_rows_equal(counts_df, [("first", 1), ("second", 1)])
    all_rules = "decodable,price_positive,volume_positive,no_null_ticker,no_null_date,valid_ticker"
    expected_audit_rows = [
        (2, 1, "kept", None, 2, make_message_body()),
        (5, 1, "duplicate", None, 2, make_message_body()),
        (7, 3, "quarantined", all_rules, None, malformed["body"]),
        (8, 1, "quarantined", "price_positive", None, make_message_body(price=0)),
    ]
    audit_df = write_audit_trail(spark, locations, f"{tmp_path}/trail")
    assert_rows_equal(
        audit_df,
        [(*row[:-1], sha256(row[-1]).hexdigest()) for row in expected_audit_rows],
    )

    dashboard_tables = dashboard.read(spark, locations.dashboard)
    assert_rows_equal(
        dashboard_tables.quarantine_rate, [("north", 3, 1, 33.33), (None, 1, 1, 100.0)]
    )
    assert_rows_equal(
        dashboard_tables.rolling_stats, [("AAA", date_at(0), 1, 10.0, 0.0, 5.0, 0.0)]
    )
    table_options = "bronze quarantine anomalies scorecard"
    run_command(
        tmp_path,
        "report",
        f"{table_options} tickers output",
        "--from-messages",
        "--as-of",
        str(date_at(0)),
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/output/completeness_check"),
        "completeness_score_pct",
    ) == [(75.0,)]
    run_command(tmp_path, "alert-messages", f"{table_options} alerts")
    breaches_df = spark.read.parquet(f"{tmp_path}/alerts").filter(
        "source_system = 'north'"
    )
    assert_rows_equal(
        breaches_df.select("metric", "metric_value"),
        [("dq_score", 66.67), ("quarantine_rate_pct", 33.33)],
    )


def test_dead_letter_replay_is_idempotent_after_interruption(spark, tmp_path):
    aliased_body = make_message_body(symbol=None, Symbol="", ticker="BBB")
    wrong_type_body = make_message_body(symbol=None, Symbol=5, ticker="BBB")
    messages = [
        message(1),
        message(2, aliased_body),
        message(2, aliased_body),
        message(3, wrong_type_body),
        message(4, b"["),
    ]
    append_parquet_file(tmp_path / "source", schemas.MESSAGES, *messages)
    run_command(tmp_path, "enforce-schema", "source accepted letters")

    def replay():
        run_command(
            tmp_path,
            "replay-letters",
            "accepted letters audit",
            "--aliases",
            "symbol=Symbol,symbol=ticker",
        )

    def read_table(name, *columns):
        return spark.read.parquet(f"{tmp_path}/{name}").select("message_id", *columns)

    with stopped_at(tables, "drop_rows"):
        replay()
    replay()
    assert_rows_equal(
        read_table("accepted", "symbol", F.isnotnull("batch_id")),
        [(1, "AAA", True), (2, "", True)],
    )
    assert_rows_equal(read_table("letters", "body"), [(3, wrong_type_body), (4, b"[")])
    assert_rows_equal(
        read_table("audit", "body", "old_status"),
        [(2, aliased_body, "missing_required")],
    )


def test_replay_rejects_aliases_for_fields_not_in_schema(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("accepted", "letters", "audit")]
    dead_letters.enforce_message_schema(make_df([], schemas.MESSAGES), *paths[:2])
    with pytest.raises(ValueError, match="venue"):
        dead_letters.replay_dead_letters(spark, *paths, {"venue": ["exchange"]})


def test_streaming_pipeline_counts_each_tick_once_across_restart(spark, tmp_path):
    append_parquet_file(tmp_path / "tickers", schemas.LISTED_TICKERS, {"ticker": "AAA"})
    append_parquet_file(
        tmp_path / "history", schemas.BRONZE_TICKS, *make_tick_series([7.0, 9.0])
    )
    messages = [
        message(n, make_message_body(price=price, volume=n + 1))
        for n, price in enumerate([9, 11] * 10 + [13, -1])
    ]
    append_parquet_file(tmp_path / "source", schemas.MESSAGES, *messages[:15])
    with stopped_at(curation, "add_to_minute_bars", after=True):
        run_command(tmp_path, "live", "source tickers history output", "--drain")
    append_parquet_file(
        tmp_path / "source",
        schemas.MESSAGES,
        *messages[10:],
        messages[-1],
        message(30, messages[0]["body"]),
    )
    run_command(tmp_path, "live", "source tickers history output", "--drain")

    bars_df = tables.read(spark, f"{tmp_path}/output/minute_bars", LIVE_BARS)
    assert_rows_equal(
        bars_df, [("AAA", timestamp_at(), 9.0, 13.0, 13.0, 9.0, 231.0, 21, 11, 1)]
    )
    output_tables = "silver", "quarantine", "baseline_alerts", "running_alerts"
    assert [
        spark.read.parquet(f"{tmp_path}/output/{name}").count()
        for name in output_tables
    ] == [21, 1, 11, 1]
