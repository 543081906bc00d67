"""End-to-end pipeline tests, run from a config and from the CLI."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import (
    timestamp_at,
    bar,
    make_message_body,
    date_at,
    append_parquet_file,
    make_daily_bars,
    message,
    make_tick_series,
    stopped_at,
    tick,
)
from tests.compare import assert_rows_equal, collect_rows
from tickwarden import cli, schemas
from tickwarden.config import (
    STAGE_RETRIES,
    AlertLimits,
    TableLocations,
    RetryPolicy,
    RunConfig,
    load_config,
    load_limits,
)
from tickwarden.plans import dashboard, full_run, quarantine, silver
from tickwarden.plans.bronze import ingest_csv
from tickwarden.session import setting
from tickwarden.sources import csv_bars, tables
from tickwarden.streaming.monitors import DAILY_SCORES

EXAMPLE_CONFIG_PATH = str(Path(__file__).parent.parent / "examples" / "run.toml")


@pytest.fixture
def config(tmp_path):
    tickers_path = append_parquet_file(
        tmp_path / "tickers", schemas.LISTED_TICKERS, {"ticker": "AAA"}
    )
    retries = dict.fromkeys(STAGE_RETRIES, RetryPolicy(times=1, wait_seconds=0))
    return RunConfig(
        "csv",
        f"{tmp_path}/source",
        tickers_path,
        TableLocations.under(str(tmp_path)),
        retries=retries,
    )


def line(ticker="AAA", close=11, number=0):
    return f"{ticker},10,{close},12,9,100,{date_at(number)},north"


def write_source_file(root, name, mtime, *lines):
    file = root / "source" / name
    file.parent.mkdir(exist_ok=True)
    file.write_text(
        "\r\n".join([csv_bars.HEADER, *lines]), encoding="utf-8-sig", newline=""
    )
    os.utime(file, (mtime, mtime))


def run_command(root, command, path_options, *extra_args):
    """Run a CLI command, setting each space-separated option in `path_options` to `<root>/<option>`."""
    cli.main(
        [
            command,
            *(f"--{option}={root}/{option}" for option in path_options.split()),
            *extra_args,
        ]
    )


def test_csv_ingest_is_idempotent_and_preserves_line_order(spark, tmp_path, config):
    write_source_file(
        tmp_path, "a b+ü%.csv", 1_000, *(line(close=price) for price in range(300))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2k"):
        with stopped_at(tables, "replace_partitions", after=True):
            ingest_csv(spark, config.source, config.locations.bronze)
        ingest_csv(spark, config.source, config.locations.bronze)
    bronze_df = ingest_csv(spark, config.source, config.locations.bronze)
    assert collect_rows(bronze_df.orderBy("line_id"), "file_name", "close_price") == [
        ("a b+ü%.csv", n) for n in range(300)
    ]
    assert bronze_df.select("bar_id").distinct().count() == 300


def test_incremental_runs_load_only_new_files_and_keep_latest_received_bar(
    spark, tmp_path, config
):
    write_source_file(
        tmp_path,
        "b.csv",
        2_000,
        line(close=10),
        line(close=11),
        line(close="N/A"),
        line(number=1),
    )
    full_run.run_all(spark, config)
    write_source_file(tmp_path, "stale.csv", 1_000, line(close=9.5))
    write_source_file(tmp_path, "a.csv", 3_000, line(close=12, number=1))
    full_run.run_all(spark, config)
    assert full_run.run_all(spark, config).count() == 2
    silver_df = spark.read.parquet(config.locations.silver).select(
        "trade_date", "close_price"
    )
    assert_rows_equal(silver_df, [(date_at(0), 11.0), (date_at(1), 12.0)])
    assert spark.read.parquet(config.locations.quarantine).count() == 1
    assert_rows_equal(
        silver.read_metrics(spark, config.locations.metrics).select("dq_score"),
        [(75.0,), (100.0,)],
    )
    breaches_df = spark.read.parquet(config.locations.run_alerts).select(
        "metric", "metric_value"
    )
    assert_rows_equal(breaches_df, [("dq_score", 75.0), ("quarantine_rate_pct", 25.0)])


def test_failed_stage_writes_notification_and_next_run_recovers(
    spark, tmp_path, config
):
    config = replace(config, source_mode="messages", tickers=["AAA"])
    messages = [
        message(1),
        message(1),
        message(2),
        message(3, make_message_body(price=11)),
        message(4, b""),
    ]
    append_parquet_file(tmp_path / "source", schemas.MESSAGES, *messages)
    with stopped_at(tables, "replace_partitions"):
        full_run.run_all(spark, config, "unlucky")
    notifications_df = spark.read.parquet(config.locations.notices).filter(
        "trigger_time IS NOT NULL"
    )
    assert collect_rows(notifications_df, "run_id", "status", "stage") == [
        ("unlucky", "FAILED", "silver")
    ]
    assert not Path(config.locations.scorecard).exists()

    append_parquet_file(tmp_path / "source", schemas.MESSAGES, message(5))
    assert_rows_equal(
        full_run.run_all(spark, config), [(date_at(0), "AAA", "north", 2, 0, 2, 100.0)]
    )
    assert spark.read.parquet(config.locations.bronze).count() == 6
    quarantined_rows = collect_rows(
        spark.read.parquet(config.locations.quarantine),
        "message_id",
        "status",
        "quarantine_reason",
    )
    assert quarantined_rows == [(4, "empty", quarantine.SCHEMA_VIOLATION)]


def test_successful_retry_writes_no_notification(spark, tmp_path, config, monkeypatch):
    write_source_file(tmp_path, "a.csv", 1_000, line())
    attempts = iter([lambda *_: 1 / 0, full_run.land])
    monkeypatch.setattr(full_run, "land", lambda *args: next(attempts)(*args))
    assert full_run.run_all(spark, config).count() == 1
    assert not Path(config.locations.notices).exists()


def test_config_is_validated_before_run(config, monkeypatch):
    monkeypatch.delenv("LAKE", raising=False)
    with pytest.raises(ValueError, match="LAKE"):
        load_config(EXAMPLE_CONFIG_PATH)
    with pytest.raises(ValueError, match="source_mode"):
        replace(config, source_mode="fax")
    assert load_limits(EXAMPLE_CONFIG_PATH) == AlertLimits()


def test_cli_builds_reports_from_csv_and_releases_newly_listed_ticker(
    spark, tmp_path, config, monkeypatch
):
    monkeypatch.setenv("LAKE", str(tmp_path))
    write_source_file(
        tmp_path,
        "a.csv",
        1_000,
        line(),
        line("NEW", close=10),
        line("NEW", close=11),
        line(close=-1),
    )
    cli.main(["run", "--config", EXAMPLE_CONFIG_PATH])
    run_command(
        tmp_path,
        "report",
        "bronze tickers quarantine anomalies scorecard output",
        "--as-of",
        str(date_at(0)),
    )
    assert (
        spark.sql(
            "SELECT count(*) FROM silver_validated WHERE rule_price_positive = FALSE"
        ).first()[0]
        == 1
    )
    assert len(list(tmp_path.glob("output/*/_SUCCESS"))) == 7
    run_command(
        tmp_path, "alert", "bronze tickers alerts", "--config", EXAMPLE_CONFIG_PATH
    )
    assert spark.read.parquet(f"{tmp_path}/alerts").count() == 2

    append_parquet_file(tmp_path / "tickers", schemas.LISTED_TICKERS, {"ticker": "NEW"})
    run_command(tmp_path, "release", "quarantine tickers silver audit", "--from-csv")
    assert collect_rows(
        spark.read.parquet(config.locations.quarantine), "close_price", "file_name"
    ) == [(-1.0, "a.csv")]

    write_source_file(tmp_path, "b.csv", 2_000, line(close=12))
    run_command(tmp_path, "land-csv", "source bronze")
    run_command(
        tmp_path, "curate", "bronze tickers silver quarantine metrics", "--from-csv"
    )
    run_command(tmp_path, "score-bars", "silver anomalies scorecard")
    scored_df = spark.read.parquet(config.locations.anomalies).select(
        "ticker", "close_price"
    )
    assert_rows_equal(scored_df, [("AAA", 12.0), ("NEW", 11.0)])


def test_cli_tick_commands_read_ingested_bronze_table(spark, tmp_path, config):
    append_parquet_file(
        tmp_path / "source",
        schemas.MESSAGES,
        message(1),
        message(2, make_message_body(price=12)),
    )
    run_command(tmp_path, "ingest", "source bronze progress", "--drain")
    bronze_path = config.locations.bronze
    cli.main(["compact", "--table", bronze_path])
    run_command(
        tmp_path, "monitor", "tickers output", "--ticks", bronze_path, "--drain"
    )
    scores_df = tables.read(spark, f"{tmp_path}/output/scores", DAILY_SCORES)
    assert_rows_equal(scores_df, [(date_at(0), "north", 2, 2, 100.0)])
    with pytest.raises(ValueError, match="would count the compacted rows again"):
        cli.main(["compact", "--table", bronze_path])
    run_command(
        tmp_path,
        "score-ticks",
        "anomalies",
        "--ticks",
        bronze_path,
        "--z-threshold",
        "1",
    )
    assert_rows_equal(
        spark.read.parquet(config.locations.anomalies).select("tick_id", "is_anomaly"),
        [(1, True), (2, True)],
    )


@pytest.mark.parametrize("limit", ["--rows-per-file=10000", "--bytes-per-trigger=1"])
def test_micro_batch_limit_is_configurable(spark, tmp_path, limit):
    for message_id in range(2):
        append_parquet_file(tmp_path / "source", schemas.MESSAGES, message(message_id))
    run_command(tmp_path, "live-dedup", "source output progress", "--drain", limit)
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 2


def test_ingested_csv_data_can_be_compacted(spark, tmp_path, config):
    for name in "abc":
        write_source_file(tmp_path, f"{name}.csv", 1_000, line(), line(number=1))
    bronze_rows = collect_rows(
        ingest_csv(spark, config.source, config.locations.bronze)
    )
    assert len(list(tmp_path.glob("bronze/*/load_no=0/*.parquet"))) > 1
    cli.main(
        ["compact", "--table", config.locations.bronze, "--open-from", "9999-01-01"]
    )
    assert len(list(tmp_path.glob("bronze/*/load_no=0/*.parquet"))) == 1
    assert_rows_equal(
        ingest_csv(spark, config.source, config.locations.bronze), bronze_rows
    )


def test_run_applies_custom_rules(spark, tmp_path, config):
    write_source_file(tmp_path, "a.csv", 1_000, line(), line(close=13, number=1))
    full_run.run_all(
        spark, replace(config, rules={"close_in_range": "close_price <= high_price"})
    )
    assert collect_rows(
        spark.read.parquet(config.locations.quarantine), "failed_rules"
    ) == [("close_in_range",)]
    assert_rows_equal(
        dashboard.read(spark, config.locations.dashboard).quarantine_rate,
        [("north", 2, 1, 50.0)],
    )


def test_cli_accepts_date_and_timestamp_arguments(spark, tmp_path, config):
    append_parquet_file(
        tmp_path / "bronze",
        schemas.BRONZE_BARS,
        bar(1),
        bar(2, ingestion_timestamp=timestamp_at(days=1)),
    )
    run_command(
        tmp_path,
        "curate-slots",
        "bronze tickers silver quarantine metrics",
        "--until",
        timestamp_at(days=1).isoformat(),
    )
    assert collect_rows(spark.read.parquet(config.locations.silver), "bar_id") == [(1,)]
    append_parquet_file(
        tmp_path / "ticks",
        schemas.BRONZE_TICKS,
        tick(1),
        tick(2, ingestion_timestamp=timestamp_at(days=1)),
    )
    run_command(
        tmp_path,
        "score-days",
        "ticks anomalies",
        "--first-date",
        str(date_at(1)),
        "--last-date",
        str(date_at(1)),
    )
    assert collect_rows(
        spark.read.parquet(config.locations.anomalies), "tick_id", "history_count"
    ) == [(2, 2)]


def test_cli_starts_each_streaming_job(spark, tmp_path, config):
    append_parquet_file(tmp_path / "source", schemas.MESSAGES, message(1))
    append_parquet_file(tmp_path / "bronze", schemas.BRONZE_BARS, bar(1))
    ticks_path = append_parquet_file(
        tmp_path / "ticks",
        schemas.BRONZE_TICKS,
        *make_tick_series([9.0, 11.0] * 10 + [14.0]),
    )
    run_command(tmp_path, "live-silver", "bronze tickers output", "--drain")
    run_command(tmp_path, "live-bars", "ticks bars set-aside progress", "--drain")
    run_command(
        tmp_path,
        "live-running-scores",
        "ticks alerts",
        f"--progress={tmp_path}/running",
        "--drain",
    )
    run_command(
        tmp_path,
        "live-baseline-scores",
        "source",
        f"--history={ticks_path}",
        f"--output={tmp_path}/live",
        "--drain",
    )
    output_tables = "output/silver", "bars", "alerts", "live/scored"
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in output_tables
    ] == [1, 1, 1, 1]


def test_cli_runs_bar_table_maintenance_commands(spark, tmp_path, config, monkeypatch):
    monkeypatch.setenv("LAKE", str(tmp_path))
    append_parquet_file(
        tmp_path / "bronze",
        schemas.BRONZE_BARS,
        *make_daily_bars([20.0, 21.0, 22.0, 100.0]),
        bar(9, close_price=None),
    )
    append_parquet_file(tmp_path / "splits", schemas.CORPORATE_ACTIONS)
    run_command(
        tmp_path, "refresh", "bronze tickers changes", "--config", EXAMPLE_CONFIG_PATH
    )
    run_command(
        tmp_path,
        "restate",
        "silver adjusted baselines",
        f"--notices={tmp_path}/splits",
        f"--as-of={date_at(9)}",
    )
    check_args = (
        f"--table={tmp_path}/silver",
        "--id-column=bar_id",
        "--checks=ticker=close_price",
    )
    run_command(tmp_path, "check-columns", "output", *check_args)
    run_command(tmp_path, "rollback", "bronze tickers silver audit")
    output_tables = "changes", "adjusted", "output", "audit", "silver"
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in output_tables
    ] == [4, 4, 1, 4, 0]


def test_cli_runs_query_by_name(skewed_dir, capsys):
    cli.main(["query", "--name", "heavy_symbols", "--data-dir", skewed_dir])
    assert "HOT" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="dq_scorecard"):
        cli.main(["query", "--name", "unheard_of", "--data-dir", skewed_dir])
