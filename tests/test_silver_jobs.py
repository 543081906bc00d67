"""Tests for silver job outputs, failure recovery and idempotency."""

import pytest

from tests.builders import (
    NAN,
    timestamp_at,
    bar,
    make_bars_df,
    date_at,
    append_parquet_file,
    make_df,
    make_listed_tickers_df,
    stopped_at,
)
from tests.compare import assert_rows_equal, collect_rows
from tickwarden import schemas
from tickwarden.operators.rules import validate_bars
from tickwarden.plans import quarantine, silver, slots
from tickwarden.plans.release import replay_quarantine
from tickwarden.sources import tables

INGESTED_BARS = [
    bar(1, ingestion_timestamp=timestamp_at(hours=1)),
    bar(2, ingestion_timestamp=timestamp_at(hours=5), ticker="NEW"),
    bar(3, ingestion_timestamp=timestamp_at(hours=6), close_price=11.5),
    bar(4, ingestion_timestamp=timestamp_at(hours=7), trade_date=date_at(-3)),
    bar(5, ingestion_timestamp=timestamp_at(hours=19), close_price=NAN),
]


@pytest.fixture
def targets(tmp_path):
    return silver.SilverTables.under(str(tmp_path))


@pytest.fixture
def bronze(tmp_path):
    return append_parquet_file(tmp_path / "bronze", schemas.BRONZE_BARS, *INGESTED_BARS)


def ids(spark, path):
    return sorted(
        bar_id
        for (bar_id,) in collect_rows(
            tables.read(spark, path, schemas.BRONZE_BARS), "bar_id"
        )
    )


def test_run_silver_writes_bars_quarantine_and_metrics_exactly_once(
    spark, bronze, targets
):
    with stopped_at(silver, "merge_bars"):
        silver.run_silver(spark, bronze, make_listed_tickers_df("AAA"), targets)
    assert silver.read_metrics(spark, targets.metrics).isEmpty()

    for _ in range(2):
        assert_rows_equal(
            silver.run_silver(spark, bronze, make_listed_tickers_df("AAA"), targets),
            make_bars_df(*INGESTED_BARS[2:4]),
        )
    quarantined_df = quarantine.read_bars(spark, targets.quarantine).filter(
        "quarantine_timestamp IS NOT NULL"
    )
    assert_rows_equal(
        quarantined_df.select("bar_id", "failed_rules"),
        [(2, "valid_ticker"), (5, "price_positive")],
    )
    assert collect_rows(
        silver.read_metrics(spark, targets.metrics), "dq_score", "quarantined_count"
    ) == [(60.0, 2)]
    profile_df = silver.read_null_profiles(spark, targets.metrics)
    assert collect_rows(
        profile_df.filter("null_count > 0"), "column_name", "null_pct"
    ) == [("close_price", 20.0)]


def test_run_silver_rejects_mismatched_schema(spark, tmp_path, targets):
    with pytest.raises(schemas.SchemaMismatchError):
        silver.run_silver(
            spark,
            append_parquet_file(tmp_path / "ticks", schemas.BRONZE_TICKS),
            make_listed_tickers_df("AAA"),
            targets,
        )


def test_quarantine_is_not_written_when_all_bars_are_valid(tmp_path, targets):
    assert (
        quarantine.quarantine_bars(
            validate_bars(make_bars_df(bar(1)), ["AAA"]), targets.quarantine, "run"
        )
        == 0
    )
    assert not list(tmp_path.iterdir())


def test_merge_replaces_imported_bar_only_if_strictly_newer(spark, targets):
    imported = [bar(None, trade_date=date_at(i), close_price=NAN) for i in range(3)]
    silver.import_bars(make_bars_df(*imported), targets.silver)
    updates = [
        bar(i, trade_date=date_at(i), ingestion_timestamp=timestamp_at(hours=21 + i))
        for i in range(4)
    ]
    silver.merge_bars(make_bars_df(*updates), targets.silver)
    assert_rows_equal(
        tables.read(spark, targets.silver, schemas.BRONZE_BARS),
        make_bars_df(*imported[:2], *updates[2:]),
    )


@pytest.mark.parametrize("after_merging", [False, True])
def test_slots_are_processed_exactly_once_after_interruption(
    spark, bronze, targets, after_merging
):
    def run(hours):
        return slots.process_slots(
            spark,
            bronze,
            make_listed_tickers_df("AAA"),
            targets,
            until=timestamp_at(hours=hours),
        )

    expected_log = [
        (timestamp_at(), 2, 1, 1, 0, 1),
        (timestamp_at(hours=6), 2, 0, 1, 1, 2),
        (timestamp_at(hours=18), 1, 1, 0, 0, 2),
    ]
    assert_rows_equal(run(11), expected_log[:1])
    with stopped_at(slots, "merge_bars", after_merging):
        run(12)
    assert_rows_equal(run(24), expected_log)
    assert_rows_equal(run(24), expected_log)
    assert (ids(spark, targets.silver), ids(spark, targets.quarantine)) == (
        [3, 4],
        [2, 5],
    )


def test_quarantine_replay_preserves_outcomes_across_retries(spark, tmp_path, targets):
    quarantined = [
        bar(None, ingestion_timestamp=timestamp_at(days=1), close_price=11.1),
        bar(None, ingestion_timestamp=timestamp_at(days=1), close_price=11.2),
        bar(None, trade_date=date_at(1)),
        bar(
            None,
            trade_date=date_at(2),
            ingestion_timestamp=timestamp_at(days=-40),
            close_price=11.3,
        ),
        bar(None, volume=0),
    ]
    entries_df = make_df(
        (row | {"entry_id": entry_id} for entry_id, row in enumerate(quarantined)),
        schemas.QUARANTINED_BARS,
    )
    quarantine.import_bars(entries_df, targets.quarantine)
    silver.import_bars(
        make_bars_df(bar(None), bar(None, trade_date=date_at(1), close_price=9.5)),
        targets.silver,
    )

    def run_replay():
        return replay_quarantine(
            spark,
            targets.quarantine,
            make_listed_tickers_df("AAA"),
            targets.silver,
            f"{tmp_path}/audit",
        )

    with stopped_at(tables, "drop_rows"):
        run_replay()
    for _ in range(2):
        outcomes = ["superseded", "updated", "superseded", "inserted", "still_invalid"]
        assert_rows_equal(
            run_replay().select("entry_id", "outcome"), enumerate(outcomes)
        )
    assert collect_rows(
        quarantine.read_bars(spark, targets.quarantine), "entry_id"
    ) == [(4,)]
    assert_rows_equal(
        spark.read.parquet(targets.silver).select("close_price"),
        [(11.2,), (9.5,), (11.3,)],
    )
