"""Tests for gold refresh and batch rollback across interruptions and retries."""

from tests.builders import (
    timestamp_at,
    bar,
    make_bars_df,
    date_at,
    append_parquet_file,
    make_daily_bars,
    make_listed_tickers_df,
    stopped_at,
)
from tests.compare import assert_rows_equal, collect_rows
from tickwarden import schemas
from tickwarden.config import TableLocations
from tickwarden.operators.rules import filter_valid_bars
from tickwarden.plans import gold, silver
from tickwarden.plans.refresh import refresh_gold
from tickwarden.plans.rollback import roll_back
from tickwarden.sources import tables


def test_refresh_matches_full_rebuild_logs_once_and_skips_unaffected_tickers(
    spark, tmp_path
):
    locations = TableLocations.under(str(tmp_path))
    curated_df = make_bars_df(
        *make_daily_bars([20.0, 21.0, 22.0, 100.0]), bar(0, ticker="BBB")
    )
    silver.import_bars(curated_df, locations.silver)
    records_df = gold.score_curated_bars(
        curated_df, locations.anomalies, locations.scorecard
    ).records
    original_timestamps = collect_rows(
        records_df.filter("ticker = 'BBB'"), "anomaly_detected_ts"
    )
    overrides = {"ingestion_timestamp": timestamp_at(days=9), "close_price": 99.0}
    incoming_df = make_bars_df(
        bar(1, **overrides),
        bar(2, trade_date=date_at(4), **overrides),
        bar(3, ticker="BBB", close_price=5.0),
    )

    def refresh():
        return refresh_gold(
            incoming_df,
            make_listed_tickers_df("AAA", "BBB"),
            locations,
            f"{tmp_path}/changes",
        )

    with stopped_at(tables, "append_new", after=True):
        refresh()
    expected_changes = [
        (0, "updated", 99.0, False),
        (3, "rescored", 100.0, True),
        (4, "inserted", 99.0, None),
    ]
    for _ in range(2):
        assert_rows_equal(
            refresh(),
            [
                ("AAA", date_at(day_offset), change, close, 100, was_anomaly, False)
                for day_offset, change, close, was_anomaly in expected_changes
            ],
        )
    rebuilt = gold.detect_bar_anomalies(
        spark, locations.silver, f"{tmp_path}/records", f"{tmp_path}/rebuilt"
    )
    records_df = tables.read(spark, locations.anomalies, rebuilt.records.schema)
    assert_rows_equal(
        records_df.drop("anomaly_detected_ts"),
        rebuilt.records.drop("anomaly_detected_ts"),
    )
    assert_rows_equal(spark.read.parquet(locations.scorecard), rebuilt.scorecard)
    assert (
        collect_rows(records_df.filter("ticker = 'BBB'"), "anomaly_detected_ts")
        == original_timestamps
    )


def test_rollback_restores_overwritten_bars_and_keeps_newer_valid_bars(spark, tmp_path):
    def make_batch_bar(bar_id, day_offset, batch_id, **overrides):
        ingested_at = timestamp_at(
            days=["first", "early", "bad", "late"].index(batch_id), hours=22
        )
        return bar(
            bar_id,
            trade_date=date_at(day_offset),
            batch_id=batch_id,
            ingestion_timestamp=ingested_at,
            **overrides,
        )

    imported = [make_batch_bar(None, 0, "first"), make_batch_bar(None, 4, "bad")]
    bronze_rows = [make_batch_bar(n, n, "bad") for n in range(4)]
    bronze_rows += [
        make_batch_bar(4, 0, "bad", volume=0),
        make_batch_bar(5, 1, "early"),
        make_batch_bar(6, 2, "late"),
    ]
    silver.import_bars(make_bars_df(*imported), f"{tmp_path}/silver")
    silver.merge_bars(
        filter_valid_bars(make_bars_df(*bronze_rows), make_listed_tickers_df("AAA")),
        f"{tmp_path}/silver",
    )
    bronze_path = append_parquet_file(
        tmp_path / "bronze", schemas.BRONZE_BARS, *bronze_rows
    )
    imported_path = append_parquet_file(
        tmp_path / "imported", schemas.SILVER_BARS, *imported
    )

    def run():
        return roll_back(
            spark,
            bronze_path,
            ["AAA"],
            f"{tmp_path}/silver",
            f"{tmp_path}/audit",
            imported_path,
        )

    with stopped_at(tables, "replace_partitions"):
        run()
    outcomes = [
        ("restored", "first"),
        ("restored", "early"),
        ("unchanged", "late"),
        ("deleted", None),
    ]
    expected = [
        (date_at(day_offset), *outcome)
        for day_offset, outcome in enumerate([*outcomes, ("unchanged", "bad")])
    ]
    assert_rows_equal(run().select("trade_date", "outcome", "batch_id"), expected)
    audit_df = spark.read.parquet(f"{tmp_path}/audit").select(
        "bar_id", "delivery_score"
    )
    assert_rows_equal(audit_df, [(bar_id, 80.0) for bar_id in (0, 1, 3)])
