"""Tests for the output tables of the gold, reporting and compaction jobs."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NAN,
    timestamp_at,
    bar,
    make_bars_df,
    date_at,
    append_parquet_file,
    make_daily_bars,
    make_listed_tickers_df,
    make_tick_series,
    stopped_at,
    tick,
    ticks,
)
from tests.compare import assert_rows_equal, collect_rows
from tickwarden import schemas
from tickwarden.operators.metrics import with_ingestion_date
from tickwarden.plans import gold, reporting
from tickwarden.plans.compaction import compact, count_partition_files
from tickwarden.sources import tables


def test_rescoring_ticks_overwrites_output_and_preserves_columns(spark, tmp_path):
    source_path = append_parquet_file(
        tmp_path / "ticks",
        schemas.BRONZE_TICKS,
        *make_tick_series([1.0, 1.0, 1.0, 1.0, 9.0]),
    )
    assert (
        gold.detect_price_anomalies(spark, source_path, f"{tmp_path}/gold")
        .filter("is_anomaly")
        .isEmpty()
    )
    gold_df = gold.detect_price_anomalies(
        spark, source_path, f"{tmp_path}/gold", z_threshold=2.0
    )
    assert collect_rows(
        gold_df.filter("is_anomaly AND anomaly_detected_ts IS NOT NULL"), "tick_id"
    ) == [(4,)]
    assert_rows_equal(
        gold_df.select(*schemas.BRONZE_TICKS.names), spark.read.parquet(source_path)
    )


def test_scored_bars_are_partitioned_by_date_and_fully_overwritten(tmp_path):
    output_paths = f"{tmp_path}/records", f"{tmp_path}/scorecard"
    gold.score_curated_bars(make_bars_df(bar(0, trade_date=date_at(9))), *output_paths)
    gold_tables = gold.score_curated_bars(
        make_bars_df(*make_daily_bars([20.0, 21.0, 22.0, 100.0])), *output_paths
    )
    assert {path.name for path in tmp_path.glob("records/*=*")} == {
        f"trade_date={date_at(n)}" for n in range(4)
    }
    clean_rows = [(date_at(day), "AAA", "north", 1, 0, 1, 100.0) for day in range(3)]
    assert_rows_equal(
        gold_tables.scorecard, [*clean_rows, (date_at(3), "AAA", "north", 1, 1, 0, 0.0)]
    )


def make_ticks_by_load_date(prices_by_day):
    pairs = [(day, price) for day, prices in prices_by_day.items() for price in prices]
    return ticks(
        *(
            tick(0, ingestion_timestamp=timestamp_at(days=day), price=price)
            for day, price in pairs
        )
    )


def select_baselines(gold_df):
    return gold_df.select("load_date", "history_count", "mean_price").distinct()


def test_out_of_order_daily_loads_match_single_backfill(tmp_path):
    bronze_df = make_ticks_by_load_date({-9: [1.0, 3.0], 0: [8.0], 1: [NAN, 20.0]})
    backfill_df = gold.append_days(
        bronze_df, f"{tmp_path}/at_once", date_at(-9), date_at(1)
    )
    for day in (0, 1, -9):
        incremental_df = gold.append_days(
            bronze_df, f"{tmp_path}/singly", date_at(day), date_at(day)
        )
    assert_rows_equal(
        select_baselines(backfill_df),
        [(date_at(-9), 2, 2.0), (date_at(0), 3, 4.0), (date_at(1), 4, 8.0)],
    )
    assert_rows_equal(
        incremental_df.drop("anomaly_detected_ts"),
        backfill_df.drop("anomaly_detected_ts"),
    )


def test_rerun_overwrites_only_requested_day(tmp_path):
    path = f"{tmp_path}/gold"
    gold.append_days(
        make_ticks_by_load_date({0: [2.0], 1: [4.0], 2: [6.0]}),
        path,
        date_at(0),
        date_at(2),
    )
    corrected_df = make_ticks_by_load_date({0: [2.0], 1: [8.0], 2: [6.0], 3: [4.0]})
    gold.append_days(corrected_df, path, date_at(1), date_at(1))
    gold_df = gold.append_days(corrected_df, path, date_at(3), date_at(3))
    assert_rows_equal(
        select_baselines(gold_df),
        [
            (date_at(0), 1, 2.0),
            (date_at(1), 2, 5.0),
            (date_at(2), 3, 4.0),
            (date_at(3), 4, 5.0),
        ],
    )


def test_rerun_clears_day_whose_source_ticks_were_deleted(tmp_path):
    path = f"{tmp_path}/gold"
    gold.append_days(
        make_ticks_by_load_date({-9: [2.0]}), path, date_at(-9), date_at(-9)
    )
    gold_df = gold.append_days(
        make_ticks_by_load_date({0: [4.0]}), path, date_at(-9), date_at(0)
    )
    assert_rows_equal(select_baselines(gold_df), [(date_at(0), 1, 4.0)])


def test_only_breaches_are_stored_as_alerts(spark, tmp_path):
    bronze_df = make_bars_df(bar(1), bar(2, batch_id="second", volume=0))
    assert (
        reporting.raise_alerts(
            bronze_df, make_listed_tickers_df("AAA"), f"{tmp_path}/alerts"
        ).count()
        == 6
    )
    alerts_df = spark.read.parquet(f"{tmp_path}/alerts").select("batch_id", "metric")
    assert_rows_equal(
        alerts_df, [("second", "dq_score"), ("second", "quarantine_rate_pct")]
    )


@pytest.fixture
def scattered(tmp_path):
    """Write two daily tick partitions of six files each, including exact duplicates and nulls."""
    rows = [
        tick(tick_id, ingestion_timestamp=timestamp_at(days=tick_id % 2), price=None)
        for tick_id in range(60)
    ]
    bronze_df = with_ingestion_date(ticks(*rows, *rows))
    bronze_df.repartition(6).write.partitionBy("ingestion_date").parquet(
        f"{tmp_path}/bronze"
    )
    return bronze_df, f"{tmp_path}/bronze"


@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, scattered, after_publishing
):
    bronze_df, path = scattered
    with stopped_at(tables, "replace_partitions", after_publishing):
        compact(spark, path)
    assert_rows_equal(spark.read.parquet(path), bronze_df)
    assert_rows_equal(compact(spark, path).select("files_after"), [(1,), (1,)])
    assert_rows_equal(spark.read.parquet(path), bronze_df)


def test_compaction_uses_target_file_size_and_skips_open_partition(spark, scattered):
    bronze_df, path = scattered
    partition_bytes = (
        count_partition_files(spark, path, "ingestion_date")
        .agg(F.max("bytes"))
        .first()[0]
    )
    file_counts_df = compact(
        spark, path, target_file_bytes=partition_bytes // 2, open_from=str(date_at(1))
    )
    assert_rows_equal(
        file_counts_df, [(str(date_at(0)), 6, 2), (str(date_at(1)), 6, 6)]
    )
    assert_rows_equal(spark.read.parquet(path), bronze_df)


def test_compaction_retry_preserves_rows_appended_after_interruption(spark, scattered):
    bronze_df, path = scattered
    with stopped_at(tables, "replace_partitions"):
        compact(spark, path)
    appended_df = with_ingestion_date(ticks(tick(100), tick(101)))
    tables.append(appended_df, path, "ingestion_date")
    compact(spark, path)
    assert_rows_equal(spark.read.parquet(path), bronze_df.union(appended_df))


def test_compaction_skips_open_partitions_by_default(spark, tmp_path):
    future_timestamp = datetime.now(UTC) + timedelta(hours=1)
    for tick_id in range(2):
        bronze_df = with_ingestion_date(
            ticks(tick(tick_id, ingestion_timestamp=future_timestamp))
        )
        tables.append(bronze_df, str(tmp_path), "ingestion_date")
    assert_rows_equal(
        compact(spark, str(tmp_path)), [(str(future_timestamp.date()), 2, 2)]
    )
