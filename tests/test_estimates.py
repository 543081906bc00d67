"""Tests that sketches and samples stay within their stated error bounds relative to exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.builders import timestamp_at, date_at, make_tick_series, table, tick, ticks
from tests.compare import assert_rows_equal, collect_rows
from tickwarden.operators import feeds
from tickwarden.operators.quantiles import RANK_ERROR
from tickwarden.operators.sampling import stratified_sample
from tickwarden.operators.tick_anomalies import compute_approx_fences


def assert_near_rank(estimate, values, quantile):
    sorted_values, size = sorted(values), len(values)
    min_rank = max(math.floor((quantile - RANK_ERROR) * size), 1)
    max_rank = min(math.ceil((quantile + RANK_ERROR) * size) + 1, size)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_fences_stay_within_rank_error_and_count_outliers_exactly():
    rng = np.random.default_rng(0)
    prices = {
        "HOT": rng.lognormal(size=30_000),
        "TIED": [2.0] * 99 + [3.0],
        "": [1.0],
        "TWO": [1.0, 9.0],
    }
    results = compute_approx_fences(
        ticks(
            *(
                row
                for symbol in prices
                for row in make_tick_series(prices[symbol], symbol)
            )
        )
    ).collect()
    assert {row.symbol: row.tick_count for row in results} == {
        symbol: len(prices[symbol]) for symbol in prices
    }
    for row in results:
        assert_near_rank(row.q1, prices[row.symbol], 0.25)
        assert_near_rank(row.q3, prices[row.symbol], 0.75)
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        assert row.outlier_count == sum(
            not row.lower_fence <= price <= row.upper_fence
            for price in prices[row.symbol]
        )


def test_latency_percentiles_include_negative_and_extreme_lags():
    lags = {"north": [i / 8 for i in range(-100, 20_000)], None: [-3_600.0, 1.7e9]}
    rows = [
        tick(
            0,
            source_system=source,
            ingestion_timestamp=timestamp_at(),
            event_time=timestamp_at(seconds=-lag),
        )
        for source in lags
        for lag in lags[source]
    ]
    results = feeds.compute_latency_percentiles(
        ticks(*rows, tick(1, event_time=None))
    ).collect()
    assert {row.source_system: row.tick_count for row in results} == {
        "north": 20_100,
        None: 2,
    }
    for row in results:
        for percentile in feeds.LATENCY_PERCENTILES:
            assert_near_rank(
                row[f"p{percentile}_seconds"], lags[row.source_system], percentile / 100
            )


def test_coverage_counts_distinct_symbols_per_day_and_week():
    symbols_by_day = {
        0: range(9_000),
        6: range(6_000, 12_000),
        7: [""],
        20: ["a", "A", "a", " a"],
    }
    rows = [
        tick(
            0,
            symbol=str(symbol),
            source_system=None,
            ingestion_timestamp=timestamp_at(days=day),
        )
        for day in symbols_by_day
        for symbol in symbols_by_day[day]
    ]
    results = (
        feeds.estimate_symbol_coverage(ticks(*rows, tick(1, symbol=None)))
        .orderBy("ingestion_date")
        .collect()
    )
    assert [(row.ingestion_date, row.tick_count) for row in results] == [
        (date_at(day), len(symbols_by_day[day])) for day in symbols_by_day
    ]
    assert [row.day_symbols for row in results] == pytest.approx(
        [9_000, 6_000, 1, 3], rel=0.03
    )
    assert [row.week_symbols for row in results] == pytest.approx(
        [9_000, 12_000, 6_001, 3], rel=0.03
    )


def test_stratified_sample_has_exact_size_and_is_independent_of_row_order():
    df = table(
        "stratum string, id long",
        *(("big", i) for i in range(1_500)),
        (None, -1),
        (None, -2),
    )
    sample_df = stratified_sample(df, ["stratum"], "id")
    expected = [("big", sample_no, 1_500) for sample_no in range(1, 21)] + [
        (None, 1, 2),
        (None, 2, 2),
    ]
    assert_rows_equal(
        sample_df.select("stratum", "sample_no", "stratum_size"), expected
    )
    assert len(set(collect_rows(sample_df, "id"))) == 22
    assert_rows_equal(
        stratified_sample(df.repartition(5), ["stratum"], "id"), sample_df
    )
    assert_rows_equal(
        stratified_sample(df, ["stratum"], "id", size=1_200).filter("sample_no <= 20"),
        sample_df,
    )
    assert set(
        collect_rows(stratified_sample(df, ["stratum"], "id", seed=1), "id")
    ) != set(collect_rows(sample_df, "id"))


def test_sampling_is_approximately_uniform_within_strata():
    df = table("stratum long, id long", *((i // 10, i) for i in range(10_000)))
    position_counts = Counter(
        row_id % 10
        for (row_id,) in collect_rows(
            stratified_sample(df, ["stratum"], "id", size=3), "id"
        )
    )
    assert [position_counts[position] for position in range(10)] == pytest.approx(
        [300] * 10, abs=55
    )
