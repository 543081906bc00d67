"""Tests for the outlier detectors on edge cases and against Python reference implementations."""

import math
import random

import numpy as np
import pytest

from tests.builders import (
    INF,
    NAN,
    timestamp_at,
    bar,
    make_bars_df,
    date_at,
    make_daily_bars,
    make_tick_series,
    table,
    tick,
    ticks,
)
from tests.compare import assert_rows_equal, collect_rows
from tickwarden.operators import (
    bar_anomalies,
    bar_history,
    tick_anomalies,
    tick_history,
)
from tickwarden.operators.clipping import compute_clipped_baselines
from tickwarden.operators.incidents import cluster_incidents
from tickwarden.operators.quantiles import compute_exact_quartiles
from tickwarden.sources import tables


def test_spike_needs_at_least_ten_prices_to_reach_zscore_threshold():
    rows = (
        make_tick_series([1.1] * 9 + [70.7], "TEN")
        + make_tick_series([1.1] * 8 + [1e6], "NINE", 10)
        + make_tick_series([0.1] * 50, "FLAT", 20)
    )
    flagged_df = tick_anomalies.flag_by_zscore(ticks(*rows).repartition(7))
    assert_rows_equal(
        flagged_df.filter("is_anomaly").select("tick_id", "z_score", "anomaly_reason"),
        [(9, 3.0, "price_zscore")],
    )
    assert_rows_equal(
        flagged_df.filter("symbol = 'FLAT'").select("std_price", "z_score").distinct(),
        [(0.0, None)],
    )


def test_nan_price_propagates_only_in_unguarded_zscore():
    ticks_df = ticks(*make_tick_series([1.0, 3.0, NAN, INF, None], symbol=None))
    scores_df = tick_anomalies.flag_by_zscore(ticks_df).select(
        "tick_id", "z_score", "is_anomaly"
    )
    assert_rows_equal(
        scores_df,
        [
            (0, -1.0, False),
            (1, 1.0, False),
            (2, None, False),
            (3, None, False),
            (4, None, False),
        ],
    )
    assert (
        tick_anomalies.flag_by_unguarded_zscore(ticks_df).filter("is_anomaly").count()
        == 4
    )


def test_iqr_fences_handle_small_groups_and_are_inclusive():
    rows = make_tick_series([20.0, 21.0, 22.0, 100.0]) + make_tick_series(
        [0.1, 0.2, 0.3, 0.4, 0.7], "EDGE", 10
    )
    outliers_df = tick_anomalies.find_iqr_outliers(
        ticks(*rows, *make_tick_series([5.0] * 6 + [4.99], "FLAT", 20))
    )
    assert_rows_equal(
        outliers_df.select("tick_id", "upper_fence", "side"),
        [(3, 72.625, "high"), (26, 5.0, "low")],
    )
    assert tick_anomalies.find_iqr_outliers(ticks(*rows), multiplier=3.0).isEmpty()


def test_quartiles_of_large_groups_are_exact(as_if_huge):
    rng = np.random.default_rng(3)
    groups = {
        "smooth": rng.lognormal(size=20_002),
        "tied": rng.integers(3, size=9_000).astype(float),
        "cliff": np.repeat([1.0, 2.0, 3.0], [2_000, 4_000, 2_000]),
        "middling": rng.normal(size=202),
        "single": np.array([4.0]),
    }
    df = table(
        "key string, value double",
        *((key, value) for key, values in groups.items() for value in values),
    )
    expected = [
        (key, *np.quantile(values, [0.25, 0.75])) for key, values in groups.items()
    ]
    assert_rows_equal(
        compute_exact_quartiles(df, "key", "value").select("key", "q1", "q3"), expected
    )


def test_only_iqr_and_mad_detect_spike_in_short_history():
    bars_df = make_bars_df(*make_daily_bars([48.0, 52.0, 500.0, 58.0, NAN]))
    assert bar_anomalies.flag_bar_anomalies(bars_df).filter("is_anomaly").isEmpty()
    flagged_df = bar_anomalies.flag_bar_anomalies(bars_df, iqr_multiplier=1.5).filter(
        "is_anomaly"
    )
    assert collect_rows(
        flagged_df, "bar_id", "is_volume_anomaly", "anomaly_reason"
    ) == [(2, False, "price_iqr")]
    assert collect_rows(
        bar_anomalies.find_mad_outliers(bars_df), "close_price", "median_close", "mad"
    ) == [(500.0, 55.0, 5.0)]


def test_sigma_clipping_removes_masked_outliers_in_small_and_large_groups(as_if_huge):
    outliers = [1e3, 1e6, 1e9]
    prices = {
        "FEW": [9.0, 11.0] * 10 + outliers,
        "MANY": [9.0, 11.0] * 50 + outliers,
        "FLAT": [0.1] * 7,
    }
    ticks_df = ticks(
        *(row for symbol in prices for row in make_tick_series(prices[symbol], symbol))
    )
    expected = [
        ("FEW", 23, 20, 3, 10.0, 1.0),
        ("MANY", 103, 100, 3, 10.0, 1.0),
        ("FLAT", 7, 7, 0, 0.1, 0.0),
    ]
    assert_rows_equal(compute_clipped_baselines(ticks_df), expected)
    assert_rows_equal(
        compute_clipped_baselines(ticks_df, max_passes=2).select("kept_count"),
        [(21,), (101,), (7,)],
    )


@pytest.mark.parametrize("smoothing", [0.25, 0.9])
def test_ewma_chart_matches_recurrence_over_long_history(smoothing):
    rng = random.Random(1)
    closes = [rng.gauss(100, 1) * rng.choice([1] * 60 + [3]) for _ in range(1_200)]
    mean = closes[0]
    variance = 0.0
    expected = [("AAA", date_at(0), None, None, False)]
    for day_offset, close in enumerate(closes[1:], 1):
        deviation, std = close - mean, math.sqrt(variance)
        expected.append(
            (
                "AAA",
                date_at(day_offset),
                mean,
                std,
                day_offset >= 7 and abs(deviation) >= 3 * std,
            )
        )
        mean = mean + smoothing * deviation
        variance = (1 - smoothing) * (variance + smoothing * deviation**2)
    assert_rows_equal(
        bar_history.compute_ewma_chart(
            make_bars_df(*make_daily_bars(closes)), smoothing
        ),
        expected,
    )


def test_running_zscores_are_numerically_stable_across_slices_and_batches(
    spark, as_if_huge
):
    rng = random.Random(2)
    prices = [1e5] * 40 + [
        1e5 + rng.gauss(0, 1) * rng.choice([1] * 20 + [9]) for _ in range(260)
    ]
    scores = {
        n: (prices[n] - np.mean(prices[:n])) / np.std(prices[:n])
        for n in range(41, len(prices))
    }
    expected = [(n, n, score) for n, score in scores.items() if abs(score) >= 3]

    actual = []
    moments_df = tables.empty(spark, tick_history.SYMBOL_MOMENTS)
    for batch in (make_tick_series(prices)[:150], make_tick_series(prices)[150:]):
        anomalies_df, moments_df = tick_history.find_running_anomalies(
            ticks(*batch), moments_df
        )
        actual += collect_rows(anomalies_df, "tick_id", "history_count", "z_score")
    assert expected
    assert_rows_equal(actual, expected)


def test_price_jump_uses_latest_valid_close_before_tick_date():
    bars_df = make_bars_df(*make_daily_bars([100.0, NAN, 500.0]))
    prices = {0: (0, 999.0), 1: (2, 120.0), 2: (2, 121.0), 3: (400, 100.0)}
    ticks_df = ticks(
        *(
            tick(tick_id, event_time=timestamp_at(days=days), price=price)
            for tick_id, (days, price) in prices.items()
        )
    )
    jumps_df = tick_history.find_close_jumps(ticks_df, bars_df).select(
        "tick_id", "close_date", "change_pct"
    )
    assert_rows_equal(jumps_df, [(2, date_at(0), 21.0), (3, date_at(2), -80.0)])


def test_nan_close_ends_stale_price_run():
    bars_df = make_bars_df(
        *make_daily_bars([5.0, 5.0, NAN, NAN, NAN, 5.0, 5.0, 5.0, 6.0])
    )
    assert_rows_equal(
        bar_history.find_stale_price_runs(bars_df),
        [("AAA", date_at(5), date_at(7), 3, 5.0)],
    )


def test_level_shift_is_detected_for_stock_split_but_not_spike():
    bars_df = make_bars_df(
        *make_daily_bars(
            [
                80.0,
                81.0,
                79.0,
                800.0,
                80.0,
                82.0,
                80.0,
                40.0,
                NAN,
                41.0,
                39.0,
                40.0,
                4.0,
            ]
        )
    )
    assert_rows_equal(
        bar_history.find_level_shifts(bars_df), [("AAA", date_at(7), 80.0, 40.0, 2.0)]
    )


def test_weekend_bar_does_not_split_calendar_gap():
    calendar_df = table(
        "trade_date date",
        *((date_at(offset),) for offset in range(14) if offset % 7 < 5),
    )
    bars_df = make_bars_df(
        *(bar(offset, trade_date=date_at(offset)) for offset in (1, 3, 6, 9, 12))
    )
    expected = [
        ("AAA", date_at(2), date_at(2), 1),
        ("AAA", date_at(4), date_at(8), 3),
        ("AAA", date_at(10), date_at(11), 2),
    ]
    assert_rows_equal(bar_history.find_calendar_gaps(bars_df, calendar_df), expected)


def test_incident_clustering_is_transitive_over_long_chains():
    # Adjacent ticks alternately share a symbol or a source, so each links only to its immediate neighbours.
    chained_ticks = [
        tick(tick_id, symbol=f"S{tick_id // 2}", source_system=f"F{(tick_id + 1) // 2}")
        for tick_id in range(200)
    ]
    offsets_by_id = {300: 0, 301: 300, 302: 600.000001}
    boundary_ticks = [
        tick(tick_id, source_system=None, event_time=timestamp_at(seconds=offset))
        for tick_id, offset in offsets_by_id.items()
    ]
    incidents_df = cluster_incidents(ticks(*chained_ticks, *boundary_ticks)).drop(
        "started_at", "ended_at"
    )
    assert_rows_equal(
        incidents_df, [(0, 200, 100, 101), (300, 2, 1, 0), (302, 1, 1, 0)]
    )
