"""Query tests on small datasets with hand-calculated expected results. Most rows are boundary cases."""

import math

import pytest

from tests import market
from tests.builders import (
    INF,
    NAN,
    timestamp_at,
    bar,
    date_at,
    make_daily_bars,
    message,
    make_tick_series,
    tick,
)
from tests.compare import assert_rows_equal
from tickwarden.queries.catalog import QUERIES

# With nine equal prices, the tenth is exactly three standard deviations from the mean.
TICKS_WITH_SPIKE = make_tick_series([10.0] * 9 + [20.0])


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. By default, `listed_tickers` has two AAA rows."""

    def run_query(name, **tables):
        return QUERIES[name](
            spark,
            market.write(
                {"listed_tickers": [{"ticker": "AAA"}] * 2, **tables}, tmp_path
            ),
        )

    return run_query


def test_sequence_gaps(run):
    messages = [message(sequence_number) for sequence_number in (3, 4, 4, 8)] + [
        message(20, shard_id=1)
    ]
    assert_rows_equal(
        run("hub_sequence_gaps", hub_messages=messages),
        [(0, 5, 7, 3, timestamp_at(seconds=4), timestamp_at(seconds=8))],
    )


def test_late_early_and_out_of_order_ticks(run):
    times = [(100, 400), (99.5, 400), (500, 499), (450, 500)]
    ticks = [
        tick(
            n,
            event_time=timestamp_at(seconds=event_sec),
            ingestion_timestamp=timestamp_at(seconds=ingest_sec),
        )
        for n, (event_sec, ingest_sec) in enumerate(times)
    ]
    report_df = run("late_arrival_report", bronze_ticks=[*ticks, tick(9, symbol=None)])
    assert_rows_equal(report_df, [(date_at(0), "north", 4, 1, 1, 1, 300.5)])


def test_ticks_at_open_and_close_are_in_session(run):
    ticks = [tick(n) for n in (9, 10, 20, 21, 22, 86_400)]
    session = {
        "trade_date": date_at(0),
        "opens_at": timestamp_at(seconds=10),
        "closes_at": timestamp_at(seconds=20),
    }
    report_df = run("off_session_ticks", bronze_ticks=ticks, trading_days=[session])
    assert_rows_equal(
        report_df,
        [(date_at(0), "north", 5, 0, 1, 2), (date_at(1), "north", 1, 1, 0, 0)],
    )


def test_redeliveries_are_counted_regardless_of_body(run):
    messages = [
        message(1),
        message(1),
        message(86_400),
        *[message(3, b"")] * 3,
        message(4, b""),
    ]
    assert_rows_equal(
        run("message_repeat_causes", hub_messages=messages),
        [(date_at(0), "north", 1, 1, 1), (date_at(0), None, 0, 0, 2)],
    )


def test_source_name_variants(run):
    ticks = [
        tick(n, source_system=source)
        for n, source in enumerate(["north", "NORTH", " north", "south", None])
    ]
    variants_df = run("source_name_variants", bronze_ticks=ticks, bronze_bars=[bar(1)])
    assert_rows_equal(variants_df, [("NORTH", 1, "north"), (" north", 1, "north")])


def test_volume_drift_requires_previous_week(run):
    volumes = [
        (-1, 1.0),
        (-1, 2.0),
        (-7, 3.0),
        (-7, 4.0),
        (0, 3.0),
        (6, 9.0),
        (6, NAN),
        (14, 1.0),
    ]
    ticks = [
        tick(n, ingestion_timestamp=timestamp_at(days=days), volume=volume)
        for n, (days, volume) in enumerate(volumes)
    ]
    assert_rows_equal(
        run("source_volume_drift", bronze_ticks=ticks),
        [("north", date_at(0), 2, 4, 0.5)],
    )


def test_unknown_tickers_use_exact_match(run):
    ticks = [
        tick(n, symbol=symbol) for n, symbol in enumerate(["aaa", "", None, "AAA"])
    ]
    unknown_df = run(
        "unknown_tickers", bronze_ticks=ticks, bronze_bars=[bar(1, ticker="aaa")]
    )
    assert_rows_equal(
        unknown_df,
        [
            ("aaa", 1, 1, timestamp_at(seconds=1), timestamp_at(hours=22)),
            ("", 1, 0, timestamp_at(seconds=2), timestamp_at(seconds=2)),
        ],
    )


def test_bar_is_superseded_across_batches(run):
    bars = [
        bar(1),
        bar(2, volume=None),
        bar(3, batch_id="second"),
        bar(4, batch_id="second", high_price=NAN),
    ]
    assert_rows_equal(
        run("layer_reconciliation", bronze_bars=bars),
        [("first", 2, 1, 1, 0), ("second", 2, 1, 0, 1)],
    )


def test_revision_history_skips_consecutive_duplicates_but_keeps_reverts(run):
    closes = [11.0, 11.0, 11.5, -1.0, 11.0]
    bars = [
        bar(n, close_price=close, ingestion_timestamp=timestamp_at(hours=n))
        for n, close in enumerate(closes)
    ]
    versions = [
        (1, 0, 11.0, 100, timestamp_at(), timestamp_at(hours=2), False),
        (2, 2, 11.5, 100, timestamp_at(hours=2), timestamp_at(hours=4), False),
    ]
    versions.append((3, 4, 11.0, 100, timestamp_at(hours=4), None, True))
    assert_rows_equal(
        run("bar_revision_history", bronze_bars=bars),
        [("AAA", date_at(0), *version) for version in versions],
    )


def test_tick_bar_reconciliation(run):
    prices = [(0, 9.0), (0, 12.0), (1, 8.9), (1, 99.0), (11, 10.0), (12, 10.0)]
    ticks = [
        tick(n, event_time=timestamp_at(days=days), price=price)
        for n, (days, price) in enumerate(prices)
    ]
    bars = [
        bar(0),
        bar(1, trade_date=date_at(1), high_price=NAN),
        bar(2, trade_date=date_at(2)),
    ]
    expected = [
        (0, 2, 0, 0, "ok"),
        (1, 2, 1, 0, "mismatch"),
        (2, 0, 0, 0, "no_ticks"),
        (11, 1, 0, 0, "no_bar"),
    ]
    reconciled_df = run("tick_bar_reconciliation", bronze_ticks=ticks, silver_bars=bars)
    assert_rows_equal(
        reconciled_df, [("AAA", date_at(day), *rest) for day, *rest in expected]
    )


def test_conflicts_use_only_latest_close_per_source(run):
    source_closes = [
        (0, "a", 50.0),
        (0, "a", 99.0),
        (0, "b", 101.0),
        (0, None, 1.0),
        (1, "a", 399.0),
        (1, "b", 401.0),
    ]
    bars = [
        bar(n, trade_date=date_at(day), source_system=source, close_price=close)
        for n, (day, source, close) in enumerate(source_closes)
    ]
    assert_rows_equal(
        run("cross_source_conflicts", bronze_bars=bars),
        [("AAA", date_at(0), 2, 99.0, 101.0, 100.0, 2.0)],
    )


def test_source_trust_is_based_on_capped_error(run):
    source_closes = [
        (0, "a", 99.0),
        (0, "b", 101.0),
        (1, "c", 50.0),
        (1, "d", 150.0),
        (2, "alone", 7.0),
    ]
    bars = [
        bar(n, trade_date=date_at(day), source_system=source, close_price=close)
        for n, (day, source, close) in enumerate(source_closes)
    ]
    expected = [(source, 1, 0.01, 51 / 124) for source in "ab"] + [
        (source, 1, 0.05, 11 / 124) for source in "cd"
    ]
    assert_rows_equal(run("source_trust_consensus", bronze_bars=bars), expected)


def test_zscore_equal_to_threshold_is_flagged(run):
    counts = {
        z: (1, 0, 0, 9) if z <= 3 else (0, 0, 1, 9) for z in (2.0, 2.5, 3.0, 3.5, 4.0)
    }
    expected = [
        (z, multiplier, *counts[z]) for z in counts for multiplier in (1.5, 3.0)
    ]
    assert_rows_equal(
        run("detector_threshold_sweep", bronze_ticks=TICKS_WITH_SPIKE), expected
    )


def test_iqr_detects_outlier_missed_by_zscore_on_short_history(run):
    ticks = TICKS_WITH_SPIKE + make_tick_series([10.0] * 4 + [20.0], "BBB", first_id=10)
    labels = {0: False, 1: True, 9: True, 14: False}
    reviews = [
        {"review_id": n, "tick_id": n, "is_bad": is_bad, "reviewed_at": timestamp_at()}
        for n, is_bad in labels.items()
    ]
    agreement_df = run(
        "detector_label_agreement", bronze_ticks=ticks, tick_reviews=reviews
    )
    assert_rows_equal(
        agreement_df,
        [("zscore", 4, 1, 1, 0, 100.0, 50.0), ("iqr", 4, 1, 1, 1, 50.0, 50.0)],
    )


def test_rolling_baseline_requires_twenty_prices_and_nonzero_variance(run):
    alternating_prices = [9.0, 11.0] * 10
    ticks = (
        make_tick_series([*alternating_prices, 13.0])
        + make_tick_series([*alternating_prices[1:], 99.0], "B", 30)
        + make_tick_series([5.0] * 20 + [99.0], "C", 60)
    )
    assert_rows_equal(
        run("rolling_zscore_anomalies", bronze_ticks=ticks),
        [(20, "AAA", 13.0, 10.0, 1.0, 3.0)],
    )


def test_nan_close_counts_toward_rolling_window_size(run):
    close_stats = [
        (1, 8.0, 0.0),
        *((row_count, 10.0, 2.0) for row_count in range(2, 8)),
        (7, 12.0, 0.0),
        (7, None, None),
    ]
    expected = [
        ("AAA", date_at(day), *stats, 100.0, 0.0)
        for day, stats in enumerate(close_stats)
    ]
    assert_rows_equal(
        run(
            "rolling_price_stats", silver_bars=make_daily_bars([8.0, 12.0] + [NAN] * 7)
        ),
        expected,
    )


def test_joint_distances_with_unit_variances(run):
    def make_scaled_bar(n, log_price_ratio, log10_volume, **overrides):
        return bar(
            n,
            trade_date=date_at(n),
            close_price=10 * math.exp(log_price_ratio),
            volume=10**log10_volume,
            **overrides,
        )

    silver_bars = [
        make_scaled_bar(n, x, y)
        for n, (x, y) in enumerate([(-1, 1), (-1, 3), (1, 1), (1, 3)] * 5)
    ]
    bronze_bars = [
        make_scaled_bar(1, 2, 5),
        make_scaled_bar(2, 3, 5),
        make_scaled_bar(3, 3, 5, ticker="NEW"),
    ]
    scored_df = run(
        "joint_price_volume_outliers", silver_bars=silver_bars, bronze_bars=bronze_bars
    )
    assert_rows_equal(
        scored_df,
        [(1, "AAA", 13.0, False), (2, "AAA", 18.0, True), (3, "NEW", None, False)],
    )


def test_daily_bars_deduplicate_events_keeping_first_id(run):
    trades = [(12.0, 5.0), (15.0, NAN), (9.0, 2.5), (12.0, 5.0), (0.0, 7.0)]
    ticks = [
        tick(n, event_time=timestamp_at(), price=price, volume=volume)
        for n, (price, volume) in enumerate(trades)
    ]
    daily_bars_df = run("ticks_to_daily_bars", bronze_ticks=ticks)
    assert_rows_equal(
        daily_bars_df, [("AAA", date_at(0), "north", 12.0, 9.0, 15.0, 9.0, 7.5, 3)]
    )


def test_anomaly_rates_at_every_grain(run):
    ticks = [
        *TICKS_WITH_SPIKE,
        tick(10, symbol="b", source_system=None),
        tick(11, symbol="C"),
        tick(12, price=INF),
    ]
    assert_rows_equal(run("anomaly_rate", bronze_ticks=ticks), [(12, 1, 3, 1, 8.33)])
    expected_ranking = [
        (1, "AAA", 10, 1, 10.0),
        (2, "C", 1, 0, 0.0),
        (3, "b", 1, 0, 0.0),
    ]
    assert_rows_equal(run("worst_tickers_topk", bronze_ticks=ticks), expected_ranking)
    expected_trend = [
        ("all", None, None, None, 12, 1, 91.67),
        ("day", date_at(0), None, None, 12, 1, 91.67),
        ("day_ticker", date_at(0), "AAA", None, 10, 1, 90.0),
        *(("day_ticker", date_at(0), symbol, None, 1, 0, 100.0) for symbol in "bC"),
        ("day_source", date_at(0), None, "north", 11, 1, 90.91),
        ("day_source", date_at(0), None, None, 1, 0, 100.0),
    ]
    assert_rows_equal(run("dq_trend_rollup", bronze_ticks=ticks), expected_trend)


def test_heatmap_separates_joint_and_single_column_outliers(run):
    joint_outlier_bars = make_daily_bars([10.0] * 9 + [20.0])
    single_outlier_bars = make_daily_bars([20.0] + [10.0] * 9 + [NAN], "BBB")
    joint_outlier_bars[-1]["volume"] = single_outlier_bars[-1]["volume"] = 900
    assert_rows_equal(
        run("anomaly_heatmap", silver_bars=joint_outlier_bars + single_outlier_bars),
        [("AAA", 1, 0, 0, 9), ("BBB", 0, 1, 1, 9)],
    )


def test_repeated_nulls_and_nans_count_as_duplicates(run):
    ticks = [tick(n, event_time=None, price=NAN if n else 1.0) for n in range(4)]
    assert_rows_equal(
        run("duplicate_rate", bronze_ticks=ticks),
        [("bars", 0, 0, 0, None), ("ticks", 4, 2, 2, 50.0)],
    )


def test_nan_counts_as_missing_but_empty_string_and_infinity_do_not(run):
    null_fields = dict.fromkeys(("symbol", "event_time", "volume", "source_system"))
    ticks = [
        tick(1, symbol="", price=INF, volume=0.0),
        tick(2, price=NAN),
        tick(3, price=NAN, **null_fields),
    ]
    expected = [(date_at(0), "north", 2, 1, 0, 90.0), (date_at(0), None, 1, 0, 1, 0.0)]
    assert_rows_equal(run("record_completeness", bronze_ticks=ticks), expected)


def test_quality_reports_on_same_invalid_bars(run):
    bars = [
        bar(1, high_price=9.0),
        bar(2, open_price=None),
        bar(3, close_price=NAN),
        bar(4, close_price=0.0, volume=None),
        bar(5, ticker=None, high_price=8.0),
        bar(6, source_system=None),
    ]
    expected_validity = [
        (date_at(0), "north", 1, 2, 2, 20.0),
        (date_at(0), None, 1, 0, 0, 100.0),
    ]
    assert_rows_equal(run("validity_by_source", bronze_bars=bars), expected_validity)
    assert_rows_equal(
        run("quarantine_rate_by_source", bronze_bars=bars),
        [("north", 5, 4, 80.0), (None, 1, 0, 0.0)],
    )
    assert_rows_equal(
        run("completeness_check", bronze_bars=bars), [(6, 1, 0, 1, 1, 0, 66.67)]
    )
    expected_violations = [
        ("Price Not Positive", 1, 1),
        ("Volume Not Positive", 0, 1),
        ("High < Low Price", 1, 0),
    ]
    expected_violations += [("Null Ticker", 1, 0), ("Null Trade Date", 0, 0)]
    assert_rows_equal(run("rule_violations", bronze_bars=bars), expected_violations)


def test_overall_score_is_ratio_of_sums_over_valid_bars(run):
    bars = [bar(n, close_price=20.0 if n == 9 else 10.0) for n in range(10)]
    bars += [bar(10, ticker="BBB"), bar(11, ticker="NEW"), bar(12, volume=0)]
    scores_df = run(
        "overall_dq_score",
        bronze_bars=bars,
        listed_tickers=[{"ticker": "AAA"}, {"ticker": "BBB"}],
    )
    assert_rows_equal(scores_df, [(date_at(0), "north", 11, 1, 10, 90.91)])


def test_quarantine_summary(run):
    reasons = ["rule", "schema", "rule"]
    bars = [
        bar(
            n,
            entry_id=n,
            quarantine_reason=reason,
            quarantine_timestamp=timestamp_at(days=n),
        )
        for n, reason in enumerate(reasons)
    ]
    expected = [
        ("first", "rule", 2, timestamp_at(), timestamp_at(days=2)),
        ("first", "schema", 1, timestamp_at(days=1), timestamp_at(days=1)),
    ]
    assert_rows_equal(run("quarantine_summary", quarantined_bars=bars), expected)


def test_strict_zscore_flags_symbol_with_all_nan_or_infinite_prices(run):
    ticks = (
        make_tick_series([NAN, NAN, None])
        + make_tick_series([INF, INF], "BBB", 3)
        + make_tick_series([0.1, 0.1], "CCC", 5)
    )
    flags_df = run("zscore_price_strict", bronze_ticks=ticks).select(
        "tick_id", "is_anomaly"
    )
    assert_rows_equal(
        flags_df, enumerate([True, True, False, True, True, False, False])
    )


def test_column_outlier_checks_support_null_group_key(run):
    ticks = [
        tick(n, symbol=None, source_system=f"s{n}", volume=-10.0 * (n == 9))
        for n in range(10)
    ]
    outliers_df = run(
        "column_outlier_checks",
        bronze_ticks=[*ticks, tick(10, symbol=None, volume=NAN)],
    )
    assert_rows_equal(
        outliers_df, [(9, "symbol", "volume", -10.0, 10, -3.0, 0.0, 0.0, True, True)]
    )


def test_bars_are_adjusted_only_for_active_splits_after_trade_date(run):
    splits = [(1, 3.0), (1, 2.0), (1, 2.0), (2, 5.0), (2, None), (23, 0.1), (24, 7.0)]
    notices = [
        {
            "notice_id": n,
            "announced_at": timestamp_at(),
            "ticker": "AAA",
            "effective_date": date_at(day),
            "split_ratio": ratio,
        }
        for n, (day, ratio) in enumerate(splits)
    ]
    adjusted_df = run(
        "split_adjusted_history",
        silver_bars=make_daily_bars([22.0, 11.0]),
        corporate_actions=notices,
    )
    expected = [
        (date_at(0), 0.2, 110.0, 20.0, None),
        (date_at(1), 0.1, 110.0, 10.0, None),
    ]
    assert_rows_equal(
        adjusted_df.select(
            "trade_date", "split_factor", "adj_close", "adj_volume", "price_z"
        ),
        expected,
    )
