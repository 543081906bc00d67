"""Tests for metrics, reports and alerts against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    INF,
    NAN,
    timestamp_at,
    bar,
    make_bars_df,
    date_at,
    table,
    tick,
    ticks,
)
from tests.compare import assert_rows_equal, collect_rows
from tickwarden.config import AlertLimits, ScoreWeights
from tickwarden.functions.clock import utc_date
from tickwarden.functions.numeric import percent
from tickwarden.operators import alerts, metrics, reports, scorecards
from tickwarden.operators.root_causes import find_root_causes
from tickwarden.operators.rules import validate_bars
from tickwarden.queries.catalog import QUERIES


def test_percentages_round_half_up_exactly():
    fractions_df = table(
        "part long, whole long",
        (201, 20_000),
        (1, 800),
        (2, 3),
        (0, 0),
        (10**13, 3 * 10**13),
    )
    assert collect_rows(fractions_df.select(percent("part", "whole"))) == [
        (1.01,),
        (0.13,),
        (66.67,),
        (None,),
        (33.33,),
    ]


def test_utc_date_rolls_over_at_midnight_even_before_epoch():
    timestamps = [
        timestamp_at(),
        timestamp_at(microseconds=-1),
        timestamp_at(days=-19_730, microseconds=-1),
    ]
    dates_df = table("instant timestamp", *((ts,) for ts in timestamps)).select(
        utc_date("instant")
    )
    assert collect_rows(dates_df) == [(ts.date(),) for ts in timestamps]


def test_dq_score_treats_null_validity_as_invalid_and_is_zero_on_empty_input():
    assert_rows_equal(
        metrics.dq_score(
            validate_bars(make_bars_df(bar(1), bar(2, volume=None)), ["AAA"])
        ),
        [(2, 1, 50.0)],
    )
    assert_rows_equal(
        metrics.dq_score(validate_bars(make_bars_df(), ["AAA"])), [(0, 0, 0.0)]
    )


def test_null_profile_counts_nan_but_not_infinity_or_nan_string():
    bronze_df = make_bars_df(
        bar(1, ticker="NaN", open_price=NAN),
        bar(2, ticker="", open_price=None),
        bar(3, open_price=INF),
    )
    expected = [("ticker", 0, 0.0), ("open_price", 2, 66.67), ("trade_date", 0, 0.0)]
    assert_rows_equal(
        metrics.null_profile(bronze_df, ["ticker", "open_price", "trade_date"]),
        expected,
    )


def test_overall_score_applies_weights():
    validated_df = validate_bars(
        make_bars_df(bar(1), bar(2), bar(3), bar(4, volume=0)), ["AAA"]
    )
    validated_df = validated_df.withColumn("is_anomaly", F.lit(False))
    assert_rows_equal(
        metrics.compute_weighted_score(validated_df),
        [("north", 100.0, 75.0, 0.0, 75.0, 75.0)],
    )
    assert collect_rows(
        metrics.compute_weighted_score(validated_df, ScoreWeights(0, 1, 0, 4)),
        "overall_score",
    ) == [(35.0,)]
    with pytest.raises(ValueError, match="weights"):
        ScoreWeights(0, 0, 0, 0)


def test_batch_durations_count_minute_boundaries():
    arrivals = [
        ("slow", 59),
        ("slow", 361),
        ("quick", 0),
        ("quick", 359),
        ("single", 400),
    ]
    bronze_df = ticks(
        *(
            tick(0, batch_id=batch_id, ingestion_timestamp=timestamp_at(seconds=offset))
            for batch_id, offset in arrivals
        )
    )
    actual = collect_rows(
        reports.sla_compliance(bronze_df), "batch_id", "duration_minutes", "sla_status"
    )
    assert actual == [("single", 0, "PASS"), ("slow", 6, "FAIL"), ("quick", 5, "PASS")]


def test_anomaly_rate_uses_30_day_lookback_with_no_upper_date_bound():
    rows = [
        ("A", date_at(-31), True),
        ("A", date_at(-30), True),
        ("A", date_at(900), False),
        ("B", date_at(-31), True),
    ]
    flagged_df = table("ticker string, trade_date date, is_anomaly boolean", *rows)
    assert_rows_equal(
        reports.ticker_anomaly_rate(flagged_df, as_of=date_at(0)), [("A", 2, 1, 50.0)]
    )


def test_date_gap_drops_history_from_range_window_but_not_row_window():
    rows = [
        ("A", date_at(0), "s", 10.0),
        ("A", date_at(6), "s", 20.0),
        ("A", date_at(13), "s", 60.0),
    ]
    scores_df = table(
        "ticker string, report_date date, source_system string, dq_score double", *rows
    )
    assert_rows_equal(
        scorecards.compute_trailing_score(scores_df).select("rolling_avg_dq_score"),
        [(10.0,), (15.0,), (60.0,)],
    )
    assert collect_rows(
        reports.rolling_dq_score(scores_df), "rolling_7d_avg_dq_score"
    ) == [(30.0,), (15.0,), (10.0,)]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("overall_dq_score", "report_date"),
        ("ticker_anomaly_rate", "anomaly_rate_pct"),
        ("quarantine_summary", "last_seen"),
        ("rule_violations", "violation_count"),
    ],
)
def test_reports_sort_latest_or_worst_first(spark, skewed_dir, name, column):
    values = collect_rows(QUERIES[name](spark, skewed_dir), column)
    assert len(set(values)) > 1 and values == sorted(values, reverse=True)


def test_metric_at_threshold_or_null_is_not_a_breach():
    rows = [("edge", n > 0, False) for n in range(10)] + [("ruined", False, False)]
    validated_df = table(
        "batch_id string, is_valid_record boolean, is_anomaly boolean", *rows
    )

    def find_breaches(limits):
        return (
            alerts.check_batch_thresholds(validated_df, limits)
            .filter("breached")
            .select("batch_id", "metric")
        )

    default_breaches = [("ruined", "dq_score"), ("ruined", "quarantine_rate_pct")]
    assert_rows_equal(find_breaches(AlertLimits()), default_breaches)
    assert_rows_equal(
        find_breaches(AlertLimits(min_dq_score=95)),
        [*default_breaches, ("edge", "dq_score")],
    )


def test_breach_streak_ends_on_passing_day_but_not_on_missing_day():
    rows = [(None, timestamp_at(days=day), day == 6) for day in (0, 5, 6, 7)]
    validated_df = table(
        "source_system string, ingestion_timestamp timestamp, is_valid_record boolean",
        *rows,
    )
    expected = [
        (None, date_at(0), date_at(5), 2, 0.0, False),
        (None, date_at(7), date_at(7), 1, 0.0, True),
    ]
    assert_rows_equal(alerts.find_breach_streaks(validated_df), expected)


def test_root_causes_identify_injected_faults_without_double_counting():
    bronze_rows = [
        bar(
            0,
            ticker=f"T{ticker}",
            source_system=source,
            ingestion_timestamp=timestamp_at(days=day),
            volume=0 if (source, day) == ("b", 3) else 1,
        )
        for ticker in range(60)
        for source in "abc"
        for day in range(8)
    ]
    causes_df = find_root_causes(
        validate_bars(
            make_bars_df(*bronze_rows), [f"T{ticker}" for ticker in range(1, 60)]
        ),
        coverage_pct=100,
    )
    first, second = causes_df.orderBy("cause_rank").collect()
    assert (first.source_system, first.ingestion_date, first.rule_name) == (
        "b",
        date_at(3),
        "volume_positive",
    )
    assert (second.cause, second.ticker, second.rule_name) == (
        "ticker=T0",
        "T0",
        "valid_ticker",
    )
    assert (first.failure_count, second.failure_count, second.cumulative_share_pct) == (
        60,
        23,
        100.0,
    )


def test_rules_failing_in_same_segment_are_separate_root_causes():
    faults = [{"volume": 0}] * 30 + [{"low_price": 99.0}] * 20 + [{}] * 10
    bronze_rows = [bar(0, source_system="bad", **fault) for fault in faults] + [
        bar(0)
    ] * 600
    causes_df = find_root_causes(
        validate_bars(make_bars_df(*bronze_rows), ["AAA"])
    ).select("cause", "rule_name", "failure_count")
    assert collect_rows(causes_df) == [
        ("source_system=bad", "volume_positive", 30),
        ("source_system=bad", "high_gte_low", 20),
    ]
