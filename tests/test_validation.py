"""Tests for business rules, the valid/invalid split, deduplication and schema enforcement."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    INF,
    NAN,
    timestamp_at,
    bar,
    make_bars_df,
    make_listed_tickers_df,
    tick,
    ticks,
)
from tests.compare import assert_rows_equal, collect_rows
from tickwarden import schemas
from tickwarden.operators import rules
from tickwarden.operators.dedup import keep_latest
from tickwarden.operators.tickers import suggest_corrections

# Each case is (column overrides, expected failed rules, expected validity with literal=True).
INVALID_BAR_CASES = [
    ({"open_price": -5.0}, "price_positive", False),
    ({"close_price": 0.0}, "price_positive", False),
    ({"open_price": None}, "price_positive", None),
    ({"close_price": NAN}, "price_positive", True),
    ({"high_price": INF}, "high_gte_low", True),
    ({"high_price": 8.0}, "high_gte_low", False),
    ({"volume": 0}, "volume_positive", False),
    ({"trade_date": None}, "no_null_date", False),
    ({"ticker": "aaa"}, "valid_ticker", False),
    ({"ticker": None}, "no_null_ticker,valid_ticker", False),
    ({"low_price": None, "volume": -1}, "volume_positive,high_gte_low", False),
]
VALID_BARS = [bar(100), bar(101, high_price=9.0, source_system=None)]


@pytest.fixture
def landed():
    return make_bars_df(
        *(
            bar(bar_id, **overrides)
            for bar_id, (overrides, _, _) in enumerate(INVALID_BAR_CASES)
        ),
        *VALID_BARS,
    )


def test_bars_split_into_valid_and_invalid_with_failed_rules(landed):
    validated_df = rules.validate_bars(landed, make_listed_tickers_df("AAA", "AAA"))
    assert_rows_equal(rules.filter_valid(validated_df), make_bars_df(*VALID_BARS))
    assert_rows_equal(
        rules.filter_invalid(validated_df).select("bar_id", "failed_rules"),
        enumerate(failed_rules for _, failed_rules, _ in INVALID_BAR_CASES),
    )
    assert_rows_equal(
        rules.filter_invalid(validated_df)
        .drop("failed_rules")
        .union(rules.filter_valid(validated_df)),
        landed,
    )
    assert_rows_equal(
        rules.filter_valid_bars(landed, make_listed_tickers_df("AAA", "AAA")),
        make_bars_df(*VALID_BARS),
    )


def test_literal_mode_accepts_nan_and_propagates_nulls(landed):
    validated_df = rules.validate_bars(landed, ["AAA"], literal=True).filter(
        "bar_id < 100"
    )
    assert_rows_equal(
        validated_df.select("bar_id", rules.IS_VALID_COLUMN),
        enumerate(is_valid for _, _, is_valid in INVALID_BAR_CASES),
    )
    assert rules.filter_invalid(validated_df, undecided=False).count() == 8


def test_ticks_require_listed_symbol_event_time_and_finite_positive_values():
    cases = [
        {},
        {"symbol": "B"},
        {"event_time": None},
        {"price": NAN},
        {"volume": INF},
        {"volume": 0.0},
    ]
    ticks_df = ticks(
        *(tick(tick_id, **overrides) for tick_id, overrides in enumerate(cases))
    )
    assert collect_rows(
        rules.filter_valid(rules.validate_ticks(ticks_df, ["AAA"])), "tick_id"
    ) == [(0,)]


def test_custom_rule_evaluates_to_null_when_required_value_is_missing():
    loose_rule = rules.Rule("loose", "open_price BETWEEN low_price AND high_price")
    custom_rules = [
        loose_rule,
        rules.Rule("strict", loose_rule.condition, needs=["low_price"]),
    ]
    evaluated_df = rules.evaluate_rules(
        make_bars_df(bar(1), bar(2, open_price=99.0, low_price=NAN)), custom_rules
    )
    assert_rows_equal(
        rules.count_outcomes(evaluated_df, custom_rules),
        [("loose", 1, 1, 0), ("strict", 1, 0, 1)],
    )


def test_rule_names_must_be_unique_valid_column_names(landed):
    with pytest.raises(ValueError, match="column name"):
        rules.Rule("two words", "true")
    with pytest.raises(ValueError, match="distinct"):
        rules.evaluate_rules(landed, [rules.Rule("same", "true")] * 2)


def test_keep_latest_returns_entire_latest_row_and_deduplicates_null_keys():
    latest_rows = [
        bar(3, ingestion_timestamp=timestamp_at(days=1), close_price=None),
        bar(5, ticker=None),
    ]
    superseded_rows = [
        bar(9),
        bar(2, ingestion_timestamp=timestamp_at(days=1)),
        bar(4, ticker=None),
    ]
    latest_df = keep_latest(
        make_bars_df(*superseded_rows, *latest_rows),
        schemas.BAR_KEY_COLUMNS,
        schemas.BAR_VERSION_COLUMNS,
    )
    assert_rows_equal(latest_df, make_bars_df(*latest_rows))
    assert_rows_equal(
        keep_latest(latest_df, schemas.BAR_KEY_COLUMNS, schemas.BAR_VERSION_COLUMNS),
        latest_df,
    )


def test_enforce_schema_conforms_compatible_input_and_rejects_mismatches(landed):
    compatible_df = landed.withColumns(
        {"volume": F.col("volume").cast("int"), "surplus": F.lit(1)}
    )
    assert (
        schemas.enforce_schema(compatible_df, schemas.BRONZE_BARS).dtypes
        == landed.dtypes
    )
    with pytest.raises(
        schemas.SchemaMismatchError, match="ticker is missing; volume is string"
    ):
        schemas.enforce_schema(
            landed.drop("ticker").withColumn("volume", F.lit("1")), schemas.BRONZE_BARS
        )


def test_suggest_corrections_finds_all_tickers_within_edit_distance_one():
    bars_df = make_bars_df(
        *(
            bar(0, ticker=ticker)
            for ticker in [" aab ", "AAAB", "A", "", "BAA", "Z" * 1_500, "AAB", None]
        )
    )
    assert_rows_equal(
        suggest_corrections(
            bars_df, make_listed_tickers_df("AAB", "AAB", "AAC", "AB", "😀")
        ).drop("bar_count"),
        [
            (" aab ", 3, "AAB", 0),
            ("AAAB", 1, "AAB", 1),
            ("A", 2, "AB", 1),
            ("", 1, "😀", 1),
            ("BAA", 0, None, None),
            ("Z" * 1_500, 0, None, None),
        ],
    )
