"""Define and evaluate business rules, and split rows into valid and invalid records."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import utc_date
from tickwarden.functions.numeric import (
    finite_or_null,
    float_columns,
    is_true,
    is_positive,
)
from tickwarden.operators.joins import null_safe_join, lookup_join

IS_VALID_COLUMN = "is_valid_record"
# The valid tickers: a DataFrame with a `ticker` column, or a short list.
TickerList = DataFrame | Sequence[str]


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that valid rows satisfy.

    It evaluates to true, false or null (unknown) under SQL's three-valued logic. The outcome is also unknown
    whenever a column in `needs` is null, even if the other columns would determine the result.
    """

    name: str
    condition: str
    needs: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"a rule's name becomes part of a column name, which {self.name!r} can't"
            )

    @property
    def column(self) -> str:
        return f"rule_{self.name}"

    def outcome(self) -> Column:
        not_null_condition = (
            " AND ".join(f"{name} IS NOT NULL" for name in self.needs) or "true"
        )
        return F.expr(f"CASE WHEN {not_null_condition} THEN ({self.condition}) END")


# The only validity rule that requires a lookup. Jobs that aggregate by ticker apply it after aggregation instead.
LISTED_TICKER_RULE = Rule("valid_ticker", "is_valid_ticker")

BAR_RULES = (
    Rule("price_positive", "open_price > 0 AND close_price > 0"),
    Rule("volume_positive", "volume > 0"),
    Rule("high_gte_low", "high_price >= low_price"),
    Rule("no_null_ticker", "ticker IS NOT NULL"),
    Rule("no_null_date", "trade_date IS NOT NULL"),
    LISTED_TICKER_RULE,
)

TICK_RULES = (
    Rule("price_positive", "price > 0"),
    Rule("volume_positive", "volume > 0"),
    Rule("no_null_symbol", "symbol IS NOT NULL"),
    Rule("no_null_time", "event_time IS NOT NULL"),
    LISTED_TICKER_RULE,
)

MESSAGE_RULES = (
    Rule("decodable", "status NOT IN ('empty', 'malformed')"),
    Rule("price_positive", "price > 0"),
    Rule("volume_positive", "volume > 0"),
    Rule("no_null_ticker", "symbol IS NOT NULL"),
    Rule("no_null_date", "event_time IS NOT NULL"),
    LISTED_TICKER_RULE,
)

# Soft checks: a bar can fail these and still be valid. They use the columns added by `with_calendar`.
PLAUSIBILITY_RULES = (
    Rule(
        "open_in_range",
        "open_price BETWEEN low_price AND high_price",
        needs=("low_price", "high_price"),
    ),
    Rule(
        "close_in_range",
        "close_price BETWEEN low_price AND high_price",
        needs=("low_price", "high_price"),
    ),
    Rule("date_not_future", "trade_date <= ingestion_date"),
    Rule("on_trading_day", "is_trading_day"),
)


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], literal: bool = False
) -> DataFrame:
    """Add each rule's outcome as `rule_<name>`, and their three-valued conjunction as `is_valid_record`.

    NaN and infinite values are treated as null. With `literal`, they follow Spark's comparison semantics,
    so a NaN price counts as positive. The input values are returned unchanged either way.
    """
    if len({rule.name for rule in rules}) != len(rules) or not rules:
        raise ValueError(
            "rules must have distinct names, and there must be at least one"
        )
    masked_columns = (
        {} if literal else {name: finite_or_null(name) for name in float_columns(df)}
    )
    masked_df = df.withColumns({"_original": F.struct(*df.columns), **masked_columns})
    evaluated_df = masked_df.select(
        "_original.*", *(rule.outcome().alias(rule.column) for rule in rules)
    )
    return evaluated_df.withColumn(
        IS_VALID_COLUMN, reduce(and_, (F.col(rule.column) for rule in rules))
    )


def with_membership(
    df: DataFrame,
    column: str,
    allowed: DataFrame | Sequence[str],
    output_column: str,
    summed: bool = False,
) -> DataFrame:
    """Add `output_column`: whether `column` is in `allowed` (a one-column DataFrame or a list), or null for null input.

    Set `summed` if `df` is already aggregated by `column`. It then has no hot keys, so skew detection is skipped.
    """
    if not isinstance(allowed, DataFrame):
        return df.withColumn(
            output_column,
            F.when(F.isnotnull(column), F.col(column).isin(list(allowed))),
        )
    lookup_df = allowed.toDF(column).distinct().withColumn(output_column, F.lit(True))
    joined_df = (
        null_safe_join(df, lookup_df, [column], "left")
        if summed
        else lookup_join(df, lookup_df, [column])
    )
    return joined_df.withColumn(
        output_column, F.when(F.isnotnull(column), F.isnotnull(output_column))
    )


def with_valid_ticker_flag(
    df: DataFrame, column: str, listed_tickers: TickerList, summed: bool = False
) -> DataFrame:
    """Add `is_valid_ticker`: whether `column` is in the ticker list."""
    tickers = (
        listed_tickers.select("ticker")
        if isinstance(listed_tickers, DataFrame)
        else listed_tickers
    )
    return with_membership(df, column, tickers, "is_valid_ticker", summed)


def evaluate_row_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run `evaluate_rules` with every rule except `LISTED_TICKER_RULE`."""
    return evaluate_rules(df, [rule for rule in rules if rule != LISTED_TICKER_RULE])


def validate_bars(
    bars: DataFrame,
    listed_tickers: TickerList,
    rules: Sequence[Rule] = BAR_RULES,
    literal: bool = False,
) -> DataFrame:
    """Validate bars against the rules and the ticker list."""
    return evaluate_rules(
        with_valid_ticker_flag(bars, "ticker", listed_tickers), rules, literal
    )


def validate_ticks(
    ticks: DataFrame, listed_tickers: TickerList, rules: Sequence[Rule] = TICK_RULES
) -> DataFrame:
    """Validate ticks against the rules and the ticker list."""
    return evaluate_rules(
        with_valid_ticker_flag(ticks, "symbol", listed_tickers), rules
    )


def with_calendar(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Add `ingestion_date` and `is_trading_day` for use in rules."""
    dated_df = bars.withColumn("ingestion_date", utc_date("ingestion_timestamp"))
    return with_membership(
        dated_df, "trade_date", trading_days.select("trade_date"), "is_trading_day"
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, without the validation columns."""
    return _drop_validation_columns(validated_df.filter(IS_VALID_COLUMN))


def filter_invalid(validated_df: DataFrame, undecided: bool = True) -> DataFrame:
    """Return invalid rows with their `failed_rules`. Null outcomes count as failures only if `undecided` is set."""

    def is_failure(column: str) -> Column:
        return ~is_true(column) if undecided else ~F.col(column)

    failed_rules = F.concat_ws(
        ",",
        *(
            F.when(is_failure(name), name.removeprefix("rule_"))
            for name in _get_rule_columns(validated_df)
        ),
    )
    return _drop_validation_columns(
        validated_df.filter(is_failure(IS_VALID_COLUMN)).withColumn(
            "failed_rules", failed_rules
        )
    )


def filter_valid_bars(bars: DataFrame, listed_tickers: DataFrame) -> DataFrame:
    """Return the bars that pass the business rules, dropping unlisted tickers early with a semi join."""
    listed_bars = lookup_join(
        bars, listed_tickers.select("ticker"), ["ticker"], "semi"
    ).withColumn("is_valid_ticker", F.lit(True))
    return filter_valid(evaluate_rules(listed_bars, BAR_RULES))


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a symbol, an event time and a finite positive price, as the price detectors require."""
    return ticks.filter(
        F.isnotnull("symbol") & F.isnotnull("event_time") & is_positive("price")
    )


def count_outcomes(
    validated_df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count pass, fail and unknown outcomes per group and `rule_name` in a single scan."""
    counts = [
        F.expr(
            f"struct('{rule.name}' AS rule_name, count_if(`{rule.column}`) AS pass_count, "
            f"count_if(NOT `{rule.column}`) AS fail_count, count_if(`{rule.column}` IS NULL) AS unknown_count)"
        )
        for rule in rules
    ]
    return (
        validated_df.groupBy(*by)
        .agg(F.array(*counts).alias("_counts"))
        .select(*by, F.inline("_counts"))
    )


def _get_rule_columns(validated_df: DataFrame) -> list[str]:
    return [name for name in validated_df.columns if name.startswith("rule_")]


def _drop_validation_columns(validated_df: DataFrame) -> DataFrame:
    return validated_df.drop(
        *_get_rule_columns(validated_df), "is_valid_ticker", IS_VALID_COLUMN
    )
