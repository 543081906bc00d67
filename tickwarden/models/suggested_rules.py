"""Infer candidate validation rules from curated bars and backtest them on landed bars."""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import DAY
from tickwarden.functions.numeric import exact_percent, is_true, is_finite
from tickwarden.operators.rules import Rule, count_outcomes, evaluate_rules
from tickwarden.schemas import BAR, PRICE_COLUMNS
from tickwarden.session import run_concurrently

# Expressions that get a range rule. Magnitudes get headroom for growth, ratios a margin, and discrete values none.
MAGNITUDE_EXPRS = {name: name for name in (*PRICE_COLUMNS, "volume")}
RATIO_EXPRS = {
    "close_to_open": "try_divide(close_price, open_price)",
    "high_to_low": "try_divide(high_price, low_price)",
}
DISCRETE_EXPRS = {
    "ticker_length": "length(ticker)",
    "weekday": "weekday(trade_date)",
    "days_to_land": f"floor(unix_seconds(ingestion_timestamp) / {DAY}) - unix_date(trade_date)",
}
# Character sets for tickers, most restrictive first.
TICKER_CHARSETS = ("A-Z", "A-Z0-9", "A-Z0-9.-", "A-Za-z0-9._-")
# Fraction of values trimmed from each tail when inferring a range, since curated bars also contain some spikes.
_TAIL_QUANTILE = 0.005
# A source or ticker format found in less than this fraction of curated bars is treated as an error.
_RARE_FRACTION = 0.001


def propose_rules(curated: DataFrame) -> list[Rule]:
    """Propose rules for non-null columns, value ranges, price ordering, ticker format and known sources."""
    exprs = MAGNITUDE_EXPRS | RATIO_EXPRS | DISCRETE_EXPRS
    ranges, (bar_count, match_counts) = run_concurrently(
        curated.sparkSession,
        lambda: _compute_quantile_ranges(curated, exprs),
        lambda: _count_charset_matches(curated),
    )

    rules = [Rule(f"{name}_present", f"{name} IS NOT NULL") for name in BAR.names]
    rules += [
        Rule(f"{low}_at_most_{high}", f"{low} <= {high}")
        for low, high in permutations(PRICE_COLUMNS, 2)
    ]
    for name, expr in exprs.items():
        if name in ranges:
            low, high = _allowed_range(name, *ranges[name])
            rules.append(
                Rule(f"{name}_in_range", f"{expr} BETWEEN {low:.12g} AND {high:.12g}")
            )
    charsets = (
        charset
        for charset, count in zip(TICKER_CHARSETS, match_counts)
        if count and count >= bar_count * (1 - _RARE_FRACTION)
    )
    if charset := next(charsets, None):
        rules.append(Rule("ticker_spelling", _charset_condition(charset)))
    return rules + list(_propose_source_rules(curated, bar_count))


def backtest_rules(
    rules: Sequence[Rule],
    curated: DataFrame,
    landed: DataFrame,
    max_fail_pct: float = 3.0,
) -> DataFrame:
    """Keep the rules that nearly all curated bars pass, and report their results on landed bars.

    `allowed_fail_pct` is the curated failure rate plus three standard errors. `catches_faults` marks rules
    that exceed this rate on landed bars and are therefore worth adopting. The `condition` column can be
    used directly in a `Rule`.
    """

    def compute_outcome_counts(bars: DataFrame) -> DataFrame:
        counts = count_outcomes(evaluate_rules(bars, rules), rules)
        return counts.withColumn(
            "bars", F.expr("pass_count + fail_count + unknown_count")
        )

    failures = F.col("fail_count")
    conditions = F.create_map(
        *(F.lit(text) for rule in rules for text in (rule.name, rule.condition))
    )
    curated_stats = compute_outcome_counts(curated).select(
        "rule_name",
        conditions[F.col("rule_name")].alias("condition"),
        exact_percent(failures, "bars").alias("curated_fail_pct"),
        exact_percent(failures + 3 * F.sqrt(failures + 1), "bars").alias(
            "allowed_fail_pct"
        ),
    )
    landed_stats = (
        compute_outcome_counts(landed)
        .withColumn("landed_fail_pct", exact_percent(failures, "bars"))
        .drop("bars")
    )
    return (
        curated_stats.filter(F.col("curated_fail_pct") <= max_fail_pct)
        .join(landed_stats, "rule_name")
        .withColumn(
            "catches_faults",
            is_true(F.col("landed_fail_pct") > F.col("allowed_fail_pct")),
        )
    )


def _compute_quantile_ranges(
    curated: DataFrame, exprs: Mapping[str, str]
) -> dict[str, list[float]]:
    """Return both tail quantiles of each expression with finite values, using a three-significant-digit histogram."""
    values = F.array(*(F.expr(expr).cast("double") for expr in exprs.values()))
    histogram = (
        curated.select(F.posexplode(values).alias("quantity", "value"))
        .filter(is_finite("value"))
        .withColumn("power", F.zeroifnull(F.floor(F.log10(F.abs("value")))) - 2)
        .groupBy(
            "quantity",
            "power",
            F.rint(F.col("value") * F.exp(F.col("power") * -math.log(10))).alias(
                "digits"
            ),
        )
        .count()
    )
    quantiles = F.percentile(
        F.col("digits") * F.pow(10.0, "power"),
        [_TAIL_QUANTILE, 1 - _TAIL_QUANTILE],
        F.col("count"),
    )
    names = list(exprs)
    return {
        names[index]: bounds
        for index, bounds in histogram.groupBy("quantity").agg(quantiles).collect()
    }


def _count_charset_matches(curated: DataFrame) -> tuple[int, list[int | None]]:
    """Return the total bar count and the number of bars whose ticker matches each character set."""
    match_counts = [
        F.sum(F.when(F.expr(_charset_condition(charset)), F.col("count")))
        for charset in TICKER_CHARSETS
    ]
    return (
        curated.groupBy("ticker")
        .count()
        .agg(F.zeroifnull(F.sum("count")), F.array(*match_counts))
        .first()
    )


def _propose_source_rules(curated: DataFrame, bar_count: int) -> Iterator[Rule]:
    # At most 1 / _RARE_FRACTION sources can pass this filter, which bounds the rows collected to the driver.
    common_sources = (
        curated.groupBy("source_system")
        .count()
        .dropna()
        .filter(F.col("count") >= bar_count * _RARE_FRACTION)
    )
    names = sorted(
        row.source_system.replace("\\", "\\\\").replace("'", "\\'")
        for row in common_sources.collect()
    )
    if names:
        yield Rule("known_source", "source_system IN ('" + "', '".join(names) + "')")


def _charset_condition(charset: str) -> str:
    return f"ticker RLIKE '^[{charset}]+$'"


def _allowed_range(name: str, low: float, high: float) -> tuple[float, float]:
    """Widen a quantile range to rounded bounds. Magnitudes use powers of ten at least a factor of two outside it."""
    if name in MAGNITUDE_EXPRS and low > 0:
        return 10.0 ** math.floor(math.log10(low / 2)), 10.0 ** math.ceil(
            math.log10(high * 2)
        )
    margin = 0 if name in DISCRETE_EXPRS else high - low
    return (
        math.floor(round((low - margin) * 100, 6)) / 100,
        math.ceil(round((high + margin) * 100, 6)) / 100,
    )
