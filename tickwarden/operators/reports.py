"""The seven standard data quality reports, each sorted for display."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.config import SLA_MINUTES
from tickwarden.functions.clock import minute_boundaries_between
from tickwarden.functions.numeric import percent
from tickwarden.operators.rules import (
    BAR_RULES,
    MESSAGE_RULES,
    Rule,
    count_outcomes,
    evaluate_rules,
)
from tickwarden.operators.scorecards import compute_anomaly_rates
from tickwarden.schemas import BAR_VALUE_COLUMNS, TICK

# Display labels for the rules included in the violation report.
VIOLATION_LABELS = {
    "price_positive": "Price Not Positive",
    "volume_positive": "Volume Not Positive",
    "high_gte_low": "High < Low Price",
    "no_null_ticker": "Null Ticker",
    "no_null_date": "Null Trade Date",
}
NULL_CHECK_COLUMNS = ("ticker", "close_price", "open_price", "volume", "trade_date")
REQUIRED_COLUMNS = ("ticker", "close_price", "volume", "trade_date")


def overall_dq_score(scorecard: DataFrame) -> DataFrame:
    """Compute the DQ score per date and source as a ratio of summed counts, not a mean of ticker scores."""
    totals = {
        "total_records": "total_records",
        "total_anomalies": "anomaly_count",
        "total_clean": "clean_count",
    }
    return (
        scorecard.groupBy("report_date", "source_system")
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .withColumn("overall_dq_score_pct", percent("total_clean", "total_records"))
        .orderBy(F.desc("report_date"), "source_system")
    )


def ticker_anomaly_rate(
    flagged_df: DataFrame, as_of: date, lookback_days: int = 30
) -> DataFrame:
    """Compute each ticker's anomaly rate for bars dated `lookback_days` before `as_of` or later, highest first."""
    recent_df = flagged_df.filter(
        F.col("trade_date") >= as_of - timedelta(days=lookback_days)
    )
    return compute_anomaly_rates(recent_df, "ticker").orderBy(
        F.desc("anomaly_rate_pct"), "ticker"
    )


def quarantine_summary(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows per batch and reason, with first and last timestamps, latest first."""
    return (
        quarantine_df.groupBy("batch_id", "quarantine_reason")
        .agg(
            F.count("*").alias("quarantine_count"),
            F.min("quarantine_timestamp").alias("first_seen"),
            F.max("quarantine_timestamp").alias("last_seen"),
        )
        .orderBy(F.desc("last_seen"), "batch_id", "quarantine_reason")
    )


def completeness_check(bars: DataFrame) -> DataFrame:
    """Return one row with null counts for the main columns and the percentage of complete bars. NaN is not null."""
    return _compute_completeness(bars, NULL_CHECK_COLUMNS, REQUIRED_COLUMNS).drop(
        "complete_records"
    )


def message_completeness(messages: DataFrame) -> DataFrame:
    """Compute null counts and completeness for decoded messages. Only `source_system` is optional."""
    return _compute_completeness(
        messages, TICK.names, [name for name in TICK.names if name != "source_system"]
    )


def rule_violations(bars: DataFrame) -> DataFrame:
    """Count failing and unknown bars per rule, without masking NaN or infinity, most violations first."""
    return _count_violations(bars.select(*BAR_VALUE_COLUMNS), BAR_RULES).drop(
        "total_records"
    )


def message_violations(messages: DataFrame) -> DataFrame:
    """Count violations as in `rule_violations` for decoded messages, and include the total record count."""
    return _count_violations(messages.select(*TICK.names), MESSAGE_RULES)


def rolling_dq_score(scorecard: DataFrame, window_size: int = 7) -> DataFrame:
    """Average each ticker's score over its last `window_size` scorecard rows (one row per day and source)."""
    window = (
        Window.partitionBy("ticker")
        .orderBy("report_date", "source_system")
        .rowsBetween(1 - window_size, 0)
    )
    return (
        scorecard.select("report_date", "ticker", "source_system", "dq_score")
        .repartitionByRange("ticker")
        .withColumn("rolling_7d_avg_dq_score", F.avg("dq_score").over(window))
        .sortWithinPartitions("ticker", F.desc("report_date"), "source_system")
    )


def batch_durations(
    ingested_df: DataFrame, sla_minutes: int = SLA_MINUTES
) -> DataFrame:
    """Compute each ingestion batch's duration, in minute boundaries crossed, and its SLA status."""
    duration = minute_boundaries_between(
        F.min("ingestion_timestamp"), F.max("ingestion_timestamp")
    )
    return ingested_df.groupBy("batch_id").agg(
        F.min("ingestion_timestamp").alias("batch_start"),
        F.max("ingestion_timestamp").alias("batch_end"),
        duration.alias("duration_minutes"),
        F.count("*").alias("records_processed"),
        F.when(duration <= sla_minutes, "PASS").otherwise("FAIL").alias("sla_status"),
    )


def sla_compliance(ingested_df: DataFrame, sla_minutes: int = SLA_MINUTES) -> DataFrame:
    """Return `batch_durations` sorted with the latest batch first."""
    return batch_durations(ingested_df, sla_minutes).orderBy(
        F.desc("batch_start"), "batch_id"
    )


def _compute_completeness(
    df: DataFrame, null_check_columns: Sequence[str], required_columns: Sequence[str]
) -> DataFrame:
    complete_count = F.count_if(reduce(and_, map(F.isnotnull, required_columns)))
    return df.agg(
        F.count("*").alias("total_records"),
        *(
            F.count_if(F.isnull(name)).alias(f"null_{name}")
            for name in null_check_columns
        ),
        complete_count.alias("complete_records"),
        percent(complete_count, F.count("*")).alias("completeness_score_pct"),
    )


def _count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    reported_rules = [rule for rule in rules if rule.name in VIOLATION_LABELS]
    total = F.expr("pass_count + fail_count + unknown_count").alias("total_records")
    return (
        count_outcomes(evaluate_rules(df, reported_rules, literal=True), reported_rules)
        .replace(VIOLATION_LABELS, subset="rule_name")
        .select(
            "rule_name",
            F.col("fail_count").alias("violation_count"),
            "unknown_count",
            total,
        )
        .orderBy(F.desc("violation_count"), "rule_name")
    )
