"""Data quality metrics: completeness, validity, duplicate rate and anomaly rate."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden import schemas
from tickwarden.config import ScoreWeights
from tickwarden.operators import metrics, scorecards
from tickwarden.operators.bar_anomalies import validate_and_flag_bars
from tickwarden.queries.inputs import flagged_ticks, validated_bars
from tickwarden.queries.shared_sql import (
    CHECKED_BARS,
    FLAGGED_BARS,
    FLAGGED_TICKS,
    finite,
    pct,
    count_if,
    utc_day,
)
from tickwarden.session import new_temp_path
from tickwarden.sources import tables
from tickwarden.sources.dataset import load


def batch_dq_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of valid bars (0 to 100) in each ingested batch."""
    return metrics.dq_score(validated_bars(spark, data_dir), ["batch_id"])


BATCH_DQ_SCORE_SQL = f"""
WITH {CHECKED_BARS}
SELECT batch_id, count(*) AS total_records, {count_if("is_valid")} AS valid_records,
    {pct(count_if("is_valid"), "count(*)")} AS dq_score
FROM checked GROUP BY ALL
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the count and percentage of missing values in each bar column."""
    profile = metrics.null_profile(
        load(spark, data_dir, "bronze_bars"), schemas.BAR_VALUE_COLUMNS
    )
    return tables.overwrite(profile, new_temp_path(spark, "null-profile"))


NULL_PROFILE_SQL = f"""
WITH cells AS (
    SELECT unnest({list(schemas.BAR_VALUE_COLUMNS)}) AS column_name,
        unnest([ticker IS NULL, trade_date IS NULL, isnan(open_price), isnan(close_price), isnan(high_price),
                isnan(low_price), volume IS NULL]) IS NOT FALSE AS is_missing
    FROM bronze_bars)
SELECT column_name, {count_if("is_missing")} AS null_count, {pct(count_if("is_missing"), "count(*)")} AS null_pct
FROM cells GROUP BY ALL
"""


def validity_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars that are valid, invalid or undecided due to missing values, per day and source."""
    return metrics.validity(
        metrics.with_ingestion_date(validated_bars(spark, data_dir)),
        metrics.DAY_AND_SOURCE,
    )


VALIDITY_BY_SOURCE_SQL = f"""
WITH {CHECKED_BARS},
judged AS (
    SELECT *, (ticker IS NULL OR ticker NOT IN (SELECT ticker FROM listed_tickers) OR trade_date IS NULL
        OR {finite("open_price")} <= 0 OR {finite("close_price")} <= 0 OR volume <= 0
        OR {finite("high_price")} < {finite("low_price")}) IS TRUE AS is_invalid
    FROM checked)
SELECT {utc_day("ingestion_timestamp")} AS ingestion_date, source_system, {count_if("is_valid")} AS valid_count,
    {count_if("is_invalid")} AS invalid_count, {count_if("NOT (is_valid OR is_invalid)")} AS undecided_count,
    {pct(count_if("is_valid"), "count(*)")} AS validity_score
FROM judged GROUP BY ALL
"""


def record_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of populated tick fields per day and source."""
    ticks = metrics.with_ingestion_date(load(spark, data_dir, "bronze_ticks"))
    return metrics.completeness(ticks, schemas.TICK.names, metrics.DAY_AND_SOURCE)


RECORD_COMPLETENESS_SQL = f"""
WITH counted AS (
    SELECT *, len(list_filter([symbol IS NOT NULL, event_time IS NOT NULL, NOT isnan(price), NOT isnan(volume),
                               source_system IS NOT NULL], lambda is_filled: is_filled)) AS filled
    FROM bronze_ticks)
SELECT {utc_day("ingestion_timestamp")} AS ingestion_date, source_system, count(*) AS total_records,
    {count_if("filled = 5")} AS complete_records, {count_if("filled = 0")} AS empty_records,
    {pct("sum(filled)", "5 * count(*)")} AS completeness_score
FROM counted GROUP BY ALL
"""


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duplicate rate separately for bronze bars and bronze ticks."""
    rates = {
        "bars": metrics.duplicate_rate(
            load(spark, data_dir, "bronze_bars"), schemas.BAR_KEY_COLUMNS
        ),
        "ticks": metrics.duplicate_rate(
            load(spark, data_dir, "bronze_ticks"), schemas.TICK.names
        ),
    }
    return metrics.union_with_label("dataset", rates)


DUPLICATE_RATE_SQL = f"""
WITH counted AS (
    SELECT 'bars' AS dataset, count(*) AS total_records, count(DISTINCT (ticker, trade_date)) AS distinct_keys
    FROM bronze_bars
    UNION ALL
    SELECT 'ticks', count(*), count(DISTINCT (symbol, event_time, price, volume, source_system)) FROM bronze_ticks)
SELECT *, total_records - distinct_keys AS duplicate_count,
    {pct("total_records - distinct_keys", "total_records")} AS duplicate_rate_pct
FROM counted
"""


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall tick price anomaly rate and the number of affected symbols."""
    return scorecards.compute_overall_anomaly_rate(
        scorecards.compute_anomaly_rates(flagged_ticks(spark, data_dir), "symbol")
    )


ANOMALY_RATE_SQL = f"""
WITH {FLAGGED_TICKS}
SELECT count(*) AS total_records, {count_if("is_anomaly")} AS anomaly_count, count(DISTINCT symbol) AS symbol_count,
    count(DISTINCT symbol) FILTER (is_anomaly) AS affected_symbols,
    {pct(count_if("is_anomaly"), "count(*)")} AS anomaly_rate_pct
FROM flagged
"""


def overall_weighted_score(
    spark: SparkSession, data_dir: str, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Compute a weighted score per source from completeness, validity, anomaly rate and duplicate rate."""
    flagged_bars = validate_and_flag_bars(
        load(spark, data_dir, "bronze_bars"), load(spark, data_dir, "listed_tickers")
    )
    return metrics.compute_weighted_score(flagged_bars, weights)


OVERALL_WEIGHTED_SCORE_SQL = f"""
WITH {FLAGGED_BARS},
judged AS (
    SELECT *, len(list_filter([ticker IS NOT NULL, trade_date IS NOT NULL, volume IS NOT NULL, NOT isnan(open_price),
        NOT isnan(close_price), NOT isnan(high_price), NOT isnan(low_price)], lambda is_filled: is_filled)) AS filled
    FROM checked LEFT JOIN (SELECT bar_id, is_anomaly FROM flagged) USING (bar_id)),
measures AS (
    SELECT source_system, 100 * avg(filled) / 7 AS completeness_score, 100 * avg(is_valid::INT) AS validity_score,
        coalesce(100 * avg(is_anomaly::INT), 0) AS anomaly_rate_pct,
        100 * (count(*) - count(DISTINCT (ticker, trade_date))) / count(*) AS duplicate_rate_pct
    FROM judged GROUP BY ALL)
SELECT *, (completeness_score + validity_score + 200 - anomaly_rate_pct - duplicate_rate_pct) / 4 AS overall_score
FROM measures
"""


def rolling_dq_7days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily data quality score and its rolling average over seven calendar days."""
    daily_scores = scorecards.build_tick_scorecard(
        flagged_ticks(spark, data_dir), by=["ticker", "report_date"]
    )
    return scorecards.compute_trailing_score(daily_scores)


ROLLING_DQ_7DAYS_SQL = f"""
WITH {FLAGGED_TICKS},
days AS (
    SELECT symbol AS ticker, report_date, {pct(count_if("NOT is_anomaly"), "count(*)")} AS dq_score
    FROM flagged GROUP BY ALL)
SELECT *, count(*) OVER week AS days_with_data, avg(dq_score) OVER week AS rolling_avg_dq_score
FROM days WINDOW week AS (PARTITION BY ticker ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def worst_tickers_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten symbols with the highest anomaly rate."""
    return scorecards.rank_worst_tickers(
        scorecards.compute_anomaly_rates(flagged_ticks(spark, data_dir), "symbol")
    )


WORST_TICKERS_TOPK_SQL = f"""
WITH {FLAGGED_TICKS},
rates AS (
    SELECT symbol AS ticker, count(*) AS total_records, {count_if("is_anomaly")} AS anomaly_count,
        {pct(count_if("is_anomaly"), "count(*)")} AS anomaly_rate_pct
    FROM flagged GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY anomaly_rate_pct DESC, anomaly_count DESC, ticker))::INT AS ticker_rank, *
FROM rates QUALIFY ticker_rank <= 10
"""
