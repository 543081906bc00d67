"""The standard quality reports, the dashboard tables and the alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickwarden.config import AlertLimits
from tickwarden.operators import metrics, reports, scorecards
from tickwarden.operators.alerts import find_breach_streaks
from tickwarden.operators.bar_anomalies import (
    flag_bar_anomalies,
    count_flag_combinations,
)
from tickwarden.plans.reporting import Layers, publish_reports, raise_alerts
from tickwarden.queries import AS_OF
from tickwarden.queries.inputs import flagged_bars, flagged_ticks, validated_bars
from tickwarden.queries.shared_sql import (
    BAR_SCORECARD,
    BY_TICKER,
    CHECKED_BARS,
    FLAGGED_BARS,
    FLAGGED_TICKS,
    is_z_outlier,
    finite,
    pct,
    period_index,
    count_if,
    utc_day,
    z_score,
)
from tickwarden.session import new_temp_path
from tickwarden.sources import tables
from tickwarden.sources.dataset import load


def overall_dq_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality score per date and source, newest first."""
    scorecard = scorecards.build_bar_scorecard(
        flagged_bars(spark, data_dir), by=["report_date", "source_system"]
    )
    return reports.overall_dq_score(scorecard)


OVERALL_DQ_SCORE_SQL = f"""
WITH {FLAGGED_BARS}
SELECT trade_date AS report_date, source_system, count(*) AS total_records,
    {count_if("is_anomaly")} AS total_anomalies, {count_if("NOT is_anomaly")} AS total_clean,
    {pct(count_if("NOT is_anomaly"), "count(*)")} AS overall_dq_score_pct
FROM flagged GROUP BY ALL
"""


def ticker_anomaly_rate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each ticker's anomaly rate over the 30 days before `as_of`, highest first."""
    return reports.ticker_anomaly_rate(flagged_bars(spark, data_dir), as_of)


TICKER_ANOMALY_RATE_SQL = f"""
WITH {FLAGGED_BARS}
SELECT ticker, count(*) AS total_records, {count_if("is_anomaly")} AS anomaly_count,
    {pct(count_if("is_anomaly"), "count(*)")} AS anomaly_rate_pct
FROM flagged WHERE trade_date >= DATE '{AS_OF}' - 30 GROUP BY ALL
"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined bars per batch and reason, with first and last seen times, newest first."""
    return reports.quarantine_summary(load(spark, data_dir, "quarantined_bars"))


QUARANTINE_SUMMARY_SQL = """
SELECT batch_id, quarantine_reason, count(*) AS quarantine_count,
    min(quarantine_timestamp) AS first_seen, max(quarantine_timestamp) AS last_seen
FROM quarantined_bars GROUP BY ALL
"""


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the main bar columns and the percentage of complete bars."""
    return reports.completeness_check(load(spark, data_dir, "bronze_bars"))


_IS_COMPLETE = "ticker IS NOT NULL AND close_price IS NOT NULL AND volume IS NOT NULL AND trade_date IS NOT NULL"
COMPLETENESS_CHECK_SQL = f"""
SELECT count(*) AS total_records, count(*) - count(ticker) AS null_ticker,
    count(*) - count(close_price) AS null_close_price, count(*) - count(open_price) AS null_open_price,
    count(*) - count(volume) AS null_volume, count(*) - count(trade_date) AS null_trade_date,
    {pct(count_if(_IS_COMPLETE), "count(*)")} AS completeness_score_pct
FROM bronze_bars
"""


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations and unknown (null) results per business rule in the bronze bars."""
    return reports.rule_violations(load(spark, data_dir, "bronze_bars"))


RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{label}' AS rule_name, {count_if(f"NOT ({condition})")} AS violation_count,
        {count_if(f"({condition}) IS NULL")} AS unknown_count FROM bronze_bars"""
    for label, condition in (
        ("Price Not Positive", "close_price > 0 AND open_price > 0"),
        ("Volume Not Positive", "volume > 0"),
        ("High < Low Price", "high_price >= low_price"),
        ("Null Ticker", "ticker IS NOT NULL"),
        ("Null Trade Date", "trade_date IS NOT NULL"),
    )
)


def rolling_dq_7rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's rolling average DQ score over a window of seven scorecard rows."""
    return reports.rolling_dq_score(
        scorecards.build_bar_scorecard(flagged_bars(spark, data_dir))
    )


ROLLING_DQ_7ROWS_SQL = f"""
WITH {BAR_SCORECARD}
SELECT report_date, ticker, source_system, dq_score, avg(dq_score) OVER last_seven AS rolling_7d_avg_dq_score
FROM scorecard
WINDOW last_seven AS (PARTITION BY ticker ORDER BY report_date, source_system NULLS FIRST ROWS 6 PRECEDING)
"""


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each tick batch met the five-minute ingestion SLA, newest first."""
    return reports.sla_compliance(load(spark, data_dir, "bronze_ticks"))


SLA_COMPLIANCE_SQL = f"""
WITH landed AS (
    SELECT batch_id, ingestion_timestamp AS landed_at, {period_index("ingestion_timestamp", 60)} AS minute_no
    FROM bronze_ticks)
SELECT batch_id, min(landed_at) AS batch_start, max(landed_at) AS batch_end,
    max(minute_no) - min(minute_no) AS duration_minutes, count(*) AS records_processed,
    if(duration_minutes <= 5, 'PASS', 'FAIL') AS sla_status
FROM landed GROUP BY batch_id
"""


def quality_reports_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Register the layers as SQL views, write all seven reports, and return their row counts."""
    work_dir = new_temp_path(spark, "reports")
    records = tables.overwrite(flagged_bars(spark, data_dir), f"{work_dir}/records")
    layers = Layers(
        bronze_raw=load(spark, data_dir, "bronze_ticks"),
        silver_validated=validated_bars(spark, data_dir),
        silver_quarantine=load(spark, data_dir, "quarantined_bars"),
        gold_anomaly_records=records,
        gold_dq_scorecard=tables.overwrite(
            scorecards.build_bar_scorecard(records), f"{work_dir}/scorecard"
        ),
    )
    return publish_reports(spark, layers, f"{work_dir}/reports", as_of)


QUALITY_REPORTS_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({report_sql})"
    for name, report_sql in (
        ("overall_dq_score", OVERALL_DQ_SCORE_SQL),
        ("ticker_anomaly_rate", TICKER_ANOMALY_RATE_SQL),
        ("quarantine_summary", QUARANTINE_SUMMARY_SQL),
        ("completeness_check", COMPLETENESS_CHECK_SQL),
        ("rule_violations", RULE_VIOLATIONS_SQL),
        ("rolling_dq_7rows", ROLLING_DQ_7ROWS_SQL),
        ("sla_compliance", SLA_COMPLIANCE_SQL),
    )
)


def dq_trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard table of tick DQ scores by day, by day and ticker, by day and source, and overall."""
    trend = scorecards.score_trend(
        scorecards.build_tick_scorecard(flagged_ticks(spark, data_dir))
    )
    return tables.overwrite(trend, new_temp_path(spark, "score-trend"))


DQ_TREND_ROLLUP_SQL = f"""
WITH {FLAGGED_TICKS}
SELECT CASE grouping(report_date, symbol, source_system)
        WHEN 1 THEN 'day_ticker' WHEN 2 THEN 'day_source' WHEN 3 THEN 'day' ELSE 'all' END AS grain,
    report_date, symbol AS ticker, source_system, count(*) AS total_records, {count_if("is_anomaly")} AS anomaly_count,
    {pct(count_if("NOT is_anomaly"), "count(*)")} AS dq_score
FROM flagged GROUP BY GROUPING SETS ((report_date), (report_date, symbol), (report_date, source_system), ())
"""


def anomaly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard table of price and volume outlier counts per ticker, alone and in combination."""
    heatmap = count_flag_combinations(
        flag_bar_anomalies(load(spark, data_dir, "silver_bars"))
    )
    return tables.overwrite(heatmap, new_temp_path(spark, "heatmap"))


ANOMALY_HEATMAP_SQL = f"""
WITH flags AS (
    SELECT ticker, {is_z_outlier(z_score(finite("close_price"), BY_TICKER))} AS p,
        {is_z_outlier(z_score("volume", BY_TICKER))} AS v
    FROM silver_bars)
SELECT ticker, {count_if("p AND v")} AS both_count, {count_if("p AND NOT v")} AS price_only_count,
    {count_if("v AND NOT p")} AS volume_only_count, {count_if("NOT (p OR v)")} AS neither_count
FROM flags GROUP BY ALL
"""


def quarantine_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard table with the percentage of each source's bars that fail validation."""
    rates = metrics.quarantine_rate(validated_bars(spark, data_dir), ["source_system"])
    return tables.overwrite(rates, new_temp_path(spark, "quarantine-rate"))


QUARANTINE_RATE_BY_SOURCE_SQL = f"""
WITH {CHECKED_BARS}
SELECT source_system, count(*) AS total_records, {count_if("NOT is_valid")} AS quarantined_count,
    {pct(count_if("NOT is_valid"), "count(*)")} AS quarantine_rate_pct
FROM checked GROUP BY ALL
"""


def threshold_alerts(
    spark: SparkSession, data_dir: str, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Check each batch's DQ score, anomaly rate and quarantine rate against the thresholds, storing breaches."""
    bars = load(spark, data_dir, "bronze_bars")
    listed_tickers = load(spark, data_dir, "listed_tickers")
    return raise_alerts(bars, listed_tickers, new_temp_path(spark, "alerts"), limits)


THRESHOLD_ALERTS_SQL = f"""
WITH {FLAGGED_BARS},
batches AS (
    SELECT checked.batch_id, count(*) AS landed, count(is_anomaly) AS passed, {count_if("is_anomaly")} AS odd
    FROM checked LEFT JOIN flagged USING (bar_id) GROUP BY ALL),
measured AS (
    SELECT batch_id, unnest(['dq_score', 'anomaly_rate_pct', 'quarantine_rate_pct']) AS metric,
        unnest([{pct("passed", "landed")}, {pct("odd", "passed")}, {pct("landed - passed", "landed")}]) AS metric_value,
        unnest([85, 5, 10])::DOUBLE AS threshold
    FROM batches)
SELECT *, coalesce(if(metric = 'dq_score', metric_value < threshold, metric_value > threshold), false) AS breached
FROM measured
"""


def alert_streaks(
    spark: SparkSession, data_dir: str, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Find streaks of days on which a source's DQ score stayed below the threshold."""
    return find_breach_streaks(validated_bars(spark, data_dir), limits)


ALERT_STREAKS_SQL = f"""
WITH {CHECKED_BARS},
days AS (
    SELECT source_system, {utc_day("ingestion_timestamp")} AS day, {pct(count_if("is_valid"), "count(*)")} AS score
    FROM checked GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_system ORDER BY day DESC) AS from_last,
        row_number() OVER (PARTITION BY source_system, score < 85 ORDER BY day DESC) AS among_alike
    FROM days)
SELECT source_system, min(day) AS first_date, max(day) AS last_date, count(*) AS breach_days,
    min(score) AS worst_score, min(from_last) = 1 AS is_open
FROM numbered WHERE score < 85 GROUP BY source_system, from_last - among_alike
"""
