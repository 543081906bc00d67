"""Audit queries: reconciliation, revision history, cross-source conflicts and root cause analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickwarden.operators import consensus, reconciliation
from tickwarden.operators.bar_history import find_calendar_gaps
from tickwarden.operators.root_causes import find_root_causes
from tickwarden.operators.sampling import stratified_sample
from tickwarden.queries.inputs import priced_ticks, valid_bars, validated_bars
from tickwarden.queries.shared_sql import (
    CHECKED_BARS,
    IS_LATEST_BAR,
    PRICED_TICKS,
    finite,
    count_if,
    utc_day,
)
from tickwarden.session import new_temp_path
from tickwarden.sources import tables
from tickwarden.sources.dataset import load

# The date range covered by both the dataset's tick feed and its curated bars.
RECONCILED_FROM = date(2023, 12, 4)
RECONCILED_TO = date(2024, 1, 19)

_CLAIMS = f"""{CHECKED_BARS},
claims AS (
    SELECT ticker, trade_date, source_system, last(close_price ORDER BY ingestion_timestamp, bar_id) AS claim
    FROM checked WHERE is_valid AND source_system IS NOT NULL GROUP BY ALL)"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's bronze bar count with its quarantined, superseded and kept counts."""
    return reconciliation.reconcile_bar_counts(validated_bars(spark, data_dir))


LAYER_RECONCILIATION_SQL = f"""
WITH {CHECKED_BARS},
ranked AS (SELECT bar_id, {IS_LATEST_BAR} AS is_kept FROM checked WHERE is_valid)
SELECT batch_id, count(*) AS landed_count, {count_if("NOT is_valid")} AS quarantined_count,
    {count_if("NOT is_kept")} AS superseded_count, {count_if("is_kept")} AS kept_count
FROM checked LEFT JOIN ranked USING (bar_id) GROUP BY ALL
"""


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each valid bar with its validity interval (SCD Type 2)."""
    history = reconciliation.build_revision_history(valid_bars(spark, data_dir))
    return tables.overwrite(history, new_temp_path(spark, "bar-history"))


BAR_REVISION_HISTORY_SQL = f"""
WITH {CHECKED_BARS},
changes AS (
    SELECT *, (open_price, close_price, high_price, low_price, volume) AS content FROM checked WHERE is_valid
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY ticker, trade_date ORDER BY ingestion_timestamp, bar_id))
SELECT ticker, trade_date, row_number() OVER in_order AS version_no, bar_id, close_price, volume,
    ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY ticker, trade_date ORDER BY ingestion_timestamp, bar_id)
"""


def tick_bar_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_date: date = RECONCILED_FROM,
    last_date: date = RECONCILED_TO,
) -> DataFrame:
    """Count ticks outside the curated bar's price range per ticker and day, and flag missing bars or ticks."""
    silver_bars = load(spark, data_dir, "silver_bars")
    return reconciliation.reconcile_ticks_with_bars(
        priced_ticks(spark, data_dir), silver_bars, first_date, last_date
    )


TICK_BAR_RECONCILIATION_SQL = f"""
WITH {PRICED_TICKS},
ticks AS (SELECT symbol AS ticker, {utc_day("event_time")} AS trade_date, price FROM priced)
SELECT ticker, trade_date, count(price) AS tick_count,
    {count_if("price < " + finite("low_price"))} AS below_low_count,
    {count_if("price > " + finite("high_price"))} AS above_high_count,
    CASE WHEN count(batch_id) = 0 THEN 'no_bar' WHEN tick_count = 0 THEN 'no_ticks'
         WHEN below_low_count + above_high_count > 0 THEN 'mismatch' ELSE 'ok' END AS status
FROM ticks FULL JOIN silver_bars USING (ticker, trade_date)
WHERE trade_date BETWEEN DATE '{RECONCILED_FROM}' AND DATE '{RECONCILED_TO}' GROUP BY ticker, trade_date
"""


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's curated history, measured in trading days."""
    return find_calendar_gaps(
        load(spark, data_dir, "silver_bars"), load(spark, data_dir, "trading_days")
    )


MISSING_TRADING_DAYS_SQL = """
WITH calendar AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS place FROM trading_days),
spans AS (SELECT ticker, min(trade_date) AS first_bar, max(trade_date) AS last_bar FROM silver_bars GROUP BY ALL),
expected AS (SELECT ticker, trade_date, place FROM spans JOIN calendar ON trade_date BETWEEN first_bar AND last_bar),
missing AS (
    SELECT *, place - row_number() OVER (PARTITION BY ticker ORDER BY place) AS gap
    FROM expected ANTI JOIN silver_bars USING (ticker, trade_date))
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM missing GROUP BY ticker, gap
"""


def cross_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers and dates where close prices differ across sources by more than 0.5%."""
    return consensus.find_conflicts(
        consensus.get_latest_source_closes(valid_bars(spark, data_dir))
    )


CROSS_SOURCE_CONFLICTS_SQL = f"""
WITH {_CLAIMS}
SELECT ticker, trade_date, count(*) AS source_count, min(claim) AS min_close, max(claim) AS max_close,
    median(claim) AS median_close, 100 * (max_close - min_close) / median_close AS spread_pct
FROM claims GROUP BY ticker, trade_date HAVING spread_pct > 0.5
"""


def source_trust_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's reliability weight from its agreement with the other sources."""
    return consensus.compute_source_weights(
        consensus.get_latest_source_closes(valid_bars(spark, data_dir))
    )


_TRUST_ITERATIONS = ", ".join(f"""trust{iteration} AS (
    SELECT source_system, count(*) AS claim_count, avg(least(0.05, abs(claim - agreed) / agreed)) AS mean_error,
        1 / (mean_error + 0.001) AS weight
    FROM (SELECT source_system, claim, sum(claim * weight) OVER bar / sum(weight) OVER bar AS agreed
          FROM contested JOIN trust{iteration - 1} USING (source_system) WINDOW bar AS (PARTITION BY ticker, trade_date))
    GROUP BY source_system)""" for iteration in range(1, 11))
SOURCE_TRUST_CONSENSUS_SQL = f"""
WITH {_CLAIMS},
contested AS MATERIALIZED (SELECT * FROM claims QUALIFY count(*) OVER (PARTITION BY ticker, trade_date) > 1),
trust0 AS (SELECT DISTINCT source_system, 1::DOUBLE AS weight FROM contested),
{_TRUST_ITERATIONS}
SELECT source_system, claim_count, mean_error, weight / sum(weight) OVER () AS trust_share FROM trust10
"""


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of quarantined bars, stratified by source and reason."""
    quarantined_bars = load(spark, data_dir, "quarantined_bars")
    return stratified_sample(
        quarantined_bars, ["source_system", "quarantine_reason"], "entry_id", size, seed
    )


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sources, tickers, days, batches and rules that account for most invalid bars."""
    return find_root_causes(validated_bars(spark, data_dir))
