"""Queries that validate, quarantine and merge bronze bars."""

from datetime import MAXYEAR, UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.logs import new_run_id
from tickwarden.operators import rules
from tickwarden.operators.dedup import keep_latest
from tickwarden.plans import quarantine, silver
from tickwarden.plans.release import replay_quarantine
from tickwarden.plans.slots import process_slots
from tickwarden.queries.shared_sql import (
    BAR_COLUMNS,
    CHECKED_BARS,
    IS_VALID_BAR,
    IS_LATEST_BAR,
    finite,
    period_index,
    count_if,
    utc_day,
)
from tickwarden.session import new_temp_path, run_concurrently
from tickwarden.sources import tables
from tickwarden.sources.dataset import load, get_table_path


def record_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's result for every business rule, evaluated as written with SQL three-valued logic."""
    bars = load(spark, data_dir, "bronze_bars")
    listed_tickers = load(spark, data_dir, "listed_tickers")
    rule_columns = [
        rule.column for rule in rules.BAR_RULES if rule.name != "valid_ticker"
    ]
    return rules.validate_bars(bars, listed_tickers, literal=True).select(
        "bar_id", "is_valid_ticker", *rule_columns, rules.IS_VALID_COLUMN
    )


RECORD_VERDICTS_SQL = """
WITH marked AS (SELECT *, ticker IN (SELECT ticker FROM listed_tickers) AS is_listed FROM bronze_bars)
SELECT bar_id,
    CASE WHEN ticker IS NOT NULL THEN is_listed END AS is_valid_ticker,
    close_price > 0 AND open_price > 0 AS rule_price_positive,
    volume > 0 AS rule_volume_positive,
    high_price >= low_price AS rule_high_gte_low,
    ticker IS NOT NULL AS rule_no_null_ticker,
    trade_date IS NOT NULL AS rule_no_null_date,
    is_valid_ticker AND rule_price_positive AND rule_volume_positive AND rule_high_gte_low
        AND rule_no_null_ticker AND rule_no_null_date AS is_valid_record
FROM marked
"""


def quarantine_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars for which a rule, as written, evaluates to false. Null or NaN values can go undetected."""
    bars = load(spark, data_dir, "bronze_bars")
    listed_tickers = load(spark, data_dir, "listed_tickers")
    return rules.filter_invalid(
        rules.validate_bars(bars, listed_tickers, literal=True), undecided=False
    )


QUARANTINE_STRICT_SQL = f"""
SELECT bar_id, {BAR_COLUMNS},
    concat_ws(',',
        if(NOT rule_price_positive, 'price_positive', NULL), if(NOT rule_volume_positive, 'volume_positive', NULL),
        if(NOT rule_high_gte_low, 'high_gte_low', NULL), if(NOT rule_no_null_ticker, 'no_null_ticker', NULL),
        if(NOT rule_no_null_date, 'no_null_date', NULL), if(NOT is_valid_ticker, 'valid_ticker', NULL)) AS failed_rules
FROM bronze_bars JOIN ({RECORD_VERDICTS_SQL}) USING (bar_id) WHERE NOT is_valid_record
"""


def custom_rule_checks(
    spark: SparkSession,
    data_dir: str,
    checks: tuple[rules.Rule, ...] = rules.PLAUSIBILITY_RULES,
) -> DataFrame:
    """Evaluate `checks` on the bronze bars and count pass, fail and unknown results per source and rule."""
    bars = rules.with_calendar(
        load(spark, data_dir, "bronze_bars"), load(spark, data_dir, "trading_days")
    )
    return rules.count_outcomes(
        rules.evaluate_rules(bars, checks), checks, by=["source_system"]
    )


CUSTOM_RULE_CHECKS_SQL = f"""
WITH outcomes AS (
    SELECT source_system,
        unnest(['open_in_range', 'close_in_range', 'date_not_future', 'on_trading_day']) AS rule_name,
        unnest([
            CASE WHEN isfinite(low_price) AND isfinite(high_price)
                 THEN {finite("open_price")} BETWEEN low_price AND high_price END,
            CASE WHEN isfinite(low_price) AND isfinite(high_price)
                 THEN {finite("close_price")} BETWEEN low_price AND high_price END,
            trade_date <= {utc_day("ingestion_timestamp")},
            CASE WHEN trade_date IS NOT NULL THEN trade_date IN (SELECT trade_date FROM trading_days) END]) AS outcome
    FROM bronze_bars)
SELECT source_system, rule_name, {count_if("outcome")} AS pass_count, {count_if("NOT outcome")} AS fail_count,
    {count_if("outcome IS NULL")} AS unknown_count
FROM outcomes GROUP BY ALL
"""


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested bar per ticker and trade date, regardless of validity."""
    return keep_latest(
        load(spark, data_dir, "bronze_bars"),
        schemas.BAR_KEY_COLUMNS,
        schemas.BAR_VERSION_COLUMNS,
    )


DEDUP_LATEST_SQL = (
    f"SELECT bar_id, {BAR_COLUMNS} FROM bronze_bars QUALIFY {IS_LATEST_BAR}"
)


def silver_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full silver job on the bronze bars, and return the resulting silver table."""
    targets = silver.SilverTables.under(new_temp_path(spark, "silver-run"))
    return silver.run_silver(
        spark,
        get_table_path(data_dir, "bronze_bars"),
        load(spark, data_dir, "listed_tickers"),
        targets,
    )


SILVER_VALIDATION_RUN_SQL = f"""
WITH {CHECKED_BARS}
SELECT bar_id, {BAR_COLUMNS} FROM checked WHERE is_valid QUALIFY {IS_LATEST_BAR}
"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid bronze bars into a copy of the silver table, and return the merged table."""
    path = new_temp_path(spark, "silver-upsert")
    silver.import_bars(load(spark, data_dir, "silver_bars"), path)
    valid_bars = rules.filter_valid_bars(
        load(spark, data_dir, "bronze_bars"), load(spark, data_dir, "listed_tickers")
    )
    silver.merge_bars(valid_bars, path)
    return tables.read(spark, path, schemas.SILVER_BARS)


SILVER_UPSERT_SQL = f"""
WITH {CHECKED_BARS},
offers AS (
    SELECT {BAR_COLUMNS}, true AS is_stored FROM silver_bars
    UNION ALL (SELECT {BAR_COLUMNS}, false FROM checked WHERE is_valid QUALIFY {IS_LATEST_BAR}))
SELECT {BAR_COLUMNS} FROM offers
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingestion_timestamp DESC, is_stored DESC) = 1
"""


def scheduled_silver_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every six-hour slot of the bronze bars, and return the log of changes per slot."""
    until = datetime(MAXYEAR, 12, 31, tzinfo=UTC)
    targets = silver.SilverTables.under(new_temp_path(spark, "silver-slots"))
    listed_tickers = load(spark, data_dir, "listed_tickers")
    return process_slots(
        spark, get_table_path(data_dir, "bronze_bars"), listed_tickers, targets, until
    )


SCHEDULED_SILVER_RUNS_SQL = f"""
WITH {CHECKED_BARS},
slotted AS (SELECT *, {period_index("ingestion_timestamp", 21600)} AS slot FROM checked),
marked AS (SELECT *, slot = min(slot) OVER (PARTITION BY ticker, trade_date, is_valid) AS is_new FROM slotted),
slots AS (
    SELECT to_timestamp(slot * 21600) AS slot_start, count(*) AS rows_read,
        {count_if("NOT is_valid")} AS quarantined_count,
        count(DISTINCT (ticker, trade_date)) FILTER (is_valid AND is_new) AS inserted_count,
        count(DISTINCT (ticker, trade_date)) FILTER (is_valid AND NOT is_new) AS updated_count
    FROM marked GROUP BY slot)
SELECT *, (sum(inserted_count) OVER (ORDER BY slot_start))::BIGINT AS silver_rows FROM slots
"""


def quarantine_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the invalid bronze bars to a copy of the quarantine table, and return the appended rows."""
    path = new_temp_path(spark, "quarantine")
    run_id = new_run_id()
    quarantine.import_bars(load(spark, data_dir, "quarantined_bars"), path)
    validated = rules.validate_bars(
        load(spark, data_dir, "bronze_bars"), load(spark, data_dir, "listed_tickers")
    )
    quarantine.quarantine_bars(validated, path, run_id)
    appended = quarantine.read_bars(spark, path).filter(F.col("run_id") == run_id)
    return appended.select(
        *schemas.BRONZE_BARS.names, "quarantine_reason", "failed_rules"
    )


QUARANTINE_APPEND_SQL = f"""
WITH {CHECKED_BARS}
SELECT bar_id, {BAR_COLUMNS}, 'Business rule violation' AS quarantine_reason,
    concat_ws(',',
        if({finite("open_price")} > 0 AND {finite("close_price")} > 0, NULL, 'price_positive'),
        if(volume > 0, NULL, 'volume_positive'),
        if({finite("high_price")} >= {finite("low_price")}, NULL, 'high_gte_low'),
        if(ticker IS NOT NULL, NULL, 'no_null_ticker'),
        if(trade_date IS NOT NULL, NULL, 'no_null_date'),
        if(ticker IN (SELECT ticker FROM listed_tickers), NULL, 'valid_ticker')) AS failed_rules
FROM checked WHERE NOT is_valid
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge quarantined bars that now pass validation into a copy of silver, and return each entry's outcome."""
    work_dir = new_temp_path(spark, "quarantine-replay")
    run_concurrently(
        spark,
        lambda: quarantine.import_bars(
            load(spark, data_dir, "quarantined_bars"), f"{work_dir}/quarantine"
        ),
        lambda: silver.import_bars(
            load(spark, data_dir, "silver_bars"), f"{work_dir}/silver"
        ),
    )
    listed_tickers = load(spark, data_dir, "listed_tickers")
    outcomes = replay_quarantine(
        spark,
        f"{work_dir}/quarantine",
        listed_tickers,
        f"{work_dir}/silver",
        f"{work_dir}/audit",
    )
    return outcomes.select("entry_id", *schemas.BAR_KEY_COLUMNS, "outcome")


QUARANTINE_REPLAY_SQL = f"""
WITH judged AS (SELECT *, {IS_VALID_BAR} AS passes FROM quarantined_bars),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, trade_date, passes ORDER BY ingestion_timestamp DESC, entry_id DESC) AS place
    FROM judged)
SELECT entry_id, ticker, trade_date,
    CASE WHEN NOT passes THEN 'still_invalid'
         WHEN place = 1 AND stored.ingestion_timestamp IS NULL THEN 'inserted'
         WHEN place = 1 AND ranked.ingestion_timestamp > stored.ingestion_timestamp THEN 'updated'
         ELSE 'superseded' END AS outcome
FROM ranked LEFT JOIN silver_bars AS stored USING (ticker, trade_date)
"""
