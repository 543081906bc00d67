"""Gold table queries and end-to-end pipeline runs from source to scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.clock import utc_date
from tickwarden.operators.tick_anomalies import flag_by_unguarded_zscore
from tickwarden.plans import gold
from tickwarden.plans.full_run import run_all
from tickwarden.queries import AS_OF
from tickwarden.queries.inputs import build_run_config
from tickwarden.queries.shared_sql import (
    BAR_AGGREGATES,
    BAR_SCORECARD,
    BY_SYMBOL,
    BY_TICKER,
    DECODED_MESSAGES,
    IS_VALID_BAR,
    IS_VALID_TICK,
    PARSED_LINES,
    PRICED_TICKS,
    SCORECARD_COUNTS,
    is_z_outlier,
    finite,
    is_iqr_outlier,
    snap_to_zero,
    stddev_pop,
    count_if,
    utc_day,
    z_score,
)
from tickwarden.session import new_temp_path
from tickwarden.sources.dataset import load, get_table_path


def gold_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every tick with its z-score and anomaly flag to a gold table, and return that table."""
    records = gold.detect_price_anomalies(
        spark,
        get_table_path(data_dir, "bronze_ticks"),
        new_temp_path(spark, "gold-ticks"),
    )
    return records.select(
        "tick_id",
        "symbol",
        "event_time",
        "price",
        "mean_price",
        "std_price",
        "z_score",
        "is_anomaly",
        "anomaly_reason",
    )


GOLD_PRICE_ANOMALIES_SQL = f"""
WITH scored AS (
    SELECT *, avg({finite("price")}) {BY_SYMBOL} AS mean_price, {stddev_pop(finite("price"), BY_SYMBOL)} AS std_price,
        {z_score(finite("price"), BY_SYMBOL)} AS z
    FROM bronze_ticks)
SELECT tick_id, symbol, event_time, price, mean_price, std_price, {snap_to_zero("z")} AS z_score,
    {is_z_outlier("z")} AS is_anomaly, if({is_z_outlier("z")}, 'price_zscore', NULL) AS anomaly_reason
FROM scored
"""


def zscore_price_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ticks without excluding NaN or infinite prices from the baselines, and mark resulting NaN z-scores."""
    scored = flag_by_unguarded_zscore(
        load(spark, data_dir, "bronze_ticks").select("tick_id", "symbol", "price")
    )
    return scored.select(
        "tick_id",
        "symbol",
        "price",
        "is_anomaly",
        F.isnan("z_score").alias("is_spoiled"),
    )


ZSCORE_PRICE_STRICT_SQL = f"""
WITH marked AS (
    SELECT *, {z_score(finite("price"), BY_SYMBOL)} AS z,
        price IS NOT NULL AND bool_or(NOT isfinite(price)) {BY_SYMBOL} AS is_spoiled
    FROM bronze_ticks)
SELECT tick_id, symbol, price, is_spoiled OR {is_z_outlier("z")} AS is_anomaly, is_spoiled FROM marked
"""


def gold_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag silver bars by price and volume z-score and IQR, write them and their scorecard, and return the bars."""
    work_dir = new_temp_path(spark, "gold-bars")
    silver_path = get_table_path(data_dir, "silver_bars")
    gold_tables = gold.detect_bar_anomalies(
        spark, silver_path, f"{work_dir}/records", f"{work_dir}/scorecard"
    )
    passthrough_columns = (
        "ticker",
        "trade_date",
        "source_system",
        "close_price",
        "volume",
    )
    return gold_tables.records.select(
        *passthrough_columns,
        "price_z",
        "volume_z",
        "is_price_anomaly",
        "is_volume_anomaly",
        "is_anomaly",
        "anomaly_reason",
    )


GOLD_BAR_ANOMALIES_SQL = f"""
WITH scored AS (
    SELECT *, {z_score(finite("close_price"), BY_TICKER)} AS p, {z_score("volume", BY_TICKER)} AS v,
        {is_iqr_outlier(finite("close_price"), BY_TICKER)} AS price_iqr, {is_iqr_outlier("volume", BY_TICKER)} AS volume_iqr
    FROM silver_bars)
SELECT ticker, trade_date, source_system, close_price, volume, {snap_to_zero("p")} AS price_z, {snap_to_zero("v")} AS volume_z,
    {is_z_outlier("p")} OR price_iqr AS is_price_anomaly, {is_z_outlier("v")} OR volume_iqr AS is_volume_anomaly,
    is_price_anomaly OR is_volume_anomaly AS is_anomaly,
    nullif(concat_ws(',', if({is_z_outlier("p")}, 'price_zscore', NULL), if(price_iqr, 'price_iqr', NULL),
        if({is_z_outlier("v")}, 'volume_zscore', NULL), if(volume_iqr, 'volume_iqr', NULL)), '') AS anomaly_reason
FROM scored
"""


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in valid bronze bars, then write and return their scorecard by date, ticker and source."""
    work_dir = new_temp_path(spark, "scorecard")
    bars = load(spark, data_dir, "bronze_bars")
    listed_tickers = load(spark, data_dir, "listed_tickers")
    return gold.score_landed_bars(
        bars, listed_tickers, f"{work_dir}/records", f"{work_dir}/scorecard"
    ).scorecard


DQ_SCORECARD_SQL = f"WITH {BAR_SCORECARD} SELECT * FROM scorecard"


def gold_daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's ticks against history to date, append them to gold, and aggregate by day and symbol."""
    ticks = load(spark, data_dir, "bronze_ticks")
    start_date, end_date = ticks.agg(
        utc_date(F.min("ingestion_timestamp")), utc_date(F.max("ingestion_timestamp"))
    ).first()
    records = gold.append_days(
        ticks, new_temp_path(spark, "gold-days"), start_date or AS_OF, end_date or AS_OF
    )
    return records.groupBy("load_date", "symbol").agg(
        F.count("*").alias("tick_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        *(
            F.max(name).alias(name)
            for name in ("history_count", "mean_price", "std_price")
        ),
    )


GOLD_DAILY_APPEND_SQL = f"""
WITH {PRICED_TICKS},
dated AS (SELECT *, {utc_day("ingestion_timestamp")} AS load_date FROM priced),
scored AS (
    SELECT *, count(*) OVER known AS history, avg(price) OVER known AS mean, {stddev_pop("price", "OVER known")} AS std
    FROM dated WINDOW known AS (PARTITION BY symbol ORDER BY load_date))
SELECT load_date, symbol, count(*) AS tick_count,
    {count_if(is_z_outlier("(price - mean) / nullif(std, 0)"))} AS anomaly_count,
    max(history) AS history_count, max(mean) AS mean_price, max(std) AS std_price
FROM scored GROUP BY ALL
"""


def ticks_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into daily OHLC bars per source, then write and return the bars."""
    return gold.build_daily_bars(
        load(spark, data_dir, "bronze_ticks"), new_temp_path(spark, "daily-bars")
    )


TICKS_TO_DAILY_BARS_SQL = f"""
WITH {PRICED_TICKS},
events AS (SELECT symbol, event_time, price, volume, source_system, min(tick_id) AS tick_id FROM priced GROUP BY ALL)
SELECT symbol AS ticker, {utc_day("event_time")} AS trade_date, source_system, {BAR_AGGREGATES}
FROM events GROUP BY ALL
"""


def csv_to_scorecard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw CSV lines through bronze, silver and gold, and return the scorecard."""
    return run_all(
        spark,
        build_run_config(
            spark, data_dir, "csv_lines", "bar_csv_lines", dashboard=False
        ),
    )


CSV_TO_SCORECARD_RUN_SQL = f"""
WITH {PARSED_LINES},
kept AS (
    SELECT * FROM parsed WHERE {IS_VALID_BAR}
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC, line_id DESC) = 1),
flagged AS (
    SELECT *, {is_z_outlier(z_score("close_price", BY_TICKER))} OR {is_iqr_outlier("close_price", BY_TICKER)}
        OR {is_z_outlier(z_score("volume", BY_TICKER))} OR {is_iqr_outlier("volume", BY_TICKER)} AS is_anomaly
    FROM kept)
SELECT trade_date AS report_date, ticker, source_system, {SCORECARD_COUNTS} FROM flagged GROUP BY ALL
"""


def messages_to_scorecard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the message stream through bronze, silver and gold, and return the scorecard."""
    return run_all(
        spark,
        build_run_config(spark, data_dir, "messages", "hub_messages", dashboard=False),
    )


MESSAGES_TO_SCORECARD_RUN_SQL = f"""
WITH {DECODED_MESSAGES},
events AS (SELECT DISTINCT symbol, event_time, price, volume, source_system FROM decoded WHERE {IS_VALID_TICK}),
flagged AS (SELECT *, {is_z_outlier(z_score("price", BY_SYMBOL))} AS is_anomaly FROM events)
SELECT {utc_day("event_time")} AS report_date, symbol AS ticker, source_system, {SCORECARD_COUNTS}
FROM flagged GROUP BY ALL
"""
