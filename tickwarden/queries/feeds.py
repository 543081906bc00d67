"""Feed health queries: sequence gaps, latency, drift, symbol coverage and unknown tickers."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.operators import feeds, tickers
from tickwarden.queries.shared_sql import (
    DECODED_MESSAGES,
    MESSAGE_STATUS,
    count_if,
    utc_day,
)
from tickwarden.sources import messages
from tickwarden.sources.dataset import load


def hub_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each shard's sequence numbers, which indicate lost messages."""
    return feeds.find_sequence_gaps(load(spark, data_dir, "hub_messages"))


HUB_SEQUENCE_GAPS_SQL = """
WITH seen AS (SELECT shard_id, sequence_number, min(enqueued_time) AS seen_at FROM hub_messages GROUP BY ALL)
SELECT shard_id, lag(sequence_number) OVER in_shard + 1 AS first_missing, sequence_number - 1 AS last_missing,
    sequence_number - first_missing AS missing_count, lag(seen_at) OVER in_shard AS before_time, seen_at AS after_time
FROM seen WINDOW in_shard AS (PARTITION BY shard_id ORDER BY sequence_number) QUALIFY missing_count > 0
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks ingested late, out of order or before their event time, per day and source."""
    return feeds.compute_timeliness(load(spark, data_dir, "bronze_ticks"))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH timed AS (
    SELECT *, (epoch_us(ingestion_timestamp) - epoch_us(event_time)) / 1e6 AS delay,
        max(event_time) OVER (PARTITION BY symbol, source_system ORDER BY epoch_us(ingestion_timestamp)
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM bronze_ticks WHERE symbol IS NOT NULL AND event_time IS NOT NULL)
SELECT {utc_day("ingestion_timestamp")} AS ingestion_date, source_system, count(*) AS tick_count,
    {count_if("delay > 300")} AS late_count, {count_if("delay < 0")} AS early_count,
    {count_if("newest > event_time")} AS out_of_order_count, max(delay) AS max_lag_seconds
FROM timed GROUP BY ALL
"""


def off_session_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks with an event time outside trading hours, per day and source."""
    return feeds.count_off_hours_ticks(
        load(spark, data_dir, "bronze_ticks"), load(spark, data_dir, "trading_days")
    )


OFF_SESSION_TICKS_SQL = f"""
WITH dated AS (SELECT *, {utc_day("event_time")} AS trade_date FROM bronze_ticks WHERE event_time IS NOT NULL)
SELECT trade_date, source_system, count(*) AS tick_count, count(*) - count(opens_at) AS no_session_count,
    {count_if("event_time < opens_at")} AS before_open_count, {count_if("event_time > closes_at")} AS after_close_count
FROM dated LEFT JOIN trading_days USING (trade_date) GROUP BY ALL
"""


def message_repeat_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broker redeliveries and producer resends per day and source."""
    return feeds.count_duplicate_messages(
        messages.decode(load(spark, data_dir, "hub_messages"))
    )


MESSAGE_REPEAT_CAUSES_SQL = f"""
WITH {DECODED_MESSAGES},
judged AS (SELECT *, {MESSAGE_STATUS} = 'accepted' AS is_event FROM decoded),
dated AS (
    SELECT *, if(is_event, min(enqueued_time) OVER same_event, enqueued_time) AS first_enqueued FROM judged
    WINDOW same_event AS (PARTITION BY is_event, symbol, event_time, price, volume, source_system))
SELECT {utc_day("first_enqueued")} AS enqueued_date, source_system,
    count(DISTINCT (symbol, event_time, price, volume)) FILTER (is_event) AS event_count,
    count(DISTINCT message_id) FILTER (is_event) - event_count AS resent_count,
    count(*) - count(DISTINCT message_id) AS redelivered_count
FROM dated GROUP BY 1, 2
"""


def source_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source names in ticks and bars that are spelling variants of a more common name."""
    ticks, bars = (
        load(spark, data_dir, table).select("source_system")
        for table in ("bronze_ticks", "bronze_bars")
    )
    return feeds.find_source_name_variants(ticks.union(bars))


SOURCE_NAME_VARIANTS_SQL = """
SELECT source_system, count(*) AS row_count,
    first(source_system) OVER (PARTITION BY lower(trim(source_system, ' ')) ORDER BY count(*) DESC, source_system DESC)
        AS usual_spelling
FROM (SELECT source_system FROM bronze_ticks UNION ALL SELECT source_system FROM bronze_bars)
GROUP BY source_system QUALIFY source_system <> usual_spelling
"""


def source_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each source's tick volume distribution to detect unit changes."""
    return feeds.compute_volume_drift(load(spark, data_dir, "bronze_ticks"))


SOURCE_VOLUME_DRIFT_SQL = f"""
WITH weekly AS (
    SELECT source_system, date_trunc('week', {utc_day("ingestion_timestamp")})::DATE AS monday, volume
    FROM bronze_ticks WHERE isfinite(volume)),
paired AS (
    SELECT source_system, monday AS week_start, volume, 1 AS this_week, 0 AS last_week FROM weekly
    UNION ALL SELECT source_system, monday + 7, volume, 0, 1 FROM weekly),
shares AS (
    SELECT *, sum(this_week) OVER up_to / sum(this_week) OVER whole
        - sum(last_week) OVER up_to / sum(last_week) OVER whole AS difference
    FROM paired
    WINDOW whole AS (PARTITION BY source_system, week_start),
        up_to AS (PARTITION BY source_system, week_start ORDER BY volume))
SELECT source_system, week_start, sum(this_week)::BIGINT AS tick_count, sum(last_week)::BIGINT AS previous_count,
    max(abs(difference)) AS ks_statistic
FROM shares GROUP BY ALL HAVING tick_count > 0 AND previous_count > 0
"""


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail event-to-ingestion latency per day and source."""
    return feeds.compute_latency_percentiles(load(spark, data_dir, "bronze_ticks"))


def approx_symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's distinct symbol count per day and over the trailing week."""
    return feeds.estimate_symbol_coverage(load(spark, data_dir, "bronze_ticks"))


def heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 1% of all ticks."""
    return feeds.heavy_symbols(load(spark, data_dir, "bronze_ticks"))


HEAVY_SYMBOLS_SQL = """
SELECT symbol, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_ticks
FROM bronze_ticks WHERE symbol IS NOT NULL GROUP BY symbol QUALIFY 100 * estimated_count >= total_ticks
"""


def unknown_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted symbols in ticks or bars, with their counts and first and last ingestion times."""
    ticks = load(spark, data_dir, "bronze_ticks")
    bars = load(spark, data_dir, "bronze_bars")
    return tickers.unknown_tickers(ticks, bars, load(spark, data_dir, "listed_tickers"))


UNKNOWN_TICKERS_SQL = """
SELECT ticker, count(tick_id) AS tick_count, count(bar_id) AS bar_count,
    min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM (SELECT symbol AS ticker, tick_id, ingestion_timestamp FROM bronze_ticks
      UNION ALL BY NAME SELECT ticker, bar_id, ingestion_timestamp FROM bronze_bars)
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM listed_tickers) GROUP BY ticker
"""


def ticker_correction_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest listed ticker for each unknown ticker in the bronze bars."""
    return tickers.suggest_corrections(
        load(spark, data_dir, "bronze_bars"), load(spark, data_dir, "listed_tickers")
    )


TICKER_CORRECTION_SUGGESTIONS_SQL = """
WITH known AS (SELECT DISTINCT ticker AS listed FROM listed_tickers),
unlisted AS (
    SELECT ticker, count(*) AS bar_count,
        translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS cleaned
    FROM bronze_bars WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT listed FROM known) GROUP BY ticker),
compared AS (
    SELECT *, unnest(range(greatest(length(cleaned), length(listed)) + 1)) AS same
    FROM unlisted JOIN known ON abs(length(cleaned) - length(listed)) <= 1),
candidates AS (
    SELECT DISTINCT ticker, listed, (listed <> cleaned)::INT AS distance FROM compared
    WHERE left(cleaned, same) = left(listed, same)
        AND substr(cleaned, same + 1 + (length(cleaned) >= length(listed))::INT)
            = substr(listed, same + 1 + (length(listed) >= length(cleaned))::INT))
SELECT ticker, bar_count, count(listed) AS candidate_count, first(listed ORDER BY distance, listed) AS suggestion,
    min(distance) AS edit_distance
FROM unlisted LEFT JOIN candidates USING (ticker) GROUP BY ALL
"""
