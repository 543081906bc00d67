"""Outlier detectors for ticks and curated bars, beyond the plain z-score."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.config import IQR_MULTIPLIER
from tickwarden.models.bad_ticks import get_latest_labels
from tickwarden.operators import (
    bar_anomalies,
    bar_history,
    tick_anomalies,
    tick_history,
)
from tickwarden.operators.clipping import compute_clipped_baselines
from tickwarden.operators.column_checks import find_column_outliers
from tickwarden.operators.incidents import cluster_incidents
from tickwarden.queries.inputs import flagged_ticks, priced_ticks
from tickwarden.queries.shared_sql import (
    BY_SYMBOL,
    BY_TICKER,
    FLAGGED_TICKS,
    PRICED_TICKS,
    beyond_fences,
    is_z_outlier,
    finite,
    pct,
    snap_to_zero,
    stddev_pop,
    count_if,
    utc_day,
    z_score,
)
from tickwarden.sources.dataset import load

_WITH_QUARTILES = f"""{PRICED_TICKS},
placed AS (
    SELECT *, quantile_cont(price, 0.25) {BY_SYMBOL} AS q1, quantile_cont(price, 0.75) {BY_SYMBOL} AS q3,
        {z_score("price", BY_SYMBOL)} AS z
    FROM priced)"""


def iqr_price_outliers(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Find ticks priced outside their symbol's exact interquartile range (IQR) fences."""
    return tick_anomalies.find_iqr_outliers(priced_ticks(spark, data_dir), multiplier)


IQR_PRICE_OUTLIERS_SQL = f"""
WITH {_WITH_QUARTILES}
SELECT tick_id, symbol, price, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    if(price < q1, 'low', 'high') AS side
FROM placed WHERE {beyond_fences("price", "q1", "q3")}
"""


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's IQR fences and outliers using approximate quartiles (0.1% rank error)."""
    return tick_anomalies.compute_approx_fences(priced_ticks(spark, data_dir))


def detector_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of z-score and IQR flags across several thresholds, for threshold tuning."""
    return tick_anomalies.sweep_thresholds(priced_ticks(spark, data_dir))


DETECTOR_THRESHOLD_SWEEP_SQL = f"WITH {_WITH_QUARTILES} " + " UNION ALL ".join(
    f"""SELECT {threshold}::DOUBLE AS z_threshold, {multiplier}::DOUBLE AS iqr_multiplier,
        {count_if("by_z AND by_iqr")} AS both_count, {count_if("by_z AND NOT by_iqr")} AS z_only_count,
        {count_if("by_iqr AND NOT by_z")} AS iqr_only_count, {count_if("NOT (by_z OR by_iqr)")} AS neither_count
    FROM (SELECT coalesce(abs(z) >= {threshold} * (1 - 1e-12), false) AS by_z,
              {beyond_fences("price", "q1", "q3", multiplier)} AS by_iqr FROM placed)"""
    for threshold in ("2", "2.5", "3", "3.5", "4")
    for multiplier in ("1.5", "3")
)


def detector_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the z-score and IQR detectors on analyst-labelled ticks."""
    labels = get_latest_labels(load(spark, data_dir, "tick_reviews"))
    return tick_anomalies.evaluate_detectors(priced_ticks(spark, data_dir), labels)


DETECTOR_LABEL_AGREEMENT_SQL = f"""
WITH {_WITH_QUARTILES},
verdicts AS (
    SELECT tick_id, last(is_bad ORDER BY reviewed_at, review_id) AS bad FROM tick_reviews
    WHERE is_bad IS NOT NULL GROUP BY ALL),
tried AS (
    SELECT bad, unnest(['zscore', 'iqr']) AS detector,
        unnest([{is_z_outlier("z")}, {beyond_fences("price", "q1", "q3")}]) AS fired
    FROM placed JOIN verdicts USING (tick_id))
SELECT detector, count(*) AS labelled_count, {count_if("fired AND bad")} AS caught_count,
    {count_if("bad AND NOT fired")} AS missed_count, {count_if("fired AND NOT bad")} AS false_alarm_count,
    {pct("caught_count", count_if("fired"))} AS precision_pct, {pct("caught_count", count_if("bad"))} AS recall_pct
FROM tried GROUP BY detector
"""


def rolling_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find z-score outliers relative to the previous 20 ticks, so gradual drift and splits do not mask them."""
    return tick_history.find_rolling_anomalies(priced_ticks(spark, data_dir))


ROLLING_ZSCORE_ANOMALIES_SQL = f"""
WITH {PRICED_TICKS}
SELECT tick_id, symbol, price, avg(price) OVER recent AS baseline_mean,
    {stddev_pop("price", "OVER recent")} AS baseline_std, {z_score("price", "OVER recent")} AS z_score
FROM priced
WINDOW recent AS (PARTITION BY symbol ORDER BY event_time, tick_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND {is_z_outlier("z_score")}
"""


def previous_close_jumps(
    spark: SparkSession, data_dir: str, limit_pct: float = 20.0
) -> DataFrame:
    """Find ticks that deviate from their symbol's previous curated close by more than `limit_pct` percent."""
    return tick_history.find_close_jumps(
        priced_ticks(spark, data_dir), load(spark, data_dir, "silver_bars"), limit_pct
    )


PREVIOUS_CLOSE_JUMPS_SQL = f"""
WITH {PRICED_TICKS},
closes AS (SELECT ticker, trade_date, close_price FROM silver_bars WHERE isfinite(close_price) AND close_price > 0)
SELECT tick_id, symbol, price, trade_date AS close_date, close_price AS previous_close,
    100 * (price - close_price) / close_price AS change_pct
FROM priced ASOF JOIN closes ON symbol = ticker AND {utc_day("event_time")} > trade_date
WHERE abs(change_pct) > 20
"""


def sigma_clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price mean and standard deviation after iterative sigma clipping."""
    return compute_clipped_baselines(priced_ticks(spark, data_dir))


_CLIPPING_PASSES = ", ".join(
    f"""kept{iteration} AS (
    SELECT symbol, price, tick_count, rounds + bool_or(is_out) {BY_SYMBOL}::INT AS rounds
    FROM (SELECT *, {is_z_outlier(z_score("price", BY_SYMBOL))} AS is_out FROM kept{iteration - 1}) QUALIFY NOT is_out)"""
    for iteration in range(1, 11)
)
SIGMA_CLIPPED_BASELINES_SQL = f"""
WITH {PRICED_TICKS},
kept0 AS (SELECT symbol, price, count(*) {BY_SYMBOL} AS tick_count, 0 AS rounds FROM priced),
{_CLIPPING_PASSES}
SELECT symbol, tick_count, count(*) AS kept_count, rounds, avg(price) AS mean_price, {stddev_pop("price")} AS std_price
FROM kept10 GROUP BY ALL
"""


def anomaly_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster anomalous ticks into incidents when they share a symbol or source and are close in time."""
    return cluster_incidents(flagged_ticks(spark, data_dir).filter("is_anomaly"))


ANOMALY_INCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {FLAGGED_TICKS},
odd AS MATERIALIZED (SELECT *, epoch_us(event_time) AS micros FROM flagged WHERE is_anomaly),
links AS MATERIALIZED (
    SELECT a.tick_id AS one, b.tick_id AS other FROM odd a JOIN odd b USING (symbol)
    WHERE abs(a.micros - b.micros) <= 300e6
    UNION
    SELECT a.tick_id, b.tick_id FROM odd a JOIN odd b USING (source_system) WHERE abs(a.micros - b.micros) <= 5e6),
reached AS (
    SELECT one AS origin, one AS tick_id FROM links GROUP BY one HAVING one = min(other)
    UNION
    SELECT origin, other FROM reached JOIN links ON tick_id = one)
SELECT incident_id, count(*) AS tick_count, count(DISTINCT symbol) AS symbol_count,
    count(DISTINCT source_system) AS source_count, min(event_time) AS started_at, max(event_time) AS ended_at
FROM odd JOIN (SELECT tick_id, min(origin) AS incident_id FROM reached GROUP BY ALL) USING (tick_id) GROUP BY ALL
"""


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-bar rolling mean and standard deviation of each ticker's curated close and volume."""
    return bar_history.rolling_stats(load(spark, data_dir, "silver_bars"))


ROLLING_PRICE_STATS_SQL = f"""
SELECT ticker, trade_date, count(*) OVER recent AS frame_rows,
    avg({finite("close_price")}) OVER recent AS rolling_mean_close,
    {stddev_pop(finite("close_price"), "OVER recent")} AS rolling_std_close,
    avg(volume) OVER recent AS rolling_mean_volume, {stddev_pop("volume", "OVER recent")} AS rolling_std_volume
FROM silver_bars WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING)
"""


def robust_mad_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each ticker's curated closes using the median absolute deviation (MAD)."""
    return bar_anomalies.find_mad_outliers(load(spark, data_dir, "silver_bars"))


ROBUST_MAD_OUTLIERS_SQL = f"""
SELECT ticker, trade_date, close_price, count(*) {BY_TICKER} AS bar_count,
    median(close_price) {BY_TICKER} AS median_close, mad(close_price) {BY_TICKER} AS mad,
    0.6745 * (close_price - median_close) / nullif(mad, 0) AS robust_z
FROM silver_bars WHERE isfinite(close_price) QUALIFY abs(robust_z) > 3.5
"""


def ewma_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each curated close with EWMA control limits computed from its ticker's earlier closes."""
    return bar_history.compute_ewma_chart(load(spark, data_dir, "silver_bars"))


EWMA_CONTROL_CHART_SQL = """
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT ticker, trade_date, close_price, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS step
    FROM silver_bars WHERE isfinite(close_price)),
states AS (
    SELECT ticker, step + 1 AS step, close_price AS m, 0::DOUBLE AS v FROM bars WHERE step = 1
    UNION ALL
    SELECT ticker, step + 1, m + 0.25 * (close_price - m), 0.75 * (v + 0.25 * (close_price - m) * (close_price - m))
    FROM states JOIN bars USING (ticker, step))
SELECT ticker, trade_date, m AS expected_close, sqrt(v) AS expected_std,
    coalesce(step > 7 AND v > 0 AND abs(close_price - m) >= 3 * sqrt(v), false) AS is_anomaly
FROM bars LEFT JOIN states USING (ticker, step)
"""


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least three consecutive curated bars with the same close."""
    return bar_history.find_stale_price_runs(load(spark, data_dir, "silver_bars"))


STALE_PRICE_RUNS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
        - row_number() OVER (PARTITION BY ticker, close_price ORDER BY trade_date) AS run
    FROM silver_bars)
SELECT ticker, min(trade_date) AS run_start, max(trade_date) AS run_end, count(*) AS bar_count, close_price
FROM numbered WHERE isfinite(close_price) GROUP BY ticker, close_price, run HAVING count(*) >= 3
"""


def price_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated bars that start a sustained level shift in the close price, which may indicate a split."""
    return bar_history.find_level_shifts(load(spark, data_dir, "silver_bars"))


PRICE_LEVEL_SHIFTS_SQL = """
WITH framed AS (
    SELECT *, list(close_price) OVER around AS closes FROM silver_bars WHERE isfinite(close_price) AND close_price > 0
    WINDOW around AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING))
SELECT ticker, trade_date, closes[3] AS previous_close, close_price, closes[3] / close_price AS split_ratio
FROM framed WHERE len(closes) = 6
    AND (list_min(closes[:3]) >= 1.5 * list_max(closes[4:]) OR list_min(closes[4:]) >= 1.5 * list_max(closes[:3]))
"""


_COLUMN_CHECKS = (
    ("symbol", "price"),
    ("symbol", "volume"),
    ("source_system", "volume"),
)


def column_outlier_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that are price or volume outliers for their symbol, or volume outliers for their source."""
    return find_column_outliers(
        load(spark, data_dir, "bronze_ticks"), "tick_id", _COLUMN_CHECKS
    )


COLUMN_OUTLIER_CHECKS_SQL = " UNION ALL ".join(
    f"""(SELECT tick_id, '{key}' AS key_column, '{value}' AS value_column, {value} AS value,
        count(*) OVER alike AS group_count, {snap_to_zero(z_score(value, "OVER alike"))} AS z_score,
        quantile_cont({value}, 0.25) OVER alike AS q1, quantile_cont({value}, 0.75) OVER alike AS q3,
        coalesce(abs(z_score) >= 3 - 1e-9, false) AS is_z_outlier,
        greatest(q1 - {value}, {value} - q3) > 1.5 * (q3 - q1) + 1e-12 * (abs(q1) + abs(q3)) AS is_iqr_outlier
    FROM bronze_ticks WHERE isfinite({value})
    WINDOW alike AS (PARTITION BY {key}) QUALIFY is_z_outlier OR is_iqr_outlier)"""
    for key, value in _COLUMN_CHECKS
)
