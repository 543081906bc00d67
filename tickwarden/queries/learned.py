"""Queries that learn anomaly detectors, clusters and rules from the data. Each persists its model or results."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tickwarden.models import (
    bad_ticks,
    expected_volume,
    joint_outliers,
    quality_clusters,
    unusual_ticks,
)
from tickwarden.models.price_levels import compute_price_levels
from tickwarden.models.suggested_rules import propose_rules, backtest_rules
from tickwarden.queries import TRAINING_CUTOFF
from tickwarden.session import new_temp_path
from tickwarden.sources import tables
from tickwarden.sources.dataset import load


def bad_tick_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on labeled ticks before `cutoff` and predict the probability that each later tick is mispriced."""
    work_dir = new_temp_path(spark, "bad-ticks")
    ticks = load(spark, data_dir, "bronze_ticks")
    reviews = load(spark, data_dir, "tick_reviews")
    cutoff_timestamp = datetime.combine(cutoff, time(), UTC)
    return bad_ticks.train_and_score(
        ticks, reviews, cutoff_timestamp, f"{work_dir}/model", f"{work_dir}/quality"
    )


def expected_volume_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a volume model on bars before `cutoff` and flag later bars far from their predicted volume."""
    work_dir = new_temp_path(spark, "expected-volume")
    silver_bars = load(spark, data_dir, "silver_bars")
    return expected_volume.train_and_score(
        silver_bars, cutoff, f"{work_dir}/model", f"{work_dir}/quality"
    )


def joint_price_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each ticker's joint distribution of log return and log volume, and flag outliers in the bronze bars."""
    fitted = joint_outliers.fit(load(spark, data_dir, "silver_bars"))
    models = tables.overwrite(fitted, new_temp_path(spark, "joint-models"))
    return joint_outliers.score(load(spark, data_dir, "bronze_bars"), models)


_POINTS = """SELECT *, ln(close_price / open_price) AS x, ln(volume) AS y FROM {table}
    WHERE ticker IS NOT NULL AND isfinite(open_price) AND open_price > 0
        AND isfinite(close_price) AND close_price > 0 AND volume > 0"""
JOINT_PRICE_VOLUME_OUTLIERS_SQL = f"""
WITH models AS (
    SELECT ticker, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS c
    FROM ({_POINTS.format(table="silver_bars")}) GROUP BY ticker
    HAVING count(*) >= 20 AND vx > 1e-18 AND vy > 1e-18 AND c * c < 0.999 * vx * vy)
SELECT bar_id, ticker,
    (vy * (x - mx) ** 2 - 2 * c * (x - mx) * (y - my) + vx * (y - my) ** 2) / (vx * vy - c * c) AS distance_sq,
    coalesce(distance_sq > 13.8155, false) AS is_outlier
FROM ({_POINTS.format(table="bronze_bars")}) LEFT JOIN models USING (ticker)
"""


def ticker_quality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign listed tickers to four clusters by their rates of missing, duplicate and late bars."""
    bars = load(spark, data_dir, "bronze_bars")
    listed_tickers = load(spark, data_dir, "listed_tickers")
    assignments = quality_clusters.assign_clusters(
        quality_clusters.compute_issue_rates(bars, listed_tickers)
    )
    tables.replace(
        quality_clusters.describe_clusters(assignments),
        new_temp_path(spark, "cluster-report"),
    )
    return assignments


def unsupervised_tick_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's outlier score from price, volume, latency and source, with the reason for the score."""
    ticks = load(spark, data_dir, "bronze_ticks")
    binned = unusual_ticks.bin_ticks(ticks, compute_price_levels(ticks))
    return unusual_ticks.score(
        binned,
        tables.overwrite(unusual_ticks.fit(binned), new_temp_path(spark, "tick-model")),
    )


def suggested_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer data quality rules from the silver bars and count the bronze bars that violate each rule."""
    silver_bars = load(spark, data_dir, "silver_bars")
    backtest_results = backtest_rules(
        propose_rules(silver_bars), silver_bars, load(spark, data_dir, "bronze_bars")
    )
    return tables.overwrite(backtest_results, new_temp_path(spark, "suggested-rules"))
