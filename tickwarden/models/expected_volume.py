"""Regression model that predicts a bar's volume from its ticker's history and the day's price move."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.numeric import positive_or_null
from tickwarden.models.linear import LinearModel
from tickwarden.operators.bar_history import ticker_date_window
from tickwarden.operators.ordering import before
from tickwarden.session import checkpoint
from tickwarden.sources import tables

FEATURES = ("last_bar", "last_week", "last_month", "move", "usual_move", "day_range")
MIN_HISTORY = 5
# A volume is anomalous if it differs from the prediction by more than this factor in either direction.
ANOMALY_FACTOR = 3.0
# Larger returns are usually price errors and carry no additional signal about volume.
_MAX_LOG_RETURN = 0.15


def build_volume_features(curated: DataFrame) -> DataFrame:
    """Return `log_volume`, its mean over the ticker's prior bars (`level`), and features for bars with enough history.

    Volume features are centred on `level`, so a single model works for tickers of any size.
    """
    log_volume = F.col("log_volume")
    level = F.col("level")
    history_window = before(ticker_date_window())
    return (
        curated.filter(F.col("volume") > 0)
        .withColumns(
            {
                "log_volume": F.log("volume"),
                "move": _log_distance("close_price", "open_price"),
                "day_range": _log_distance("high_price", "low_price"),
            }
        )
        .select(
            "*",
            F.count("*").over(history_window).alias("history"),
            F.avg(log_volume).over(history_window).alias("level"),
            F.avg("move").over(history_window).alias("usual_move"),
            F.lag(log_volume).over(ticker_date_window()).alias("last_bar"),
            F.avg(log_volume)
            .over(ticker_date_window().rowsBetween(-5, -1))
            .alias("last_week"),
            F.avg(log_volume)
            .over(ticker_date_window().rowsBetween(-20, -1))
            .alias("last_month"),
        )
        .filter(F.col("history") >= MIN_HISTORY)
        .withColumns(
            {
                name: F.col(name) - level
                for name in ("last_bar", "last_week", "last_month")
            }
        )
        .select("ticker", "trade_date", "log_volume", "level", *FEATURES)
    )


def train(features: DataFrame) -> LinearModel:
    """Fit a ridge regression in one pass."""
    estimator = LinearRegression(solver="normal", regParam=0.001)
    return LinearModel.fit(
        estimator, features, FEATURES, F.col("log_volume") - F.col("level")
    )


def score(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add `predicted_log_volume` and `is_volume_anomaly`."""
    abs_error = F.abs(F.col("log_volume") - F.col("predicted_log_volume"))
    predictions = features.withColumn(
        "predicted_log_volume", F.col("level") + model.predict()
    )
    return predictions.withColumn(
        "is_volume_anomaly", abs_error > math.log(ANOMALY_FACTOR)
    )


def evaluate_rmse(scored: DataFrame) -> DataFrame:
    """Return a single row comparing the model's RMSE with a naive previous-bar baseline."""
    return scored.selectExpr(
        "count(*) AS bar_count",
        "sqrt(avg(pow(log_volume - predicted_log_volume, 2))) AS model_rmse",
        "sqrt(avg(pow(log_volume - level - last_bar, 2))) AS previous_bar_rmse",
    )


def train_and_score(
    curated: DataFrame, cutoff: date, model_path: str, quality_path: str
) -> DataFrame:
    """Train on bars before `cutoff` and score those on or after it."""
    features = checkpoint(build_volume_features(curated))
    is_before_cutoff = F.col("trade_date") < cutoff
    model = train(features.filter(is_before_cutoff))
    model.save(curated.sparkSession, model_path)
    scored = score(features.filter(~is_before_cutoff), model)
    tables.replace(evaluate_rmse(scored), quality_path)
    return scored.select(
        "ticker",
        "trade_date",
        "log_volume",
        "predicted_log_volume",
        "is_volume_anomaly",
    )


def _log_distance(left_col: str, right_col: str) -> Column:
    distance = F.abs(
        F.log(positive_or_null(left_col)) - F.log(positive_or_null(right_col))
    )
    return F.least(F.zeroifnull(distance), F.lit(_MAX_LOG_RETURN))
