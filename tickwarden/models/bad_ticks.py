"""Classifier for mispriced ticks, trained on analyst reviews."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.models.linear import LinearModel
from tickwarden.models.price_levels import compute_price_levels, with_deviations
from tickwarden.operators.dedup import keep_latest
from tickwarden.operators.joins import SizedTable, lookup_join, materialize_with_size
from tickwarden.operators.ordering import before
from tickwarden.session import checkpoint, run_concurrently
from tickwarden.sources import tables

# Deviations are capped because a price that is off by 100x is no more likely to be an error than one off by 2x.
FEATURES = {
    "from_level": "least(abs(off_level), 0.7)",
    "from_week": "least(abs(off_week), 0.7)",
    "log_from_level": "ln(1 + least(abs(off_level), 0.7) / 0.02)",
    "log_from_week": "ln(1 + least(abs(off_week), 0.7) / 0.02)",
    "in_spreads": "ln(1 + abs(off_level) / (level_spread + 0.02))",
    "unsteady_symbol": "least(level_spread, 0.7)",
    "thin_history": "1 / (level_ticks + 1)",
}
_INPUT_COLUMNS = ("off_level", "off_week", "level_spread", "level_ticks")


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each tick's `label` from its latest review with a non-null `is_bad`."""
    latest_reviews = keep_latest(
        reviews.filter(F.isnotnull("is_bad")), ["tick_id"], ["reviewed_at", "review_id"]
    )
    return latest_reviews.select("tick_id", F.col("is_bad").alias("label"))


def train(labelled_ticks: DataFrame, levels: SizedTable) -> LinearModel:
    """Fit a logistic regression on ticks with a `label` column."""
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    return LinearModel.fit(
        estimator,
        _with_features(labelled_ticks, levels),
        list(FEATURES),
        F.col("label"),
    )


def score(ticks: DataFrame, levels: SizedTable, model: LinearModel) -> DataFrame:
    """Add `bad_probability` to every tick. Ticks without a valid price are treated as having zero deviation."""
    probability = 1 / (1 + F.exp(-model.predict()))
    return _with_features(ticks, levels).select(
        *ticks.columns, probability.alias("bad_probability")
    )


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Return a single row with the number of labelled ticks per class and the ROC AUC."""
    # Rounding to four decimals limits the unpartitioned window to 10,001 rows.
    score_bins = (
        scored.filter(F.isnotnull("label"))
        .groupBy(F.round("bad_probability", 4).alias("step"))
        .agg(
            F.count_if("label").alias("bad"), F.count_if(~F.col("label")).alias("good")
        )
    )
    negatives_below = (
        F.zeroifnull(F.sum("good").over(before(Window.orderBy("step"))))
        + F.col("good") / 2
    )
    return score_bins.withColumn("outranked", negatives_below).agg(
        F.zeroifnull(F.sum("bad")).alias("bad_count"),
        F.zeroifnull(F.sum("good")).alias("good_count"),
        F.expr("try_divide(sum(bad * outranked), double(sum(bad)) * sum(good))").alias(
            "roc_auc"
        ),
    )


def train_and_score(
    ticks: DataFrame,
    reviews: DataFrame,
    cutoff: datetime,
    model_path: str,
    quality_path: str,
) -> DataFrame:
    """Train on ticks ingested before `cutoff` and score the rest. Holdout labels are used only for evaluation."""
    spark = ticks.sparkSession
    levels, labels = run_concurrently(
        spark,
        lambda: compute_price_levels(ticks),
        lambda: materialize_with_size(get_latest_labels(reviews)),
    )
    ticks = ticks.select(
        "tick_id", "symbol", "event_time", "price", "ingestion_timestamp"
    )
    is_before_cutoff = F.col("ingestion_timestamp") < cutoff

    model = train(
        lookup_join(ticks.filter(is_before_cutoff), labels, ["tick_id"], "inner"),
        levels,
    )
    holdout = lookup_join(ticks.filter(~is_before_cutoff), labels, ["tick_id"])
    scored = checkpoint(
        score(holdout, levels, model).select("tick_id", "label", "bad_probability")
    )
    metrics = evaluate_auc(scored)
    run_concurrently(
        spark,
        lambda: model.save(spark, model_path),
        lambda: tables.replace(metrics, quality_path),
    )
    return scored


def _with_features(ticks: DataFrame, levels: SizedTable) -> DataFrame:
    imputed = with_deviations(ticks, levels).fillna(0, list(_INPUT_COLUMNS))
    return imputed.withColumns(
        {name: F.expr(expression) for name, expression in FEATURES.items()}
    )
