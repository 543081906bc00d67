"""K-means clustering of tickers by their data quality issues."""

from functools import reduce
from operator import or_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import utc_date
from tickwarden.functions.numeric import is_missing
from tickwarden.schemas import BAR_KEY_COLUMNS, PRICE_COLUMNS
from tickwarden.session import checkpoint_with_metrics

FEATURES = ("missing_share", "repeat_share", "late_share")


def compute_issue_rates(bars: DataFrame, listed_tickers: DataFrame) -> DataFrame:
    """Compute each listed ticker's rates of incomplete bars, duplicate bars and bars ingested more than a day late."""
    has_missing_value = reduce(
        or_,
        (is_missing(bars, name) for name in ("trade_date", "volume", *PRICE_COLUMNS)),
    )
    is_late = F.datediff(utc_date("ingestion_timestamp"), "trade_date") > 1
    return (
        bars.groupBy(*BAR_KEY_COLUMNS)
        .agg(
            F.count("*").alias("bars"),
            F.count_if(has_missing_value).alias("missing"),
            F.count_if(is_late).alias("late"),
        )
        .groupBy("ticker")
        .agg(
            F.expr("sum(missing) / sum(bars)").alias("missing_share"),
            F.expr("sum(bars - 1) / sum(bars)").alias("repeat_share"),
            F.expr("sum(late) / sum(bars)").alias("late_share"),
        )
        .join(listed_tickers.select("ticker").distinct(), "ticker", "semi")
    )


def assign_clusters(
    issue_rates: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means `cluster_id` to each ticker."""
    issue_rates, metrics = checkpoint_with_metrics(issue_rates, count=F.count("*"))
    if not metrics["count"]:
        return issue_rates.withColumn("cluster_id", F.lit(0))
    features_df = issue_rates.withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=1e-4, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def describe_clusters(assignments: DataFrame) -> DataFrame:
    """Return the ticker count and mean issue rates for each cluster."""
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("ticker_count"),
        *(F.avg(name).alias(name) for name in FEATURES)
    )
