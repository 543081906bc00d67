"""Linear model trained with MLlib, persisted as a single-row table and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.session import checkpoint_with_metrics
from tickwarden.sources import tables


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        df: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
    ) -> Self:
        """Fit `estimator` on `df`. If `df` is empty, the intercept and all weights are 0."""
        feature_vector = array_to_vector(F.array(*feature_cols))
        training_df = df.select(
            feature_vector.alias("features"), label.cast("double").alias("label")
        )
        training_df, metrics = checkpoint_with_metrics(training_df, count=F.count("*"))
        if not metrics["count"]:
            return cls(0.0, dict.fromkeys(feature_cols, 0.0))
        model = estimator.fit(training_df)
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        weights = spark.read.parquet(path).first().asDict()
        return cls(weights.pop("intercept"), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        coefficients = {"intercept": self.intercept, **self.weights}
        model_df = spark.range(1, numPartitions=1).select(
            *(F.lit(value).alias(name) for name, value in coefficients.items())
        )
        tables.replace(model_df, path)

    def predict(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
