"""Z-score and IQR outlier checks for arbitrary numeric columns and grouping keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.config import IQR_MULTIPLIER, Z_THRESHOLD
from tickwarden.functions.numeric import is_true, is_finite
from tickwarden.functions.outliers import (
    NEGLIGIBLE_SCORE,
    TOLERANCE,
    iqr_fences,
    population_stddev,
    z_score,
)
from tickwarden.operators.joins import lookup_join
from tickwarden.operators.quantiles import QUARTILES, compute_exact_quartiles


def find_column_outliers(
    df: DataFrame,
    id_column: str,
    checks: Sequence[tuple[str, str]],
    z_threshold: float = Z_THRESHOLD,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return z-score or IQR outliers, one row per input row and check. A check is a (key column, value column) pair.

    Checks are independent. Each uses all finite values, including zero and negatives, and treats null keys as one
    group. An IQR fence can be zero here, so the rounding tolerance is scaled by the quartiles.
    """
    if not checks:
        raise ValueError("name at least one key and value column")
    value, (lower, upper) = F.col("value"), iqr_fences(*QUARTILES, multiplier)
    tolerance = TOLERANCE * (F.abs("q1") + F.abs("q3"))
    flags = {
        "is_z_outlier": is_true(F.abs("z_score") >= z_threshold - NEGLIGIBLE_SCORE),
        "is_iqr_outlier": (value < lower - tolerance) | (value > upper + tolerance),
    }

    def find_outliers(key_column: str, value_column: str) -> DataFrame:
        values = df.filter(is_finite(value_column)).select(
            id_column,
            F.col(key_column).alias("_key"),
            F.col(value_column).cast("double").alias("value"),
        )
        statistics = compute_exact_quartiles(
            values, "_key", "value", _mean=F.avg(value), _std=population_stddev(value)
        )
        check_labels = F.lit(key_column).alias("key_column"), F.lit(value_column).alias(
            "value_column"
        )
        return (
            lookup_join(values, statistics, ["_key"], "inner", size="group_count")
            .withColumn("z_score", z_score(value, "_mean", "_std"))
            .withColumns(flags)
            .filter(" OR ".join(flags))
            .select(
                id_column,
                *check_labels,
                value,
                "group_count",
                "z_score",
                *QUARTILES,
                *flags
            )
        )

    return reduce(
        DataFrame.union, (find_outliers(*check) for check in dict.fromkeys(checks))
    )
