"""Reproducible random sampling for manual audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.ordering import SLICE_COLUMN, Ordering


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample `size` IDs from each stratum, or all IDs if the stratum has fewer.

    The IDs with the lowest seeded hashes are selected, so the result is independent of row order and
    a larger sample is a superset of a smaller one.
    """
    sort_columns = ["_lot", id_column]
    hashed_df = df.select(
        *strata, id_column, F.xxhash64(F.lit(seed), id_column).alias("_lot")
    )
    if size <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark applies the window group limit within each task before the shuffle.
        ranked_df = hashed_df.withColumn(
            "sample_no",
            F.row_number().over(Window.partitionBy(*strata).orderBy(*sort_columns)),
        )
    else:
        ordering = Ordering(strata, sort_columns)
        running_counts = ordering.scan(
            ordering.cut(hashed_df), _ahead=ordering.sum_before(F.lit(1))
        )
        ranked_df = running_counts.withColumn("sample_no", F.col("_ahead") + 1).drop(
            SLICE_COLUMN
        )
    sample_df = ranked_df.filter(F.col("sample_no") <= size).select(
        *strata, F.col("sample_no").cast("int"), id_column
    )
    return null_safe_join(
        sample_df,
        df.groupBy(*strata).agg(F.count("*").alias("stratum_size")),
        strata,
        "inner",
    )
