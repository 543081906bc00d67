"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by `version_columns`. Null keys are treated as equal.

    Spark plans the row number filter as a window group limit on both sides of the shuffle, so each task sends
    one row per key regardless of duplicates. End `version_columns` with an ID to break ties deterministically.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, version_columns))
    return (
        df.withColumn("_place", F.row_number().over(newest_first))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )
