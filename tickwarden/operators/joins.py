"""Skew-aware join and grouping utilities for large tables."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tickwarden.schemas import ROW_ID_COLUMNS
from tickwarden.session import checkpoint_with_metrics

ROWS_PER_TASK_SETTING = "spark.tickwarden.rowsPerTask"

# Several groups can hash to the same shuffle partition, so each should fill only a fraction of one.
_BUCKETS_PER_PARTITION = 4
# Each salt costs only one replicated lookup row, so hot keys can be split even more finely.
_SALTS_PER_BUCKET = 4
# Expected sample size for the smallest hot key, which gives a size estimate within about 10%.
_SAMPLES_PER_HOT_KEY = 100
_BYTES_PER_FIELD = 8
# Spark's broadcast threshold assumes compressed files, so measured sizes may exceed it by this factor.
_COMPRESSION_ALLOWANCE = 4
# Minimum number of bytes Spark assigns to a file scan task.
_BYTES_PER_SCAN_TASK = 4 * 2**20


class SizedTable(NamedTuple):
    """A checkpointed DataFrame of scalar columns, with its row and byte counts."""

    table: DataFrame
    row_count: int
    byte_count: int


def materialize_with_size(df: DataFrame, among: Column | None = None) -> SizedTable:
    """Checkpoint `df` and count its rows and bytes in one pass. If `among` is given, count only matching rows."""
    var_length_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    fixed_bytes = F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("long")
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in var_length_cols), fixed_bytes
    )
    counted_bytes = row_bytes if among is None else F.when(among, row_bytes)
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, row_count=F.count(counted_bytes), byte_count=F.sum(counted_bytes)
    )
    return SizedTable(checkpointed_df, metrics["row_count"], metrics["byte_count"] or 0)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "left",
    size: str | None = None,
) -> DataFrame:
    """Null-safe join `df` to `lookup`, which must have at most one row per join key.

    Lookup tables (ticker lists, per-symbol statistics) grow with the data, so their size is checked
    against `spark.sql.autoBroadcastJoinThreshold`. A table that fits is broadcast to avoid shuffling
    `df`. Otherwise both sides are shuffled, with hot keys salted across several tasks.
    `how` is "left", "inner", "semi" or "anti"; the last two allow duplicate lookup keys. If `lookup` has a column
    of per-key row counts, pass its name as `size` to detect hot keys without another pass over `df`.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    if not isinstance(lookup, SizedTable):
        if estimate_size_bytes(lookup) <= threshold:
            return null_safe_join(df, F.broadcast(lookup), keys, how)
        # Optimizer estimates ignore filters and aggregations, so measure the result before ruling out a broadcast.
        lookup = materialize_with_size(
            lookup.select(*keys).distinct() if how in ("semi", "anti") else lookup
        )
    if lookup.byte_count <= threshold * _COMPRESSION_ALLOWANCE:
        return null_safe_join(df, F.broadcast(lookup.table), keys, how)
    # If each lookup partition is within the same limit, a shuffle hash join avoids sorting `df`.
    can_hash_join = (
        lookup.byte_count
        <= threshold * _COMPRESSION_ALLOWANCE * _get_shuffle_partitions(df.sparkSession)
    )
    hot_keys = (
        _hot_keys_from_counts(lookup.table, keys, size)
        if size
        else find_hot_keys(df, keys)
    )
    return _salted_join(
        df,
        lookup.table,
        keys,
        hot_keys,
        how,
        "shuffle_hash" if can_hash_join else "merge",
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal. The result keeps the key columns of `left`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count at or below which a group is not worth splitting."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "50000"))


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets needed to balance rows across shuffle partitions."""
    return _BUCKETS_PER_PARTITION * _get_shuffle_partitions(spark)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with their salt counts in `_ways`, or None if there are none.

    There are always fewer hot keys than `get_bucket_count`, so the result is safe to broadcast. Sizes are sampled,
    as in Spark's range partitioning: the estimates affect only partitioning, never correctness.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / get_rows_per_task(df.sparkSession))
    key_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_size"))
    )
    return _hot_keys_from_counts(key_counts, keys, "_size", fraction)


def apply_by_group_size(
    df: DataFrame,
    key: str,
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `small` to groups whose exact row count is at most `get_rows_per_task`, and `large` to the rest."""
    key_counts = df.groupBy(key).count()
    large_keys = materialize_with_size(
        key_counts.filter(F.col("count") > get_rows_per_task(df.sparkSession)).select(
            key
        )
    )
    if not large_keys.row_count:
        return small(df)
    return small(lookup_join(df, large_keys, [key], "anti")).unionByName(
        large(lookup_join(df, large_keys, [key], "semi"))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are already parallel."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) > parallelism * _BYTES_PER_SCAN_TASK:
        return df
    return df.repartition(parallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is based on its input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], size: str, fraction: float = 1.0
) -> DataFrame | None:
    """Find hot keys (see `find_hot_keys`) from per-key row counts over a `fraction` of the table."""
    spark = counts.sparkSession
    counts, metrics = checkpoint_with_metrics(
        counts.select(*keys, size), total=F.sum(size), largest=F.max(size)
    )
    bucket_size = max(
        (metrics["total"] or 0) / get_bucket_count(spark),
        get_rows_per_task(spark) * fraction,
    )
    if (metrics["largest"] or 0) <= bucket_size:
        return None
    salt_count = F.ceil(F.col(size) / bucket_size * _SALTS_PER_BUCKET)
    return counts.filter(F.col(size) > bucket_size).select(
        *keys, salt_count.alias("_ways")
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str,
    strategy: str,
) -> DataFrame:
    """Join with each hot key split across `_ways` salts and its lookup row replicated for each salt."""
    if hot_keys is None:
        return null_safe_join(df, lookup.hint(strategy), keys, how)
    left, right = (
        null_safe_join(side, F.broadcast(hot_keys), keys, "left").fillna({"_ways": 1})
        for side in (df, lookup)
    )
    # Salt with a hash rather than a random number so task retries send each row to the same partition.
    # Rows without an ID may be exact duplicates, distinguishable only by their partition ID.
    hash_cols = [name for name in ROW_ID_COLUMNS if name in df.columns] or [
        *df.columns,
        F.spark_partition_id(),
    ]
    left = left.withColumn("_salt", F.pmod(F.xxhash64(*hash_cols), "_ways"))
    right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    )
    return null_safe_join(
        left.drop("_ways"), right.drop("_ways").hint(strategy), [*keys, "_salt"], how
    ).drop("_salt")
