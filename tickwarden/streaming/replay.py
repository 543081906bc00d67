"""Replay a stored table as a stream, to backfill a streaming job or test one on historical data."""

import math
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.session import new_temp_path
from tickwarden.sources import tables

# Up to this many filtered scans are cheaper than shuffling, writing and re-reading the rows.
_MAX_SCANS = 4
_DELIVERY_COLUMN = "_delivery"


def replay(
    df: DataFrame,
    landing_path: str,
    timestamp_col: str,
    min_deliveries: int = 2,
    rows_per_delivery: int = 10**9,
) -> Iterator[str]:
    """Append `df` to a new `landing_path` in chunks ordered by `timestamp_col`, yielding the path after each one.

    Process all available files after each delivery. The job resumes from its checkpoint and reads it as one batch::

        for source in replay(ticks, landing_path, "ingestion_timestamp"):
            start_sla_monitor(spark, source, compliance_path, checkpoint_path, DRAIN).awaitTermination()

    Deliveries are time ranges with roughly equal row counts; rows with the same timestamp stay together. Ordering does
    not rely on file modification times, which writers cannot set on object stores. A few deliveries are filtered
    directly from `df`. For more, rows are first staged in one partition each, avoiding a full scan per delivery.
    """
    num_deliveries = max(min_deliveries, math.ceil(df.count() / rows_per_delivery))
    for delivery in _split_by_time(df, F.col(timestamp_col), num_deliveries):
        tables.append(delivery, landing_path)
        yield landing_path


def _split_by_time(
    df: DataFrame, timestamp: Column, num_splits: int
) -> list[DataFrame]:
    """Split `df` into at most `num_splits` time ranges, oldest first. Null timestamps go in the first range."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    boundary_micros = (
        df.agg(
            F.percentile_approx(F.unix_micros(timestamp), quantiles, 10 * num_splits)
        ).first()[0]
        if quantiles
        else None
    )
    if not boundary_micros:
        return [df]
    boundaries = [
        F.timestamp_micros(F.lit(micros)) for micros in sorted(set(boundary_micros))
    ]
    if len(boundaries) < _MAX_SCANS:
        inner_ranges = [
            (timestamp > start) & (timestamp <= end)
            for start, end in pairwise(boundaries)
        ]
        return [
            df.filter(condition)
            for condition in (
                timestamp.isNull() | (timestamp <= boundaries[0]),
                *inner_ranges,
                timestamp > boundaries[-1],
            )
        ]
    bucketed_df = df.withColumn(
        _DELIVERY_COLUMN, _get_bucket_index(timestamp, boundaries)
    )
    staged_df = tables.overwrite(
        bucketed_df, new_temp_path(df.sparkSession, "replay"), _DELIVERY_COLUMN
    )
    return [
        staged_df.filter(F.col(_DELIVERY_COLUMN) == i).drop(_DELIVERY_COLUMN)
        for i in range(len(boundaries) + 1)
    ]


def _get_bucket_index(
    timestamp: Column, boundaries: list[Column], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the ascending `boundaries` earlier than `timestamp`."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    upper_index = _get_bucket_index(
        timestamp, boundaries[middle + 1 :], offset + middle + 1
    )
    return F.when(timestamp > boundaries[middle], upper_index).otherwise(
        _get_bucket_index(timestamp, boundaries[:middle], offset)
    )
