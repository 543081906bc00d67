"""Incremental table updates that apply each micro-batch exactly once, regardless of event-time order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.session import checkpoint_with_metrics
from tickwarden.sources import tables

# Holds the name of the batch that last updated a row, as returned by `streams.get_batch_name`.
LAST_BATCH_COLUMN = "last_batch"


def merge_partial_aggregates(
    partials_df: DataFrame,
    path: str,
    partition_by: str,
    batch_name: str,
    merge_exprs: Sequence[Column],
    **derived_columns: Column
) -> None:
    """Merge a batch's partial aggregates into a table with one row per key, rewriting only the affected partitions.

    `merge_exprs` holds one aggregate per value column, aliased to that column's name; all other columns form the key.
    `derived_columns` are computed from the merged result. Rewrites are atomic, so if any existing row is tagged with
    this batch, the whole batch has already been applied.
    """
    spark = partials_df.sparkSession
    tables.recover_rewrite(spark, path)
    keys = partials_df.drop(*partials_df.agg(*merge_exprs).columns).columns
    tagged_df = partials_df.withColumn(LAST_BATCH_COLUMN, F.lit(batch_name))
    partials_df, metrics = checkpoint_with_metrics(
        tagged_df, touched=tables.collect_partition_values(partition_by)
    )
    existing_df = tables.read_partitions(
        spark, path, partials_df.schema, partition_by, metrics["touched"]
    )
    if metrics["touched"] and not contains_batch(existing_df, batch_name):
        last_batch = F.max_by(
            LAST_BATCH_COLUMN, F.col(LAST_BATCH_COLUMN) == batch_name
        ).alias(LAST_BATCH_COLUMN)
        tables.rewrite(
            existing_df.union(partials_df)
            .groupBy(*keys)
            .agg(*merge_exprs, last_batch)
            .withColumns(derived_columns),
            path,
            partition_by,
        )


def contains_batch(df: DataFrame, batch_name: str) -> bool:
    """Return whether `df` includes the batch. Raise on another stream's rows, which could double-count the input."""
    stream_id = batch_name.rpartition("-")[0]
    matched_row = (
        df.filter(
            (F.col(LAST_BATCH_COLUMN) == batch_name)
            | ~F.col(LAST_BATCH_COLUMN).startswith(stream_id)
        )
        .select(LAST_BATCH_COLUMN)
        .first()
    )
    if matched_row and matched_row[LAST_BATCH_COLUMN] != batch_name:
        raise ValueError(
            "the table was filled under another progress log; resume from that, or name a new table"
        )
    return bool(matched_row)


def overwrite_batch_partition(df: DataFrame, path: str, batch_name: str) -> None:
    """Write `df` to a per-batch partition, which is overwritten if the batch is retried."""
    tables.replace_partitions(
        df.withColumn("stream_batch", F.lit(batch_name)),
        path,
        "stream_batch",
        gather=False,
    )
