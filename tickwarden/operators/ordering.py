"""Window functions for groups that are too large for one task.

`Window.partitionBy(symbol)` sends all rows of a symbol to one task, and fixed time buckets only move
the skew to the busiest bucket. This module range-partitions the ordered rows into slices of roughly
equal size, regardless of their distribution. Windows are evaluated within each slice, then combined
with small summaries of the neighbouring slices to give an exact result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwarden.operators.joins import find_hot_keys, null_safe_join, get_bucket_count
from tickwarden.session import checkpoint

SLICE_COLUMN = "_slice"
# Sentinel slice ID for groups that are not split. Actual slice IDs start at 0.
UNSLICED = -1


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed into per-slice and cross-slice steps."""

    in_slice: Column
    slice_summary: Column
    across_slices: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by `keys` and sorted by `order`. Together, these must uniquely identify a row."""

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame, num_slices: int | None = None) -> DataFrame:
        """Range-partition `df` and assign slice IDs. Checkpoint the result, as range bounds are non-deterministic."""
        columns = [*self.keys, *self.order]
        partitioned_df = (
            df.repartitionByRange(num_slices, *columns)
            if num_slices
            else df.repartitionByRange(*columns)
        )
        return checkpoint(
            partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
        )

    def cut_hot(self, df: DataFrame) -> DataFrame:
        """Apply `cut` to hot keys only, avoiding a shuffle for the remaining groups."""
        unsliced_df = df.withColumn(SLICE_COLUMN, F.lit(UNSLICED))
        hot_keys = find_hot_keys(df, self.keys)
        if hot_keys is None:
            return unsliced_df
        sliced_df = self.cut(
            null_safe_join(df, F.broadcast(hot_keys), self.keys, "semi"),
            get_bucket_count(df.sparkSession),
        )
        return null_safe_join(
            unsliced_df, F.broadcast(hot_keys), self.keys, "anti"
        ).unionByName(sliced_df)

    @property
    def in_slice(self) -> WindowSpec:
        """Window over a group's ordered rows within one slice."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    @property
    def of_slices(self) -> WindowSpec:
        """Window over a group's slice summaries, ordered by slice ID."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def sum_before(self, value: Column | str) -> SlicedWindowFunction:
        """Return the running sum over the group's preceding rows, or 0 for its first row."""
        return SlicedWindowFunction(
            F.sum(value).over(before(self.in_slice)),
            F.sum(value),
            lambda summary: F.sum(summary).over(before(self.of_slices)),
            lambda local_sum, offset: F.zeroifnull(local_sum) + F.zeroifnull(offset),
        )

    def max_before(self, value: Column | str) -> SlicedWindowFunction:
        """Return the running maximum over the group's preceding rows."""
        return SlicedWindowFunction(
            F.max(value).over(before(self.in_slice)),
            F.max(value),
            lambda summary: F.max(summary).over(before(self.of_slices)),
            F.greatest,
        )

    def previous(self, value: Column | str) -> SlicedWindowFunction:
        """Return the previous row's `value` (lag). `value` must not be null."""
        return SlicedWindowFunction(
            F.lag(value).over(self.in_slice),
            F.max_by(value, F.struct(*self.order)),
            lambda summary: F.lag(summary).over(self.of_slices),
            F.coalesce,
        )

    def following(self, value: Column | str) -> SlicedWindowFunction:
        """Return the next row's `value` (lead). `value` must not be null."""
        return SlicedWindowFunction(
            F.lead(value).over(self.in_slice),
            F.min_by(value, F.struct(*self.order)),
            lambda summary: F.lead(summary).over(self.of_slices),
            F.coalesce,
        )

    def scan(self, sliced_df: DataFrame, **scans: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function in `scans` to a DataFrame sliced by `cut` or `cut_hot`."""
        aggs = [fn.slice_summary.alias(name) for name, fn in scans.items()]
        summaries = (
            sliced_df.filter(F.col(SLICE_COLUMN) != UNSLICED)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*aggs)
        )
        slice_count = F.count("*").over(Window.partitionBy(*self.keys))
        cross_slice_cols = [
            fn.across_slices(name).alias(f"_far_{name}") for name, fn in scans.items()
        ]
        # Safe to broadcast: each range boundary splits at most one group, so there are at most two rows per slice.
        cross_slice_df = summaries.select(
            *self.keys, SLICE_COLUMN, *cross_slice_cols, slice_count.alias("_slices")
        ).filter("_slices > 1")
        result_cols = [
            fn.combine(fn.in_slice, F.col(f"_far_{name}")).alias(name)
            for name, fn in scans.items()
        ]
        joined_df = null_safe_join(
            sliced_df, F.broadcast(cross_slice_df), [*self.keys, SLICE_COLUMN], "left"
        )
        return joined_df.select(*sliced_df.columns, *result_cols)

    def with_lead_in(self, sliced_df: DataFrame, lookback: int) -> DataFrame:
        """Copy the preceding `lookback` rows into each slice, flagged with `is_lead_in`.

        A frame over `in_slice` with at most `lookback` preceding rows is then exact for the unflagged rows.
        """
        value_cols = [
            name
            for name in sliced_df.columns
            if name not in (*self.keys, *self.order, SLICE_COLUMN)
        ]
        desc_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(F.desc, self.order)
        )
        tails = (
            sliced_df.filter(F.col(SLICE_COLUMN) != UNSLICED)
            .withColumn("_from_end", F.row_number().over(desc_window))
            .filter(F.col("_from_end") <= lookback)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(F.collect_list(F.struct(*self.order, *value_cols)).alias("_tail"))
        )
        # A slice may contain only one row of the group, so up to `lookback` slices can contribute.
        preceding_rows = F.flatten(
            F.collect_list("_tail").over(self.of_slices.rowsBetween(-lookback, -1))
        )
        lead_in_df = (
            tails.select(
                *self.keys,
                SLICE_COLUMN,
                F.slice(F.sort_array(preceding_rows, asc=False), 1, lookback).alias(
                    "_rows"
                ),
            )
            .select(*self.keys, SLICE_COLUMN, F.inline("_rows"))
            .withColumn("is_lead_in", F.lit(True))
        )
        return sliced_df.withColumn("is_lead_in", F.lit(False)).unionByName(lead_in_df)
