"""Data quality metrics: completeness, validity, duplicates, and a combined score.

Each metric is a single aggregation, regardless of how many columns or rules it covers.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.config import ScoreWeights
from tickwarden.functions.clock import utc_date
from tickwarden.functions.numeric import exact_percent, is_missing, percent
from tickwarden.operators.rules import (
    TICK_RULES,
    IS_VALID_COLUMN,
    TickerList,
    evaluate_row_rules,
    with_valid_ticker_flag,
)

DAY_AND_SOURCE = ("ingestion_date", "source_system")


def with_ingestion_date(df: DataFrame) -> DataFrame:
    """Add each row's UTC ingestion date."""
    return df.withColumn("ingestion_date", utc_date("ingestion_timestamp"))


def dq_score(
    validated_df: DataFrame, group_by: Sequence[Column | str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute the total count, valid count, valid percentage (0 if empty) and `extra_aggs` per group."""
    aggs = {
        "total_records": F.count("*"),
        "valid_records": F.count_if(IS_VALID_COLUMN),
        **extra_aggs,
    }
    totals = validated_df.groupBy(*group_by).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return totals.withColumn(
        "dq_score", F.zeroifnull(percent("valid_records", "total_records"))
    )


def count_valid_ticks(
    ticks: DataFrame, ticker_list: TickerList, group_by: Sequence[str]
) -> DataFrame:
    """Count `total_records` and `valid_records` per group, pre-aggregating by symbol before the ticker lookup."""
    symbol_counts = dq_score(
        evaluate_row_rules(ticks, TICK_RULES), [*group_by, "symbol"]
    )
    valid_count = F.zeroifnull(
        F.sum(F.when(F.col("is_valid_ticker"), F.col("valid_records")))
    )
    aggs = F.sum("total_records").alias("total_records"), valid_count.alias(
        "valid_records"
    )
    return (
        with_valid_ticker_flag(symbol_counts, "symbol", ticker_list, summed=True)
        .groupBy(*group_by)
        .agg(*aggs)
    )


def quarantine_rate(
    validated_df: DataFrame, group_by: Sequence[Column | str]
) -> DataFrame:
    """Compute the count and percentage of rows in each group that do not pass validation."""
    return (
        dq_score(validated_df, group_by)
        .withColumn(
            "quarantined_count", F.col("total_records") - F.col("valid_records")
        )
        .withColumn(
            "quarantine_rate_pct", percent("quarantined_count", "total_records")
        )
        .drop("valid_records", "dq_score")
    )


def validity(validated_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count valid, invalid and undecided (due to missing values) rows per group, and compute the valid percentage."""
    return validated_df.groupBy(*group_by).agg(
        F.count_if(IS_VALID_COLUMN).alias("valid_count"),
        F.count_if(~F.col(IS_VALID_COLUMN)).alias("invalid_count"),
        F.count_if(F.isnull(IS_VALID_COLUMN)).alias("undecided_count"),
        percent(F.count_if(IS_VALID_COLUMN), F.count("*")).alias("validity_score"),
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build an aggregate expression with `column_name`, `null_count` (including NaN) and `null_pct` per column."""

    def build_null_stats(name: str) -> Column:
        null_count = F.count_if(is_missing(df, name))
        null_pct = percent(null_count, F.count("*"))
        return F.struct(
            F.lit(name).alias("column_name"),
            null_count.alias("null_count"),
            null_pct.alias("null_pct"),
        )

    return F.when(F.count("*") > 0, F.array(*map(build_null_stats, columns)))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return `null_counts` as one row per column (all columns by default). Empty input returns no rows."""
    return df.agg(null_counts(df, columns or df.columns).alias("_profile")).select(
        F.inline("_profile")
    )


def completeness(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compute the percentage of populated values in `columns` per group, with counts of complete and empty rows."""
    populated_count = _non_missing_count(df, columns)
    return df.groupBy(*group_by).agg(
        F.count("*").alias("total_records"),
        F.count_if(populated_count == len(columns)).alias("complete_records"),
        F.count_if(populated_count == 0).alias("empty_records"),
        percent(F.sum(populated_count), F.count("*") * len(columns)).alias(
            "completeness_score"
        ),
    )


def duplicate_rate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count and percentage of rows beyond the first per key. Null matches null, and NaN matches NaN."""
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            F.zeroifnull(F.sum("count")).alias("total_records"),
            F.count("*").alias("distinct_keys"),
        )
        .withColumn("duplicate_count", F.col("total_records") - F.col("distinct_keys"))
        .withColumn("duplicate_rate_pct", percent("duplicate_count", "total_records"))
    )


def compute_weighted_score(
    flagged_bars: DataFrame, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Compute the four quality metrics and their weighted mean per source from validated, anomaly-flagged bars."""
    key_counts = flagged_bars.groupBy("source_system", *schemas.BAR_KEY_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.sum(_non_missing_count(flagged_bars, schemas.BAR_VALUE_COLUMNS)).alias(
            "filled"
        ),
        F.count_if(IS_VALID_COLUMN).alias("valid"),
        F.count_if("is_anomaly").alias("anomalous"),
    )
    row_count = F.sum("rows")
    metrics = key_counts.groupBy("source_system").agg(
        exact_percent(
            F.sum("filled"), row_count * len(schemas.BAR_VALUE_COLUMNS)
        ).alias("completeness_score"),
        exact_percent(F.sum("valid"), row_count).alias("validity_score"),
        F.zeroifnull(exact_percent(F.sum("anomalous"), F.sum("valid"))).alias(
            "anomaly_rate_pct"
        ),
        exact_percent(row_count - F.count("*"), row_count).alias("duplicate_rate_pct"),
    )
    weighted_sum = (
        weights.completeness * F.col("completeness_score")
        + weights.validity * F.col("validity_score")
        + weights.anomalies * (100 - F.col("anomaly_rate_pct"))
        + weights.duplicates * (100 - F.col("duplicate_rate_pct"))
    )
    return metrics.withColumn("overall_score", weighted_sum / weights.total)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a `label_col` column that holds each one's key in `dfs`."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()),
    )


def _non_missing_count(df: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(add, ((~is_missing(df, name)).cast("int") for name in columns))
