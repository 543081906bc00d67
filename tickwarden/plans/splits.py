"""Adjust the curated history for stock splits, so that splits neither trigger nor mask anomalies."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.config import Z_THRESHOLD
from tickwarden.functions.numeric import is_positive
from tickwarden.functions.outliers import reaches_threshold, z_score
from tickwarden.operators.dedup import keep_latest
from tickwarden.operators.joins import lookup_join
from tickwarden.operators.tick_anomalies import compute_price_baselines
from tickwarden.session import cached
from tickwarden.sources import tables

# Dividing by a ratio adds floating-point error to a constant price. Treat a relative stddev this small as zero.
_NEGLIGIBLE_SPREAD = 1e-9


def restate_history(
    spark: SparkSession,
    silver_path: str,
    corporate_actions_path: str,
    adjusted_path: str,
    baselines_path: str,
    as_of: date,
    z_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Overwrite the split-adjusted bars and per-ticker baselines, and return the bars with their z-scores.

    Silver is never modified, so a rerun after new corporate actions starts from unadjusted prices.
    """
    bars = spark.read.schema(schemas.SILVER_BARS).parquet(silver_path)
    corporate_actions = spark.read.schema(schemas.CORPORATE_ACTIONS).parquet(
        corporate_actions_path
    )
    mean = F.col("mean_adj_close")
    std = F.col("std_adj_close")
    score = F.when(
        std > _NEGLIGIBLE_SPREAD * F.abs(mean), z_score("adj_close", mean, std)
    )
    with cached(
        adjust_for_splits(bars, get_effective_splits(corporate_actions, as_of))
    ) as adjusted:
        baselines = tables.overwrite(
            compute_price_baselines(adjusted, "ticker", "adj_close"), baselines_path
        )
        scored = lookup_join(adjusted, baselines, ["ticker"]).select(
            *adjusted.columns, score.alias("price_z")
        )
        return tables.overwrite(
            scored.withColumn("is_anomaly", reaches_threshold("price_z", z_threshold)),
            adjusted_path,
        )


def get_effective_splits(corporate_actions: DataFrame, as_of: date) -> DataFrame:
    """Return the latest notice per ticker and effective date up to `as_of`, if its ratio is finite and positive."""
    effective_actions = corporate_actions.filter(
        F.isnotnull("ticker") & (F.col("effective_date") <= as_of)
    )
    latest = keep_latest(
        effective_actions, ["ticker", "effective_date"], ["announced_at", "notice_id"]
    )
    return latest.filter(is_positive("split_ratio")).select(
        "ticker", "effective_date", "split_ratio"
    )


def adjust_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute each bar's `split_factor` (the product of all later split ratios) and adjusted prices and volume.

    A ticker has at most one split a day, so its splits fit in one small array, which avoids join fan-out.
    """

    def apply_split(factor: Column, split: Column) -> Column:
        return F.when(
            split.effective_date > F.col("trade_date"), factor * split.split_ratio
        ).otherwise(factor)

    sorted_splits = F.sort_array(
        F.collect_list(F.struct("effective_date", "split_ratio"))
    ).alias("splits")
    bars_with_factor = lookup_join(
        bars, splits.groupBy("ticker").agg(sorted_splits), ["ticker"]
    ).withColumn(
        "split_factor",
        F.coalesce(F.aggregate("splits", F.lit(1.0), apply_split), F.lit(1.0)),
    )
    adjusted_prices = (
        F.try_divide(name, "split_factor").alias(f"adj_{name.removesuffix('_price')}")
        for name in schemas.PRICE_COLUMNS
    )
    adjusted_volume = (F.col("volume") * F.col("split_factor")).alias("adj_volume")
    return bars_with_factor.select(
        *schemas.BAR_KEY_COLUMNS, "split_factor", *adjusted_prices, adjusted_volume
    )
