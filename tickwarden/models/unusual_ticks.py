"""Unsupervised multivariate anomaly detection on tick price, volume, delay and source.

The model is a joint histogram over coarse bins, so it detects rare combinations of individually common
values, such as one feed's typical delay appearing on another feed. Fitting takes one aggregation, and the
model size depends on the number of sources rather than the number of ticks.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import mul

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tickwarden.functions.numeric import positive_or_null
from tickwarden.models.price_levels import with_deviations
from tickwarden.operators.feeds import lag_seconds
from tickwarden.operators.joins import SizedTable, lookup_join
from tickwarden.session import checkpoint

# Maps each numeric feature to its bin column. Invalid values go in the null bin.
BIN_COLUMNS = {"price": "price_bin", "volume": "volume_bin", "delay": "delay_bin"}
CELL_KEY = (*BIN_COLUMNS.values(), "source_system")
# Weight, in ticks, of the smoothing prior that assumes independent features.
_PRIOR_TICKS = 100


def bin_ticks(ticks: DataFrame, levels: SizedTable) -> DataFrame:
    """Assign each tick to a histogram cell. Bins widen geometrically, and the outermost bins are open-ended."""
    # A price is anomalous only if it is far from both reference levels; after a split it is near the weekly level.
    price_deviation = F.when(
        F.abs("off_week") < F.abs("off_level"), F.col("off_week")
    ).otherwise(F.col("off_level"))
    return with_deviations(ticks, levels).select(
        "tick_id",
        "symbol",
        "source_system",
        _geometric_bin(price_deviation, unit=0.1, growth=2, outermost=5).alias(
            "price_bin"
        ),
        _geometric_bin(
            positive_or_null("volume"), unit=1, growth=10, outermost=9
        ).alias("volume_bin"),
        _geometric_bin(lag_seconds(), unit=60, growth=5, outermost=6).alias(
            "delay_bin"
        ),
    )


def fit(binned: DataFrame) -> DataFrame:
    """Compute `surprise_bits`, `rarity` and `main_factor` for each histogram cell.

    `rarity` is the fraction of ticks with equal or higher surprisal. `main_factor` is the feature with the
    rarest value, or "combination" if the features are rarer together than that feature is alone.
    """
    cells = checkpoint(binned.groupBy(*CELL_KEY).count())
    tick_count = F.col("count")
    # The fixed number of bins bounds this collect. Sources are unbounded, so their frequencies stay on the cluster.
    counts = (
        cells.groupBy(*BIN_COLUMNS.values())
        .agg(F.sum(tick_count).alias("ticks"))
        .collect()
    )
    total = sum(row.ticks for row in counts) or 1
    marginals = {
        feature: _bin_frequency(column, counts, total)
        for feature, column in BIN_COLUMNS.items()
    }
    marginals["source"] = (
        F.sum(tick_count).over(Window.partitionBy("source_system")) / total
    )

    prior = reduce(mul, map(F.col, marginals))
    # Use a leave-one-out estimate so that single-tick cells are still ranked by their feature frequencies.
    likelihood = (tick_count - 1 + _PRIOR_TICKS * prior) / (total - 1 + _PRIOR_TICKS)
    factors = {
        **{feature: F.col(feature) for feature in marginals},
        "combination": tick_count / total / prior,
    }
    rarest = F.least(
        *(
            F.struct(share.alias("share"), F.lit(name).alias("name"))
            for name, share in factors.items()
        )
    )
    scored_cells = checkpoint(
        cells.withColumns(marginals).select(
            *CELL_KEY,
            tick_count,
            F.round(-F.log2(likelihood), 1).alias("surprise_bits"),
            rarest["name"].alias("main_factor"),
        )
    )
    return scored_cells.select(
        *CELL_KEY,
        "surprise_bits",
        _rarity(scored_cells, total).alias("rarity"),
        "main_factor",
    )


def score(
    binned: DataFrame, model: DataFrame, outlier_share: float = 0.02
) -> DataFrame:
    """Flag ticks whose rarity is at most `outlier_share`. Cells unseen during fitting have rarity 0."""
    return (
        lookup_join(binned, model, CELL_KEY)
        .fillna({"rarity": 0.0, "main_factor": "unseen"})
        .withColumn("is_outlier", F.col("rarity") <= outlier_share)
        .select(
            "tick_id",
            "symbol",
            "source_system",
            "surprise_bits",
            "rarity",
            "is_outlier",
            "main_factor",
        )
    )


def _geometric_bin(value: Column, unit: float, growth: float, outermost: int) -> Column:
    """Return a signed log-scale bin index: 0 within `unit` of zero, then one bin per factor of `growth`."""
    bin_index = F.ceil(
        F.log(float(growth), F.greatest(F.abs(value) / unit, F.lit(1.0)))
    )
    return (F.signum(value) * F.least(bin_index, F.lit(outermost))).cast("int")


def _bin_frequency(column: str, counts: Sequence[Row], total: int) -> Column:
    bin_counts = Counter()
    for row in counts:
        bin_counts[row[column]] += row.ticks
    null_count = bin_counts.pop(None, 0)
    return F.coalesce(_lookup_count(column, bin_counts), F.lit(null_count)) / total


def _rarity(scored_cells: DataFrame, total: int) -> Column:
    """Return the fraction of ticks with equal or higher surprisal.

    Surprisal is rounded to 0.1 bits, so the collected histogram has at most a few thousand rows.
    """
    histogram = dict(
        sorted(
            scored_cells.groupBy("surprise_bits").agg(F.sum("count")).collect(),
            reverse=True,
        )
    )
    return (
        _lookup_count(
            "surprise_bits",
            dict(zip(histogram, accumulate(histogram.values()), strict=True)),
        )
        / total
    )


def _lookup_count(column: str, counts: Mapping[float, int]) -> Column:
    pairs = ", ".join(f"double({key}), {count}" for key, count in counts.items())
    return F.expr(f"cast(map({pairs}) AS map<double, bigint>)[{column}]")
