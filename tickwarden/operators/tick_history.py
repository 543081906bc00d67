"""Point-in-time anomaly detectors that score each tick using only earlier data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.config import Z_THRESHOLD
from tickwarden.functions.clock import utc_date
from tickwarden.functions.evaluation import evaluate_once
from tickwarden.functions.moments import Moments
from tickwarden.functions.numeric import is_positive
from tickwarden.functions.outliers import reaches_threshold, z_score
from tickwarden.operators.dedup import keep_latest
from tickwarden.operators.joins import lookup_join, materialize_with_size
from tickwarden.operators.ordering import SLICE_COLUMN, UNSLICED, Ordering, before

SYMBOL_MOMENTS = schemas.schema(
    symbol=schemas.TEXT,
    size=schemas.INTEGER,
    mean=schemas.NUMBER,
    squares=schemas.NUMBER,
)
# Ticks from previous batches are treated as a single slice that sorts before all others.
_HISTORY_SLICE = UNSLICED - 1


def compute_price_moments(ticks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mergeable price moments (`size`, `mean` and `squares`), grouped by symbol and the `by` columns."""
    return ticks.groupBy("symbol", *by).agg(*Moments.of_group("price").columns())


def with_prior_moments(moments_df: DataFrame, sort_column: str) -> DataFrame:
    """Add the merged moments of all preceding rows as `before_*`. Expects few rows (days or slices) per symbol."""
    window = Window.partitionBy("symbol").orderBy(sort_column)
    current = Moments.stored()
    # Sum the means as offsets from the first mean, which is exact when all prices are equal.
    anchored_df = moments_df.withColumn("_anchor", F.first("mean").over(window))
    prior_count = F.zeroifnull(F.sum("size").over(before(window)))
    offset_sum = F.sum(current.size * (current.mean - F.col("_anchor"))).over(
        before(window)
    )
    prior = Moments(
        prior_count,
        F.col("_anchor") + F.zeroifnull(F.try_divide(offset_sum, prior_count)),
        F.lit(0.0),
    )
    squares_increment = Moments.stored("before_").merge(current).squares
    return anchored_df.select(
        *moments_df.columns, *prior.columns("before_")
    ).withColumn(
        "before_squares", F.zeroifnull(F.sum(squares_increment).over(before(window)))
    )


def compute_cumulative_baselines(
    daily_moments: DataFrame, date_column: str
) -> DataFrame:
    """Compute each symbol's cumulative count, mean and standard deviation up to and including each day."""
    history = Moments.stored("before_").merge(Moments.stored())
    return with_prior_moments(daily_moments, date_column).select(
        "symbol",
        date_column,
        history.size.alias("history_count"),
        history.mean.alias("mean_price"),
        history.std.alias("std_price"),
    )


def find_running_anomalies(
    ticks: DataFrame,
    state_df: DataFrame,
    threshold: float = Z_THRESHOLD,
    min_history: int = 20,
) -> tuple[DataFrame, DataFrame]:
    """Score each tick against all previously ingested ticks for its symbol.

    `state_df` holds the moments of previous batches (`SYMBOL_MOMENTS`). Returns the anomalous ticks and the
    updated state to pass in with the next batch.
    """
    ordering = Ordering(["symbol"], schemas.TICK_ORDER_COLUMNS)
    sliced_df = ordering.cut_hot(
        ticks.select("tick_id", "symbol", "price", "ingestion_timestamp")
    )
    slice_moments = compute_price_moments(sliced_df, [SLICE_COLUMN]).unionByName(
        state_df.withColumn(SLICE_COLUMN, F.lit(_HISTORY_SLICE))
    )
    slice_moments = materialize_with_size(
        with_prior_moments(slice_moments, SLICE_COLUMN)
    )

    prior_moments = slice_moments._replace(
        table=slice_moments.table.filter(F.col("before_size") > 0).drop(
            *Moments._fields
        )
    )
    local_moments = Moments.of_frame("price", before(ordering.in_slice))
    history = Moments.stored("before_").merge(Moments.stored("near_"))
    anomalies = (
        lookup_join(
            sliced_df.select("*", *local_moments.columns("near_")),
            prior_moments,
            ["symbol", SLICE_COLUMN],
        )
        .withColumn(
            "_history",
            evaluate_once(F.struct(*history.columns(), history.std.alias("std"))),
        )
        .withColumn("history_count", F.col("_history.size"))
        .withColumn("z_score", z_score("price", "_history.mean", "_history.std"))
        .filter(
            (F.col("history_count") >= min_history)
            & reaches_threshold("z_score", threshold)
        )
        .select(
            "tick_id",
            "symbol",
            "price",
            "history_count",
            "z_score",
            "ingestion_timestamp",
        )
    )
    cumulative_moments = slice_moments.table.select(
        "symbol",
        SLICE_COLUMN,
        *Moments.stored("before_").merge(Moments.stored()).columns()
    )
    return anomalies, keep_latest(cumulative_moments, ["symbol"], [SLICE_COLUMN]).drop(
        SLICE_COLUMN
    )


def find_rolling_anomalies(
    ticks: DataFrame, threshold: float = Z_THRESHOLD, window_size: int = 20
) -> DataFrame:
    """Find z-score anomalies relative to the symbol's previous `window_size` ticks, ordered by event time."""
    ordering = Ordering(["symbol"], ["event_time", "tick_id"])
    sliced_df = ordering.cut_hot(
        ticks.select("tick_id", "symbol", "event_time", "price")
    )
    trailing_window = ordering.in_slice.rowsBetween(-window_size, -1)
    baseline_columns = {
        "baseline_mean": F.avg("price").over(trailing_window),
        "baseline_std": F.stddev_pop("price").over(trailing_window),
        "_is_full": F.row_number().over(ordering.in_slice) > window_size,
    }
    return (
        ordering.with_lead_in(sliced_df, window_size)
        .withColumns(baseline_columns)
        .withColumn("z_score", z_score("price", "baseline_mean", "baseline_std"))
        .filter(
            F.col("_is_full")
            & ~F.col("is_lead_in")
            & reaches_threshold("z_score", threshold)
        )
        .select(
            "tick_id", "symbol", "price", "baseline_mean", "baseline_std", "z_score"
        )
    )


def find_close_jumps(
    ticks: DataFrame, bars: DataFrame, threshold_pct: float = 20.0
) -> DataFrame:
    """Find ticks that deviate by more than `threshold_pct` from their symbol's latest close on an earlier day.

    The as-of join runs on one row per symbol and day, and only days whose minimum or maximum price breaches
    the threshold are joined back to the ticks.
    """

    def pct_change(price_column: str) -> Column:
        return (
            100
            * (F.col(price_column) - F.col("previous_close"))
            / F.col("previous_close")
        )

    dated_df = ticks.select(
        "tick_id", "symbol", "price", utc_date("event_time").alias("day")
    )
    daily_ranges = dated_df.groupBy("symbol", "day").agg(
        F.min("price").alias("lowest"), F.max("price").alias("highest")
    )
    closes = bars.filter(is_positive("close_price")).select(
        F.col("ticker").alias("symbol"),
        F.col("trade_date").alias("day"),
        F.struct(
            F.col("trade_date").alias("close_date"),
            F.col("close_price").alias("previous_close"),
        ).alias("close"),
    )
    # Ticks sort before the same day's close, which prevents look-ahead.
    as_of_window = Window.partitionBy("symbol").orderBy("day", F.isnotnull("close"))
    candidate_days = (
        daily_ranges.unionByName(closes, allowMissingColumns=True)
        .withColumn(
            "close", F.last("close", ignorenulls=True).over(before(as_of_window))
        )
        .select("symbol", "day", "lowest", "highest", "close.*")
        .filter(
            (pct_change("lowest") < -threshold_pct)
            | (pct_change("highest") > threshold_pct)
        )
        .drop("lowest", "highest")
    )
    return (
        lookup_join(dated_df, candidate_days, ["symbol", "day"], "inner")
        .withColumn("change_pct", pct_change("price"))
        .filter(F.abs("change_pct") > threshold_pct)
        .drop("day")
    )
