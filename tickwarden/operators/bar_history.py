"""Time series checks on each ticker's curated bars.

Curated bars have one row per ticker and day, so window partition size is bounded by the number of days
regardless of trading volume. More data only adds more partitions.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwarden.config import Z_THRESHOLD
from tickwarden.functions.numeric import finite_or_null, is_true, is_finite, is_positive
from tickwarden.operators.ordering import before


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def rolling_stats(curated: DataFrame, window_size: int = 7) -> DataFrame:
    """Compute the trailing mean and population standard deviation of close and volume, including the current bar."""
    frame = ticker_date_window().rowsBetween(1 - window_size, Window.currentRow)
    statistics = [
        agg_func(value).over(frame).alias(f"rolling_{statistic}_{name}")
        for name, value in (
            ("close", finite_or_null("close_price")),
            ("volume", F.col("volume")),
        )
        for statistic, agg_func in (("mean", F.avg), ("std", F.stddev_pop))
    ]
    return curated.select(
        "ticker",
        "trade_date",
        F.count("*").over(frame).alias("frame_rows"),
        *statistics,
    )


def find_stale_price_runs(curated: DataFrame, min_bars: int = 3) -> DataFrame:
    """Find runs of consecutive bars with the same finite close, which outlier checks would miss."""
    close = F.col("close_price")
    is_run_start = ~is_true(close == F.lag(close).over(ticker_date_window()))
    return (
        curated.select(
            "ticker", "trade_date", finite_or_null("close_price").alias("close_price")
        )
        .withColumn("run_start", F.when(is_run_start, F.col("trade_date")))
        .withColumn("run_start", F.max("run_start").over(ticker_date_window()))
        .filter(close.isNotNull())
        .groupBy("ticker", "run_start")
        .agg(
            F.max("trade_date").alias("run_end"),
            F.count("*").alias("bar_count"),
            F.max(close).alias("close_price"),
        )
        .filter(F.col("bar_count") >= min_bars)
    )


def find_level_shifts(
    curated: DataFrame, window_size: int = 3, min_ratio: float = 1.5
) -> DataFrame:
    """Find bars that start a sustained shift in close price, such as a split, ignoring transient spikes.

    All `window_size` closes starting at that bar must be at least a factor of `min_ratio` above, or below, all
    `window_size` preceding closes. Baselines that span a shift misclassify one of the two levels as outliers.
    """
    preceding = ticker_date_window().rowsBetween(-window_size, -1)
    following = ticker_date_window().rowsBetween(0, window_size - 1)
    close = F.col("close_price")

    def exceeds_by_ratio(upper: WindowSpec, lower: WindowSpec) -> Column:
        return F.min(close).over(upper) >= F.max(close).over(lower) * min_ratio

    has_full_windows = (
        F.count("*").over(preceding) + F.count("*").over(following) == 2 * window_size
    )
    return (
        curated.filter(is_positive(close))
        .withColumn("previous_close", F.lag(close).over(ticker_date_window()))
        .withColumn(
            "_shifts",
            has_full_windows
            & (
                exceeds_by_ratio(preceding, following)
                | exceeds_by_ratio(following, preceding)
            ),
        )
        .filter("_shifts")
        .select(
            "ticker",
            "trade_date",
            "previous_close",
            close,
            (F.col("previous_close") / close).alias("split_ratio"),
        )
    )


def find_calendar_gaps(curated: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find runs of missing trading days between each ticker's first and last bar."""
    calendar = trading_days.agg(F.sort_array(F.collect_set("trade_date"))).scalar()
    date_ranges = curated.groupBy("ticker").agg(
        F.collect_set("trade_date").alias("present"),
        F.min("trade_date").alias("first_bar"),
        F.max("trade_date").alias("last_bar"),
    )
    expected = F.filter(
        "calendar", lambda day: day.between(F.col("first_bar"), F.col("last_bar"))
    )
    missing = (
        date_ranges.withColumn("calendar", calendar)
        .withColumn("expected", expected)
        .select(
            "ticker",
            "expected",
            F.posexplode(F.array_except("expected", "present")).alias("nth", "day"),
        )
    )
    # Gaps and islands: a day's calendar index minus its index among the missing days is constant within a gap.
    gap_id = F.array_position("expected", F.col("day")) - F.col("nth")
    return (
        missing.groupBy("ticker", gap_id.alias("_gap"))
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").alias("missing_days"),
        )
        .drop("_gap")
    )


def compute_ewma_chart(
    curated: DataFrame,
    smoothing: float = 0.25,
    threshold: float = Z_THRESHOLD,
    warm_up: int = 7,
) -> DataFrame:
    """Compute an EWMA control chart of close prices and flag bars outside the control limits.

    With `d` the deviation of a close from the previous mean, the standard updates are `mean += smoothing * d`
    and `variance = (1 - smoothing) * (variance + smoothing * d * d)`. Unrolled, `d` is an exponentially decayed
    sum of price changes and the variance is a decayed sum of `d * d`, so window functions can compute both.
    """
    if not 0 < smoothing < 1:
        raise ValueError("smoothing must lie strictly between 0 and 1")
    decay = 1 - smoothing
    close = F.col("close_price")
    deviation = F.col("_distance")
    bars = curated.filter(is_finite(close)).select(
        "ticker",
        "trade_date",
        close,
        (F.row_number().over(ticker_date_window()) - 1).alias("_earlier"),
        F.zeroifnull(close - F.lag(close).over(ticker_date_window())).alias("_change"),
    )
    bars = _with_decayed_sum(bars, "_distance", F.col("_change"), decay)
    bars = _with_decayed_sum(
        bars, "_variance", decay * smoothing * deviation * deviation, decay
    )
    expected = {
        "expected_close": F.lag(close - decay * deviation).over(ticker_date_window()),
        "expected_std": F.sqrt(F.lag("_variance").over(ticker_date_window())),
    }
    std = F.col("expected_std")
    is_anomaly = is_true(
        (F.col("_earlier") >= warm_up)
        & (std > 0)
        & (F.abs(deviation) >= threshold * std)
    )
    return bars.withColumns(expected).select(
        "ticker", "trade_date", *expected, is_anomaly.alias("is_anomaly")
    )


def _with_decayed_sum(
    bars: DataFrame, name: str, value: Column, decay: float
) -> DataFrame:
    """Add the column `name` as `sum[t] = value[t] + decay * sum[t - 1]`, where `t` is the `_earlier` column.

    This is a running sum of `value / decay ** t`, rescaled. To avoid overflow, the sum restarts in blocks
    long enough that the weight of anything more than one block back has decayed below 1e-40.
    """
    block_size = math.ceil(-40 / math.log10(decay))
    row_index = F.col("_earlier")
    offset = row_index % block_size
    block_window = Window.partitionBy("ticker", row_index - offset).orderBy(
        "trade_date"
    )
    block_sum = F.sum(value * F.pow(decay, -offset)).over(block_window) * F.pow(
        decay, offset
    )
    block_end = F.when(
        (offset == block_size - 1) & (F.col(name) != 0), F.struct(name, "_earlier")
    )
    carryover = F.col("_carried")[name] * F.pow(
        decay, row_index - F.col("_carried._earlier")
    )
    return (
        bars.withColumn(name, block_sum)
        .withColumn(
            "_carried",
            F.last(block_end, ignorenulls=True).over(before(ticker_date_window())),
        )
        .withColumn(name, F.col(name) + F.zeroifnull(carryover))
        .drop("_carried")
    )
