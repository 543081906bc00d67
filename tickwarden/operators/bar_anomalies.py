"""Detect anomalies by comparing each bar with its ticker's full history."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.config import Z_THRESHOLD
from tickwarden.functions.numeric import finite_or_null, is_true, is_finite
from tickwarden.functions.outliers import (
    iqr_fences,
    is_outside,
    reaches_threshold,
    population_stddev,
    z_score,
)
from tickwarden.operators.joins import lookup_join
from tickwarden.operators.quantiles import QUARTILES
from tickwarden.operators.rules import (
    BAR_RULES,
    IS_VALID_COLUMN,
    TickerList,
    evaluate_row_rules,
    filter_valid,
    with_valid_ticker_flag,
)

MEASURES = {"price": "close_price", "volume": "volume"}
# Converts a deviation in MAD units to a modified z-score (Iglewicz and Hoaglin, 1993).
MAD_TO_Z = 0.6745


def flag_bar_anomalies(
    bars: DataFrame,
    z_threshold: float = Z_THRESHOLD,
    iqr_multiplier: float | None = None,
    among: Column | None = None,
    listed: TickerList | None = None,
) -> DataFrame:
    """Add `price_z`, `volume_z`, a flag per measure, `is_anomaly` and an `anomaly_reason` listing the triggered checks.

    The z-score checks scale to any number of bars per ticker. `iqr_multiplier` enables the IQR checks; pass
    it only for deduplicated bars (at most one per ticker and day), because exact quartiles are computed in
    memory. Rows that don't match `among` are excluded from the baselines and are never flagged.

    Passing `listed` adds `is_valid_ticker` and restricts flags to valid tickers. The ticker list is joined to
    the baselines, so the bars still need only one lookup join.
    """
    is_eligible = F.lit(True) if among is None else among
    values = {
        f"_{measure}": F.when(is_eligible, finite_or_null(F.col(name).cast("double")))
        for measure, name in MEASURES.items()
    }
    bars_with_measures = bars.withColumns(values)

    statistics, scores, checks = [], {}, {}
    for measure, value in zip(MEASURES, values, strict=True):
        mean, std, quartiles = (
            f"{value}_mean",
            f"{value}_std",
            [f"{value}_{name}" for name in QUARTILES],
        )
        statistics += [F.avg(value).alias(mean), population_stddev(value).alias(std)]
        scores[f"{measure}_z"] = z_score(value, mean, std)
        checks[f"{measure}_zscore"] = reaches_threshold(f"{measure}_z", z_threshold)
        if iqr_multiplier is not None:
            percentiles = F.percentile(value, list(QUARTILES.values()))
            statistics += [
                percentiles[index].alias(quartile)
                for index, quartile in enumerate(quartiles)
            ]
            checks[f"{measure}_iqr"] = is_outside(
                value, *iqr_fences(*quartiles, iqr_multiplier)
            )

    def any_triggered(prefix: str = "") -> Column:
        return reduce(
            or_, (F.col(check) for check in checks if check.startswith(prefix))
        )

    flags = {
        f"is_{measure}_anomaly": any_triggered(measure) for measure in MEASURES
    } | {"is_anomaly": any_triggered()}
    reason = F.when(
        F.col("is_anomaly"),
        F.concat_ws(",", *(F.when(F.col(check), check) for check in checks)),
    )
    baselines = bars_with_measures.groupBy("ticker").agg(
        F.count("*").alias("_bars"), *statistics
    )
    columns = bars.columns
    if listed is not None:
        baselines = with_valid_ticker_flag(baselines, "ticker", listed, summed=True)
        columns = [*columns, "is_valid_ticker"]
        checks = {
            name: condition & is_true("is_valid_ticker")
            for name, condition in checks.items()
        }
    return (
        lookup_join(bars_with_measures, baselines, ["ticker"], size="_bars")
        .withColumns(scores)
        .withColumns(checks)
        .withColumns(flags)
        .select(*columns, *scores, *flags, reason.alias("anomaly_reason"))
    )


def flag_valid_bars(
    bars: DataFrame, listed: TickerList, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the bars that pass the business rules, including duplicates, with z-score flags."""
    flagged = flag_bar_anomalies(
        filter_valid(evaluate_row_rules(bars, BAR_RULES)), z_threshold, listed=listed
    )
    return flagged.filter("is_valid_ticker").drop("is_valid_ticker")


def validate_and_flag_bars(
    bars: DataFrame, listed: TickerList, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return every landed bar with its validation result, plus z-score flags for valid bars."""
    flagged = flag_bar_anomalies(
        evaluate_row_rules(bars, BAR_RULES),
        z_threshold,
        among=F.col(IS_VALID_COLUMN),
        listed=listed,
    )
    return flagged.withColumn(
        IS_VALID_COLUMN, F.col(IS_VALID_COLUMN) & F.col("is_valid_ticker")
    )


def count_flag_combinations(flagged: DataFrame) -> DataFrame:
    """Count each ticker's bars flagged for price only, volume only, both or neither."""
    price_flag = F.col("is_price_anomaly")
    volume_flag = F.col("is_volume_anomaly")
    return flagged.groupBy("ticker").agg(
        F.count_if(price_flag & volume_flag).alias("both_count"),
        F.count_if(price_flag & ~volume_flag).alias("price_only_count"),
        F.count_if(~price_flag & volume_flag).alias("volume_only_count"),
        F.count_if(~price_flag & ~volume_flag).alias("neither_count"),
    )


def find_mad_outliers(curated: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find close price outliers per ticker using the median absolute deviation (MAD).

    An outlier can't inflate the MAD, so the check works on histories too short for a z-score to
    reach 3. Curated bars have one row per ticker and day, which bounds the window size.
    """
    ticker_window = Window.partitionBy("ticker")
    deviation = F.col("close_price") - F.col("median_close")
    return (
        curated.filter(is_finite("close_price"))
        .select("ticker", "trade_date", "close_price")
        .withColumns(
            {
                "bar_count": F.count("*").over(ticker_window),
                "median_close": F.median("close_price").over(ticker_window),
            }
        )
        .withColumn("mad", F.median(F.abs(deviation)).over(ticker_window))
        .withColumn("robust_z", F.try_divide(MAD_TO_Z * deviation, "mad"))
        .filter(F.abs("robust_z") > threshold)
    )
