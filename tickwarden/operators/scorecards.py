"""Aggregate flagged records into scorecards, anomaly rates and trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import utc_date
from tickwarden.functions.numeric import percent

SCORECARD_KEY = ("report_date", "ticker", "source_system")


def build_bar_scorecard(
    flagged_df: DataFrame, by: Sequence[str] = SCORECARD_KEY
) -> DataFrame:
    """Compute total, anomalous and clean bar counts and the percentage clean, by trade date, ticker and source."""
    return _build_scorecard(
        flagged_df.withColumnRenamed("trade_date", "report_date"), by
    )


def build_tick_scorecard(
    flagged_df: DataFrame, by: Sequence[str] = SCORECARD_KEY
) -> DataFrame:
    """Build the scorecard for ticks, using the UTC event date as the report date."""
    return _build_scorecard(
        flagged_df.withColumns(
            {"report_date": utc_date("event_time"), "ticker": F.col("symbol")}
        ),
        by,
    )


def compute_anomaly_rates(flagged_df: DataFrame, key: str) -> DataFrame:
    """Compute the record count, anomaly count and anomaly rate per `key`, which is aliased to `ticker`."""
    return flagged_df.groupBy(F.col(key).alias("ticker")).agg(
        F.count("*").alias("total_records"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        percent(F.count_if("is_anomaly"), F.count("*")).alias("anomaly_rate_pct"),
    )


def compute_overall_anomaly_rate(rates: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_anomaly_rates` into one row, with total and affected symbol counts."""
    return rates.agg(
        F.zeroifnull(F.sum("total_records")).alias("total_records"),
        F.zeroifnull(F.sum("anomaly_count")).alias("anomaly_count"),
        F.count("*").alias("symbol_count"),
        F.count_if(F.col("anomaly_count") > 0).alias("affected_symbols"),
    ).withColumn("anomaly_rate_pct", percent("anomaly_count", "total_records"))


def rank_worst_tickers(rates: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the `top_n` rows of `compute_anomaly_rates` by rate. The limit is applied before the ranking window."""
    sort_columns = [
        F.desc("anomaly_rate_pct"),
        F.desc("anomaly_count"),
        F.asc("ticker"),
    ]
    rank = F.row_number().over(Window.orderBy(*sort_columns))
    return (
        rates.orderBy(*sort_columns).limit(top_n).select(rank.alias("ticker_rank"), "*")
    )


def score_trend(scorecard: DataFrame) -> DataFrame:
    """Aggregate the scorecard by day, by day and ticker, by day and source, and overall."""
    day, ticker, source = SCORECARD_KEY
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("total_records", "anomaly_count")
    ]
    grain = (
        F.when(F.grouping(ticker) == 0, "day_ticker")
        .when(F.grouping(source) == 0, "day_source")
        .otherwise("day")
    )
    grouping_sets = [[day], [day, ticker], [day, source]]
    daily_df = scorecard.groupingSets(grouping_sets, *SCORECARD_KEY).agg(
        grain.alias("grain"), *totals
    )
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    overall_df = scorecard.agg(F.lit("all").alias("grain"), *totals)
    score = percent(F.col("total_records") - F.col("anomaly_count"), "total_records")
    return daily_df.unionByName(overall_df, allowMissingColumns=True).select(
        "grain",
        *SCORECARD_KEY,
        "total_records",
        "anomaly_count",
        score.alias("dq_score")
    )


def compute_trailing_score(daily_scores: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each ticker's rolling mean score over `window_days` calendar days. Expects one score per ticker and day."""
    window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_scores.select(
        "ticker",
        "report_date",
        "dq_score",
        F.count("*").over(window).alias("days_with_data"),
        F.avg("dq_score").over(window).alias("rolling_avg_dq_score"),
    )


def _build_scorecard(flagged_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        flagged_df.groupBy(*by)
        .agg(
            F.count("*").alias("total_records"),
            F.count_if("is_anomaly").alias("anomaly_count"),
        )
        .withColumn("clean_count", F.col("total_records") - F.col("anomaly_count"))
        .withColumn("dq_score", percent("clean_count", "total_records"))
    )
