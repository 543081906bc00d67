"""Feed health metrics: sequence gaps, latency, distribution drift and symbol coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.config import LATE_AFTER_SECONDS
from tickwarden.functions.clock import seconds_between, utc_date, utc_week
from tickwarden.functions.numeric import is_finite
from tickwarden.operators.joins import lookup_join
from tickwarden.operators.metrics import DAY_AND_SOURCE, with_ingestion_date
from tickwarden.operators.ordering import Ordering
from tickwarden.operators.quantiles import RANK_ERROR, approx_quantiles
from tickwarden.schemas import TICK
from tickwarden.sources.messages import ACCEPTED

LATENCY_PERCENTILES = (50, 95, 99)
# An HLL sketch with 2**14 registers estimates distinct symbols with a standard error under 1%.
SKETCH_BITS = 14


def lag_seconds() -> Column:
    """Return the seconds from event time to ingestion, negative if the tick was ingested before its event time."""
    return seconds_between("event_time", "ingestion_timestamp")


def find_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps in each shard's sequence numbers, with the enqueue times of the adjacent messages.

    Each message is exploded into its own sequence number and the next one. A number with only one of the two
    entries marks a gap boundary, so only those few rows need to be sorted.
    """
    number = F.col("number")
    enqueued_time = F.col("enqueued_time")
    entries = F.posexplode(
        F.array("sequence_number", F.try_add("sequence_number", F.lit(1)))
    )
    boundaries = (
        messages.select("shard_id", enqueued_time, entries.alias("step", "number"))
        .groupBy("shard_id", number)
        .agg(
            F.min(F.when(F.col("step") == 1, enqueued_time)).alias("before_time"),
            F.min(F.when(F.col("step") == 0, enqueued_time)).alias("after_time"),
        )
        .filter(number.isNotNull() & (F.isnull("before_time") | F.isnull("after_time")))
    )
    ordering = Ordering(["shard_id"], ["number"])
    pairs = ordering.scan(
        ordering.cut(boundaries),
        start=ordering.previous(F.struct(number, "before_time")),
    )
    return pairs.filter(F.isnotnull("start.before_time")).select(
        "shard_id",
        F.col("start.number").alias("first_missing"),
        (number - 1).alias("last_missing"),
        (number - F.col("start.number")).alias("missing_count"),
        "start.before_time",
        "after_time",
    )


def compute_timeliness(
    ticks: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count late, early and out-of-order ticks (ingested after a newer tick of the same symbol) per day and source."""
    # Ties on ingestion time are broken by event time, so ticks ingested together never make each other out of order.
    ordering = Ordering(
        ["symbol", "source_system"], ["ingestion_timestamp", "event_time", "tick_id"]
    )
    non_null_df = ticks.dropna(subset=["symbol", "event_time"]).select(
        *ordering.keys, *ordering.order
    )
    running_max_df = ordering.scan(
        ordering.cut_hot(non_null_df), newest_so_far=ordering.max_before("event_time")
    )
    return (
        with_ingestion_date(running_max_df)
        .groupBy(*DAY_AND_SOURCE)
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(lag_seconds() > late_after_seconds).alias("late_count"),
            F.count_if(lag_seconds() < 0).alias("early_count"),
            F.count_if(F.col("newest_so_far") > F.col("event_time")).alias(
                "out_of_order_count"
            ),
            F.max(lag_seconds()).alias("max_lag_seconds"),
        )
    )


def count_off_hours_ticks(ticks: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Count ticks outside trading hours per event date and source. These suggest a clock or time zone error."""
    non_null_df = ticks.filter(F.isnotnull("event_time"))
    dated_df = non_null_df.select(
        "tick_id",
        "source_system",
        "event_time",
        utc_date("event_time").alias("trade_date"),
    )
    return (
        lookup_join(dated_df, trading_days, ["trade_date"])
        .groupBy("trade_date", "source_system")
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(F.isnull("opens_at")).alias("no_session_count"),
            F.count_if(F.col("event_time") < F.col("opens_at")).alias(
                "before_open_count"
            ),
            F.count_if(F.col("event_time") > F.col("closes_at")).alias(
                "after_close_count"
            ),
        )
    )


def count_duplicate_messages(decoded_df: DataFrame) -> DataFrame:
    """Count broker redeliveries and producer resends per day and source.

    A redelivery reuses an earlier message ID, regardless of payload. A resend is the same event with a new ID, and
    applies only to accepted messages. Each event is attributed to the day it was first enqueued.
    """
    rejected_id = F.when(F.col("status") != ACCEPTED, F.col("message_id")).alias(
        "no_event"
    )
    return (
        decoded_df.groupBy(*TICK.names, rejected_id, "message_id")
        .agg(F.count("*").alias("deliveries"), F.min("enqueued_time").alias("enqueued"))
        .groupBy(*TICK.names, "no_event")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("ids"),
            F.min("enqueued").alias("enqueued"),
        )
        .groupBy(utc_date("enqueued").alias("enqueued_date"), "source_system")
        .agg(
            F.count_if(F.isnull("no_event")).alias("event_count"),
            F.sum(F.col("ids") - 1).alias("resent_count"),
            F.sum(F.col("deliveries") - F.col("ids")).alias("redelivered_count"),
        )
    )


def find_source_name_variants(df: DataFrame) -> DataFrame:
    """Find source names that differ from a more common one only in case or padding, which splits its scores."""
    name_counts = (
        df.filter(F.isnotnull("source_system"))
        .groupBy("source_system")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", F.lower(F.trim("source_system")))
    )
    most_common = F.max_by("source_system", F.struct("row_count", "source_system"))
    canonical_names = name_counts.groupBy("folded").agg(
        most_common.alias("usual_spelling")
    )
    return (
        name_counts.join(canonical_names, "folded")
        .filter("source_system != usual_spelling")
        .drop("folded")
    )


def compute_latency_percentiles(
    ticks: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Compute approximate percentiles of event-to-ingestion latency per day and source."""
    estimates = approx_quantiles(
        "lag", [percentile / 100 for percentile in LATENCY_PERCENTILES], rank_error
    )
    columns = [
        estimates[i].alias(f"p{percentile}_seconds")
        for i, percentile in enumerate(LATENCY_PERCENTILES)
    ]
    latency_df = with_ingestion_date(
        ticks.filter(F.isnotnull("event_time"))
    ).withColumn("lag", lag_seconds())
    return latency_df.groupBy(*DAY_AND_SOURCE).agg(
        F.count("*").alias("tick_count"), *columns
    )


def compute_volume_drift(ticks: DataFrame) -> DataFrame:
    """Compute the exact week-over-week Kolmogorov-Smirnov statistic of each source's volumes."""
    ordering = Ordering(["source_system", "week_start"], ["volume"])
    # Emit each count twice: for its own week, and as the baseline for the following week.
    target_weeks = F.posexplode(F.array("monday", F.date_add("monday", 7))).alias(
        "age", "week_start"
    )
    counts = ordering.cut(
        ticks.filter(is_finite("volume"))
        .groupBy(
            "source_system", utc_week("ingestion_timestamp").alias("monday"), "volume"
        )
        .count()
        .select("*", target_weeks)
        .groupBy(*ordering.keys, "volume")
        .agg(
            F.expr("sum(if(age = 0, count, 0))").alias("now"),
            F.expr("sum(if(age = 1, count, 0))").alias("past"),
        )
    )
    totals = (
        counts.groupBy(*ordering.keys)
        .agg(F.sum("now").alias("tick_count"), F.sum("past").alias("previous_count"))
        .filter("tick_count > 0 AND previous_count > 0")
    )
    cumulative_df = ordering.scan(
        counts,
        now_below=ordering.sum_before("now"),
        past_below=ordering.sum_before("past"),
    )
    cdf_distance = F.expr(
        "abs((now_below + now) / tick_count - (past_below + past) / previous_count)"
    )
    return (
        lookup_join(cumulative_df, totals, ordering.keys, "inner")
        .groupBy(*totals.columns)
        .agg(F.max(cdf_distance).alias("ks_statistic"))
    )


def estimate_symbol_coverage(ticks: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct symbols per day and source, both for that day and over the trailing `days`.

    Ticks are scanned once; the trailing estimate merges the daily HLL sketches.
    """
    # Hash the symbols first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS)
    daily_sketches = (
        with_ingestion_date(ticks.filter(F.isnotnull("symbol")))
        .groupBy(*DAY_AND_SOURCE)
        .agg(F.count("*").alias("ticks"), sketch.alias("symbols"))
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(
            F.date_add("ingestion_date", "age").alias("ingestion_date"), "source_system"
        )
        .agg(
            F.max(F.when(is_same_day, F.col("ticks"))).alias("tick_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("symbols"))).alias(
                "day_symbols"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("week_symbols"),
        )
        .filter(F.isnotnull("tick_count"))
        .withColumn("week_symbols", F.greatest("day_symbols", "week_symbols"))
    )


def heavy_symbols(ticks: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Find symbols that account for at least `min_share_pct` percent of ticks with a non-null symbol.

    Map-side partial aggregation makes exact counts only slightly more expensive than a sketch.
    """
    counts = (
        ticks.filter(F.isnotnull("symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("estimated_count"))
    )
    counts_with_total = counts.withColumn(
        "total_ticks", counts.agg(F.sum("estimated_count")).scalar()
    )
    return counts_with_total.filter(
        F.col("estimated_count") * 100 >= F.col("total_ticks") * min_share_pct
    )
