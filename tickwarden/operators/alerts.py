"""Check data quality metrics against alert thresholds."""

from collections.abc import Callable, Sequence
from operator import gt, lt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.config import AlertLimits
from tickwarden.functions.clock import utc_date
from tickwarden.functions.numeric import is_true, percent
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.metrics import DAY_AND_SOURCE, dq_score, with_ingestion_date
from tickwarden.operators.rules import IS_VALID_COLUMN


def check_batch_thresholds(
    flagged: DataFrame, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Check validated and flagged rows, returning one row per batch and threshold with a `breached` flag."""
    rate = percent(F.count_if("is_anomaly"), F.count_if(IS_VALID_COLUMN))
    return check_thresholds(
        dq_score(flagged, ["batch_id"], anomaly_rate_pct=rate), ["batch_id"], limits
    )


def check_feed_thresholds(
    validated: DataFrame, flagged: DataFrame, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Check thresholds per enqueue date and source, using validated messages and the flagged ticks derived from them."""
    day = utc_date("enqueued_time").alias("enqueued_date")
    keys = ["enqueued_date", "source_system"]
    rate = percent(F.count_if("is_anomaly"), F.count("*")).alias("anomaly_rate_pct")
    scores = null_safe_join(
        dq_score(validated, [day, keys[1]]),
        flagged.groupBy(day, keys[1]).agg(rate),
        keys,
        "left",
    )
    return check_thresholds(scores, [*keys, "total_records", "valid_records"], limits)


def check_thresholds(
    scores: DataFrame,
    passthrough_columns: Sequence[str],
    limits: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Return one row per input row and threshold, with `passthrough_columns` and a `breached` flag.

    `scores` must be a `dq_score` result that also has an `anomaly_rate_pct` column.
    """
    quarantine_rate = percent(
        F.col("total_records") - F.col("valid_records"), "total_records"
    )
    checks = F.array(
        _build_check("dq_score", F.col("dq_score"), lt, limits.min_dq_score),
        _build_check(
            "anomaly_rate_pct",
            F.col("anomaly_rate_pct"),
            gt,
            limits.max_anomaly_rate_pct,
        ),
        _build_check(
            "quarantine_rate_pct", quarantine_rate, gt, limits.max_quarantine_rate_pct
        ),
    )
    return scores.select(*passthrough_columns, F.inline(checks))


def find_breach_streaks(
    validated: DataFrame, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Find each source's streaks of days below the minimum DQ score. Days without rows don't end a streak."""
    source_window = Window.partitionBy("source_system")
    is_breach = F.col("dq_score") < limits.min_dq_score
    daily_scores = dq_score(with_ingestion_date(validated), DAY_AND_SOURCE).withColumns(
        {
            "_good_days_so_far": F.count_if(~is_breach).over(
                source_window.orderBy("ingestion_date")
            ),
            "_is_last_day": F.col("ingestion_date")
            == F.max("ingestion_date").over(source_window),
        }
    )
    return (
        daily_scores.filter(is_breach)
        .groupBy("source_system", "_good_days_so_far")
        .agg(
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
            F.count("*").alias("breach_days"),
            F.min("dq_score").alias("worst_score"),
            F.bool_or("_is_last_day").alias("is_open"),
        )
        .drop("_good_days_so_far")
    )


def _build_check(
    metric: str,
    value: Column,
    comparator: Callable[[Column, float], Column],
    threshold: float,
) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"),
        value.alias("metric_value"),
        F.lit(float(threshold)).alias("threshold"),
        is_true(comparator(value, threshold)).alias("breached"),
    )
