"""Root cause analysis: attribute a low DQ score to the data segments where failures are concentrated."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.numeric import is_true, percent
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.metrics import with_ingestion_date
from tickwarden.operators.ordering import before
from tickwarden.operators.rules import BAR_RULES
from tickwarden.session import checkpoint_with_metrics

DIMENSIONS = ("source_system", "ticker", "ingestion_date", "batch_id")
SCOPES = [*combinations(DIMENSIONS, 1), *combinations(DIMENSIONS, 2)]
SEGMENT_KEY = ("scope", *DIMENSIONS)
CAUSE_KEY = (*SEGMENT_KEY, "rule_name")
GLOBAL_SCOPE = "everywhere"


def find_root_causes(
    validated_df: DataFrame, min_share_pct: float = 1.0, coverage_pct: float = 90.0
) -> DataFrame:
    """Return the top causes that together account for `coverage_pct` of the failed bars.

    A cause pairs a segment with a bar's first failed rule. A segment is defined by one or two of source, ticker,
    ingestion date and batch; `scope` lists which, since a dimension value may itself be null. A cause is a candidate
    if it has at least `min_share_pct` of the failures and its segment fails the rule at a significantly higher rate
    than the full dataset. Each failure is attributed to the matching candidate with the highest Wilson lower bound,
    so overlapping segments never double-count it. Unattributed failures are reported under the scope "everywhere".

    `score_points` is how much the overall score would increase if the cause were fixed.
    """
    if min_share_pct <= 0:
        raise ValueError("min_share_pct must be positive")
    first_failed_rule = F.coalesce(
        *(F.when(~is_true(rule.column), rule.name) for rule in BAR_RULES)
    )
    cell_counts = (
        with_ingestion_date(validated_df)
        .groupBy(*DIMENSIONS, first_failed_rule.alias("rule_name"))
        .count()
    )
    failure_count = F.sum(F.when(F.isnotnull("rule_name"), F.col("count")))
    cell_counts, totals = checkpoint_with_metrics(
        cell_counts, bars=F.sum("count"), failures=failure_count
    )
    total_bars = totals["bars"] or 0
    total_failures = totals["failures"] or 0

    failed_df = _explode_segments(
        cell_counts.filter(F.isnotnull("rule_name")).withColumn(
            "cell", F.struct(*DIMENSIONS)
        )
    )
    # Each scope has at most 100 / min_share_pct frequent causes, which bounds both broadcasts and the ranking window.
    frequent_causes = (
        failed_df.groupBy(*CAUSE_KEY)
        .agg(F.sum("count").alias("failures"))
        .filter(F.col("failures") * 100 >= total_failures * min_share_pct)
    )
    segment_cells = null_safe_join(
        _explode_segments(cell_counts),
        F.broadcast(frequent_causes.select(*SEGMENT_KEY)),
        SEGMENT_KEY,
        "semi",
    )
    candidates = (
        null_safe_join(
            frequent_causes,
            segment_cells.groupBy(*SEGMENT_KEY).agg(F.sum("count").alias("bars")),
            SEGMENT_KEY,
            "inner",
        )
        .join(
            cell_counts.groupBy("rule_name").agg(F.sum("count").alias("rule_failures")),
            "rule_name",
        )
        .withColumn(
            "reliability", _wilson_lower_bound(F.col("failures"), F.col("bars"))
        )
        .filter(F.col("reliability") * total_bars > F.col("rule_failures"))
        .select(
            *CAUSE_KEY,
            "reliability",
            percent("failures", "bars").alias("segment_fail_pct"),
        )
    )
    attribution = F.struct(
        "reliability", -F.length("scope"), *SEGMENT_KEY, "segment_fail_pct"
    )
    causes = (
        null_safe_join(failed_df, F.broadcast(candidates), CAUSE_KEY, "left")
        .groupBy("cell", "rule_name", "count")
        .agg(F.max(F.when(F.isnotnull("reliability"), attribution)).alias("blame"))
        .select("blame.*", "rule_name", "count")
        .fillna({"scope": GLOBAL_SCOPE})
        .groupBy(*CAUSE_KEY, "segment_fail_pct")
        .agg(F.sum("count").alias("failure_count"))
    )
    rank_window = Window.orderBy(F.desc("failure_count"), *CAUSE_KEY)
    preceding_failures = F.zeroifnull(F.sum("failure_count").over(before(rank_window)))
    return (
        causes.select(
            F.row_number().over(rank_window).alias("cause_rank"),
            _segment_label().alias("cause"),
            *CAUSE_KEY,
            "segment_fail_pct",
            "failure_count",
            percent("failure_count", F.lit(total_bars)).alias("score_points"),
            percent(
                preceding_failures + F.col("failure_count"), F.lit(total_failures)
            ).alias("cumulative_share_pct"),
            preceding_failures.alias("_ahead"),
        )
        .filter(F.col("_ahead") * 100 < total_failures * coverage_pct)
        .drop("_ahead")
        .orderBy("cause_rank")
    )


def _segment_label() -> Column:
    """Build a readable segment label, such as "source_system=north, ticker=(null)"."""
    terms = (
        F.when(
            F.col("scope").contains(name),
            F.concat(F.lit(f"{name}="), F.expr(f"nvl(string({name}), '(null)')")),
        )
        for name in DIMENSIONS
    )
    return F.when(F.col("scope") == GLOBAL_SCOPE, GLOBAL_SCOPE).otherwise(
        F.concat_ws(", ", *terms)
    )


def _explode_segments(cell_counts: DataFrame) -> DataFrame:
    """Explode each row into one row per scope, setting dimensions outside the scope to null."""
    exploded_df = cell_counts.withColumn(
        "scope", F.explode(F.lit(["+".join(scope) for scope in SCOPES]))
    )
    return exploded_df.withColumns(
        {
            name: F.when(F.col("scope").contains(name), F.col(name))
            for name in DIMENSIONS
        }
    )


def _wilson_lower_bound(
    failure_count: Column, bar_count: Column, z: float = 3.0
) -> Column:
    """Compute the Wilson lower confidence bound on a failure rate, which penalizes small segments."""
    z_squared = z**2
    margin = z * F.sqrt(failure_count * (1 - failure_count / bar_count) + z_squared / 4)
    return (failure_count + z_squared / 2 - margin) / (bar_count + z_squared)
