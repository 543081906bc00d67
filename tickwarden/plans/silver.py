"""Silver jobs: validate bronze rows, quarantine invalid rows, upsert valid rows and record the data quality score.

Bronze rows are read and validated once. Computing the metrics caches them on the executors for both
writes, so a ticker list that is too large to broadcast costs only one shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickwarden import schemas
from tickwarden.functions.clock import utc_date
from tickwarden.functions.numeric import is_true
from tickwarden.logs import StageLogger
from tickwarden.operators import metrics
from tickwarden.operators.dedup import keep_latest
from tickwarden.operators.rules import (
    BAR_RULES,
    MESSAGE_RULES,
    IS_VALID_COLUMN,
    Rule,
    TickerList,
    filter_valid,
    validate_bars,
    validate_ticks,
)
from tickwarden.plans import quarantine
from tickwarden.schemas import LANDED_BAR_LAYOUT, BarLayout
from tickwarden.session import cached, checkpoint_with_metrics, run_concurrently
from tickwarden.sources import tables

NULL_COUNT = schemas.schema(
    column_name=schemas.TEXT, null_count=schemas.INTEGER, null_pct=schemas.NUMBER
)
RUN_METRICS = schemas.schema(
    run_id=schemas.TEXT,
    total_records=schemas.INTEGER,
    valid_records=schemas.INTEGER,
    quarantined_count=schemas.INTEGER,
    dq_score=schemas.NUMBER,
    landed_until=schemas.INSTANT,
    null_profile=ArrayType(NULL_COUNT),
)
SILVER_TICKS = schemas.schema(
    schemas.TICK,
    enqueued_time=schemas.INSTANT,
    tick_id=schemas.INTEGER,
    event_date=schemas.DATE,
)
# Columns that sort an event's messages in arrival order.
_ARRIVAL = ("enqueued_time", "tick_id")


@dataclass(frozen=True)
class SilverTables:
    """Output table paths for a silver job."""

    silver: str
    quarantine: str
    metrics: str

    @classmethod
    def under(cls, root: str) -> Self:
        return cls(f"{root}/silver", f"{root}/quarantine", f"{root}/metrics")


def run_silver(
    spark: SparkSession,
    bronze_path: str,
    listed: TickerList,
    targets: SilverTables,
    run_id: str | None = None,
    layout: BarLayout = LANDED_BAR_LAYOUT,
    rules: Sequence[Rule] = BAR_RULES,
) -> DataFrame:
    """Curate a bronze table of bars and return the silver table. Raises on a schema mismatch."""
    bars = schemas.enforce_schema(spark.read.parquet(bronze_path), layout.schema)
    curate_bars(bars, listed, targets, run_id, layout, rules)
    return tables.read(spark, targets.silver, layout.schema)


def curate_bars(
    bars: DataFrame,
    listed: TickerList,
    targets: SilverTables,
    run_id: str | None = None,
    layout: BarLayout = LANDED_BAR_LAYOUT,
    rules: Sequence[Rule] = BAR_RULES,
) -> None:
    """Quarantine invalid bars, upsert valid bars and record the run metrics. Each step is idempotent.

    The default run ID is derived from a hash of the input, so a rerun does not record a duplicate score.
    """
    digest = F.hex(F.zeroifnull(F.bit_xor(F.xxhash64(*schemas.BAR_VERSION_COLUMNS))))
    run_id_expr = (
        F.lit(run_id)
        if run_id
        else F.concat_ws("-", F.lit("bars"), F.count("*"), digest)
    )
    with cached(
        validate_bars(bars.select(*layout.schema.names), listed, rules)
    ) as validated:
        summary, run_id = _compute_run_metrics(
            validated, run_id_expr, schemas.BAR_VALUE_COLUMNS
        )
        run_concurrently(
            bars.sparkSession,
            lambda: quarantine.quarantine_bars(validated, targets.quarantine, run_id),
            lambda: merge_bars(filter_valid(validated), targets.silver, layout),
        )
    _record(summary, targets.metrics)


def curate_ticks(
    messages: DataFrame,
    listed: TickerList,
    targets: SilverTables,
    run_id: str,
    rules: Sequence[Rule] = MESSAGE_RULES,
) -> None:
    """Quarantine invalid messages, upsert each valid event under its earliest message ID and record the run metrics.

    The score counts every delivery, while `quarantined_count` is the number of rows this run wrote to quarantine.
    """
    event_key = schemas.TICK.names
    with cached(validate_messages(messages, listed, rules)) as validated:
        summary, _ = _compute_run_metrics(validated, F.lit(run_id), event_key)
        ticks = deduplicate_ticks(filter_valid(validated))
        quarantined_count, _ = run_concurrently(
            messages.sparkSession,
            lambda: quarantine.quarantine_messages(
                validated, targets.quarantine, run_id
            ),
            lambda: tables.upsert(
                ticks, targets.silver, event_key, "event_date", _ARRIVAL, earliest=True
            ),
        )
    _record(
        summary.withColumn("quarantined_count", F.lit(quarantined_count).cast("long")),
        targets.metrics,
    )


def validate_messages(
    messages: DataFrame, listed: TickerList, rules: Sequence[Rule] = MESSAGE_RULES
) -> DataFrame:
    """Validate decoded messages, retaining `body` only for invalid rows."""
    columns = (
        *schemas.MESSAGE_METADATA.names,
        *schemas.TICK.names,
        *schemas.LINEAGE.names,
        "status",
    )
    validated = validate_ticks(messages.select(*columns), listed, rules)
    return validated.withColumn(
        "body", F.when(~is_true(IS_VALID_COLUMN), F.col("body"))
    )


def deduplicate_ticks(messages: DataFrame) -> DataFrame:
    """Return one `SILVER_TICKS` row per event, taken from its earliest message."""
    first_arrival = F.min(
        F.struct("enqueued_time", F.col("message_id").alias("tick_id"))
    ).alias("first")
    events = messages.groupBy(*schemas.TICK.names).agg(first_arrival)
    return events.select(
        *schemas.TICK.names, "first.*", utc_date("event_time").alias("event_date")
    )


def import_bars(curated: DataFrame, silver_path: str) -> None:
    """Initialize a silver table from externally curated bars."""
    tables.replace(
        schemas.enforce_schema(curated, schemas.SILVER_BARS), silver_path, "trade_date"
    )


def merge_bars(
    valid_bars: DataFrame, silver_path: str, layout: BarLayout = LANDED_BAR_LAYOUT
) -> None:
    """Upsert the latest bar per ticker and day into silver, unless the existing bar is at least as recent.

    Imported bars have no `bar_id`, so only a strictly later delivery replaces them.
    """
    latest = keep_latest(
        valid_bars.select(*layout.schema.names), schemas.BAR_KEY_COLUMNS, layout.version
    )
    tables.upsert(
        latest, silver_path, schemas.BAR_KEY_COLUMNS, "trade_date", layout.version
    )


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Read the run metrics, with one row per completed run."""
    return tables.read(spark, f"{metrics_path}/runs", RUN_METRICS)


def read_null_profiles(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Read the null profiles, with one row per completed run and profiled column."""
    return read_metrics(spark, metrics_path).select("run_id", F.inline("null_profile"))


def _compute_run_metrics(
    validated: DataFrame, run_id: Column, profiled_columns: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return a single-row summary (counts, score and null profile of `profiled_columns`) and the run ID."""
    summary = metrics.dq_score(
        validated,
        run_id=run_id,
        quarantined_count=F.count("*") - F.count_if(IS_VALID_COLUMN),
        landed_until=F.max("ingestion_timestamp"),
        null_profile=metrics.null_counts(validated, profiled_columns),
    )
    summary, observed_metrics = checkpoint_with_metrics(
        summary,
        **{name: F.first(name) for name in ("run_id", "dq_score", "total_records")},
    )
    StageLogger("silver", observed_metrics["run_id"]).info(
        "scored %.2f on %d rows",
        observed_metrics["dq_score"],
        observed_metrics["total_records"],
    )
    return summary, observed_metrics["run_id"]


def _record(summary: DataFrame, metrics_path: str) -> None:
    """Write the run metrics. They are written last, so they also serve as the run's completion marker."""
    tables.replace_partitions(summary, f"{metrics_path}/runs", "run_id", gather=False)
