"""Incremental silver loads by time slot, for a job scheduled every six hours."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.functions.clock import HOUR, period_start
from tickwarden.operators.rules import IS_VALID_COLUMN, filter_valid, validate_bars
from tickwarden.plans import quarantine
from tickwarden.plans.silver import SilverTables, merge_bars
from tickwarden.schemas import BAR_KEY_COLUMNS, LANDED_BAR_LAYOUT, BarLayout
from tickwarden.session import cached, run_concurrently
from tickwarden.sources import files, tables

SLOT_SECONDS = 6 * HOUR
RUN_LOG = schemas.schema(
    slot_start=schemas.INSTANT,
    rows_read=schemas.INTEGER,
    quarantined_count=schemas.INTEGER,
    inserted_count=schemas.INTEGER,
    updated_count=schemas.INTEGER,
    silver_rows=schemas.INTEGER,
)


def process_slots(
    spark: SparkSession,
    bronze_path: str,
    listed: DataFrame,
    targets: SilverTables,
    until: datetime,
    layout: BarLayout = LANDED_BAR_LAYOUT,
) -> DataFrame:
    """Process all pending slots that end at or before `until`, and return the run log.

    Multiple slots are backfilled in one pass, producing the same tables and log as one run per slot. Bars
    are assigned to slots by ingestion timestamp, so bronze must be complete up to `until`.

    The log is written before the merge because it depends on the previous state of silver. The high-water mark
    advances last. If the job fails in between, a retry keeps the existing log entries and repeats the merge.
    """
    if until.tzinfo is None:
        raise ValueError("until must name its time zone")
    log_path = f"{targets.metrics}/slot_log"
    markers_path = f"{targets.metrics}/slots_done"
    cutoff = int(until.timestamp() // SLOT_SECONDS * SLOT_SECONDS)
    high_water_mark = max(map(int, files.names(spark, markers_path)), default=None)
    if high_water_mark is not None and high_water_mark >= cutoff:
        return tables.read(spark, log_path, RUN_LOG)

    ingested_at = F.col("ingestion_timestamp")
    bronze = (
        spark.read.schema(layout.schema)
        .parquet(bronze_path)
        .select(*layout.schema.names)
    )
    pending = bronze.filter(ingested_at < F.timestamp_seconds(F.lit(cutoff)))
    if high_water_mark is not None:
        pending = pending.filter(
            ingested_at >= F.timestamp_seconds(F.lit(high_water_mark))
        )

    def log_and_merge(validated: DataFrame, trade_dates: list[str]) -> None:
        tables.recover_rewrite(spark, targets.silver)
        existing_bars = tables.read_partitions(
            spark, targets.silver, schemas.SILVER_BARS, "trade_date", trade_dates
        )
        entries = _build_new_log_entries(
            compute_slot_changes(validated, existing_bars), log_path, targets.silver
        )
        # The log grows by only four rows a day, so write a single file to keep the append atomic.
        tables.append(entries.coalesce(1), log_path)
        merge_bars(filter_valid(validated), targets.silver, layout)

    with cached(validate_bars(pending, listed)) as validated_bars:
        valid_trade_dates = (
            filter_valid(validated_bars)
            .agg(tables.collect_partition_values("trade_date"))
            .first()[0]
        )
        run_concurrently(
            spark,
            lambda: log_and_merge(validated_bars, valid_trade_dates),
            lambda: quarantine.quarantine_bars(
                validated_bars, targets.quarantine, f"slots-until-{cutoff}"
            ),
        )
    files.touch(spark, f"{markers_path}/{cutoff}")
    return tables.read(spark, log_path, RUN_LOG)


def compute_slot_changes(validated: DataFrame, existing_bars: DataFrame) -> DataFrame:
    """Count each slot's changes relative to `existing_bars`. A new key counts as an insert in its first slot."""
    # Pre-aggregate by slot and key (null for invalid bars), so window partition size is bounded by the slot count.
    keys = [
        F.when(F.col(IS_VALID_COLUMN), F.col(name)).alias(name)
        for name in BAR_KEY_COLUMNS
    ]
    is_valid = F.isnotnull("ticker")
    is_first_slot = F.col("slot_start") == F.min("slot_start").over(
        Window.partitionBy(*BAR_KEY_COLUMNS)
    )
    return (
        validated.groupBy(
            period_start("ingestion_timestamp", SLOT_SECONDS).alias("slot_start"), *keys
        )
        .count()
        .join(
            existing_bars.select(*BAR_KEY_COLUMNS, F.lit(True).alias("is_stored")),
            list(BAR_KEY_COLUMNS),
            "left",
        )
        .withColumn("is_new", F.isnull("is_stored") & is_first_slot)
        .groupBy("slot_start")
        .agg(
            F.sum("count").alias("rows_read"),
            F.sum(F.when(is_valid, 0).otherwise(F.col("count"))).alias(
                "quarantined_count"
            ),
            F.count_if(is_valid & F.col("is_new")).alias("inserted_count"),
            F.count_if(is_valid & ~F.col("is_new")).alias("updated_count"),
        )
    )


def _build_new_log_entries(
    changes: DataFrame, log_path: str, silver_path: str
) -> DataFrame:
    """Build log entries for slots after the last logged slot, with a running total of silver rows."""
    spark = changes.sparkSession
    run_log = tables.read(spark, log_path, RUN_LOG)
    last_logged_slot, silver_row_count = run_log.agg(
        F.unix_seconds(F.max("slot_start")), F.max("silver_rows")
    ).first()
    if last_logged_slot is None:
        silver_row_count = tables.read(spark, silver_path, schemas.SILVER_BARS).count()
    else:
        changes = changes.filter(F.unix_seconds("slot_start") > last_logged_slot)
    # An unpartitioned window is safe here: it has one row per slot, regardless of the number of bars.
    return changes.withColumn(
        "silver_rows",
        silver_row_count + F.sum("inserted_count").over(Window.orderBy("slot_start")),
    )
