"""Quarantine tables: rows that failed validation, stored with an audit trail."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.functions.clock import utc_month
from tickwarden.logs import StageLogger
from tickwarden.operators.dedup import keep_latest
from tickwarden.operators.rules import filter_invalid
from tickwarden.schemas import LANDED_BAR_LAYOUT, BarLayout
from tickwarden.session import checkpoint_with_metrics
from tickwarden.sources import tables
from tickwarden.sources.messages import ACCEPTED

RULE_VIOLATION = "Business rule violation"
SCHEMA_VIOLATION = "Message doesn't fit the schema"
PARTITION_COLUMN = "ingestion_month"
# Unique key of a quarantined bar. Imported entries have an `entry_id`; those quarantined here have a `bar_id`.
ENTRY_KEY = ("entry_id", "bar_id", "ingestion_timestamp")

_MESSAGE_PARTITION_COLUMN = "enqueued_month"
_METADATA_SCHEMA = schemas.schema(
    quarantine_reason=schemas.TEXT,
    quarantine_timestamp=schemas.INSTANT,
    failed_rules=schemas.TEXT,
    run_id=schemas.TEXT,
)
_AUDIT_SCHEMA = schemas.schema(
    schemas.schema(entry_id=schemas.INTEGER),
    _METADATA_SCHEMA,
    ingestion_month=schemas.DATE,
)


def read_bars(
    spark: SparkSession, path: str, layout: BarLayout = LANDED_BAR_LAYOUT
) -> DataFrame:
    """Read the bars in a quarantine table."""
    return tables.read(spark, path, schemas.schema(layout.schema, _AUDIT_SCHEMA))


def import_bars(entries: DataFrame, path: str) -> None:
    """Initialize a quarantine table from externally quarantined entries."""
    conformed_df = schemas.enforce_schema(entries, schemas.QUARANTINED_BARS)
    tables.replace(
        conformed_df.withColumn(PARTITION_COLUMN, _ingestion_month()),
        path,
        PARTITION_COLUMN,
    )


def quarantine_bars(validated_df: DataFrame, path: str, run_id: str) -> int:
    """Append invalid bars with their failed rules, and return the number of rows added.

    Bars are keyed by `bar_id` and `ingestion_timestamp`. Bars already quarantined by any run are skipped.
    If all bars are valid, nothing is written.
    """
    entries = _with_quarantine_metadata(
        filter_invalid(validated_df), run_id, F.lit(RULE_VIOLATION)
    ).withColumn(PARTITION_COLUMN, _ingestion_month())
    appended_count = tables.append_new(
        entries, path, ["bar_id", "ingestion_timestamp"], PARTITION_COLUMN
    )
    StageLogger("silver", run_id).info(
        "quarantined %d bars in %s", appended_count, path
    )
    return appended_count


def quarantine_messages(validated_df: DataFrame, path: str, run_id: str) -> int:
    """Quarantine each invalid message once, with its raw body, regardless of duplicate or late deliveries.

    Returns the number of quarantine rows that came from these deliveries, including any written by an interrupted
    attempt, so the counts across all runs sum to the table's row count.
    """
    reason = F.when(F.col("status") == ACCEPTED, RULE_VIOLATION).otherwise(
        SCHEMA_VIOLATION
    )
    invalid_df = filter_invalid(validated_df).withColumn(
        _MESSAGE_PARTITION_COLUMN, utc_month("enqueued_time")
    )
    deduplicated_df, metrics = checkpoint_with_metrics(
        keep_latest(invalid_df, ["message_id"], ["ingestion_timestamp"]),
        count=F.count("*"),
        months=tables.collect_partition_values(_MESSAGE_PARTITION_COLUMN),
    )
    quarantined_count = tables.append_new(
        _with_quarantine_metadata(deduplicated_df, run_id, reason),
        path,
        ["message_id"],
        _MESSAGE_PARTITION_COLUMN,
    )
    if quarantined_count < metrics["count"]:
        join_keys = ["message_id", "ingestion_timestamp"]
        quarantine_df = tables.read_partitions(
            deduplicated_df.sparkSession,
            path,
            deduplicated_df.schema,
            _MESSAGE_PARTITION_COLUMN,
            metrics["months"],
        )
        quarantined_count = (
            quarantine_df.select(*join_keys)
            .join(invalid_df.select(*join_keys).distinct(), join_keys, "semi")
            .count()
        )
    StageLogger("silver", run_id).info(
        "quarantined %d messages in %s", quarantined_count, path
    )
    return quarantined_count


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages in a quarantine table."""
    schema = schemas.schema(
        schemas.MESSAGE_METADATA,
        schemas.TICK,
        schemas.LINEAGE,
        _METADATA_SCHEMA,
        status=schemas.TEXT,
    )
    return tables.read(spark, path, schema)


def _with_quarantine_metadata(
    invalid_df: DataFrame, run_id: str, reason: Column
) -> DataFrame:
    metadata_columns = {
        "quarantine_reason": reason,
        "quarantine_timestamp": F.current_timestamp(),
        "run_id": F.lit(run_id),
    }
    return invalid_df.withColumns(metadata_columns)


def _ingestion_month() -> Column:
    return utc_month("ingestion_timestamp")
