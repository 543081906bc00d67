"""Build an audit trail of each message's processing outcome from the bronze, silver and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.config import TableLocations
from tickwarden.operators.joins import lookup_join
from tickwarden.plans import quarantine
from tickwarden.plans.silver import SILVER_TICKS
from tickwarden.sources import tables


def write_audit_trail(
    spark: SparkSession, locations: TableLocations, output_path: str
) -> DataFrame:
    """Overwrite the audit trail with one row per bronze message, and return it.

    A message is "quarantined" with its `failed_rules`, "kept" in silver, a "duplicate" of `kept_message_id`,
    or "pending" if the silver job has not processed it yet. `body_sha256` links the row to its raw payload.
    """
    event_columns = schemas.TICK.names
    bronze_df = tables.read(spark, locations.bronze, schemas.BRONZE_MESSAGES)
    messages = bronze_df.groupBy(
        "message_id", F.sha2("body", 256).alias("body_sha256"), *event_columns
    ).count()
    quarantine_df = quarantine.read_messages(spark, locations.quarantine).select(
        "message_id", "failed_rules"
    )
    silver_df = tables.read(spark, locations.silver, SILVER_TICKS).select(
        *event_columns, F.col("tick_id").alias("kept_id")
    )
    outcome = (
        F.when(F.isnotnull("failed_rules"), "quarantined")
        .when(F.isnull("kept_id"), "pending")
        .when(F.col("kept_id") == F.col("message_id"), "kept")
        .otherwise("duplicate")
    )
    audit_df = lookup_join(
        messages.join(quarantine_df, "message_id", "left"), silver_df, event_columns
    ).select(
        "message_id",
        F.col("count").alias("delivery_count"),
        outcome.alias("outcome"),
        "failed_rules",
        F.when(F.isnull("failed_rules"), F.col("kept_id")).alias("kept_message_id"),
        "body_sha256",
    )
    return tables.overwrite(audit_df, output_path)
