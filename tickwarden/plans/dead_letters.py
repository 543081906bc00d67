"""Route messages that fail schema validation to a dead-letter table, and replay them with field aliases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.functions.clock import utc_date
from tickwarden.logs import new_run_id
from tickwarden.plans.bronze import with_lineage
from tickwarden.session import cached, checkpoint, run_concurrently
from tickwarden.sources import messages, tables

_PARTITION_COLUMN = "enqueued_date"
DEAD_LETTER_SCHEMA = schemas.schema(
    schemas.MESSAGES,
    status=schemas.TEXT,
    delivery_count=schemas.INTEGER,
    enqueued_date=schemas.DATE,
)
# Audit record for a successfully replayed message: the original dead letter plus its decoded fields and lineage.
REPLAY_AUDIT_SCHEMA = schemas.schema(
    DEAD_LETTER_SCHEMA, schemas.TICK, schemas.LINEAGE, old_status=schemas.TEXT
)


def enforce_message_schema(
    raw_df: DataFrame,
    accepted_path: str,
    dead_letter_path: str,
    run_id: str | None = None,
) -> DataFrame:
    """Deduplicate messages, write the valid ones decoded, and dead-letter the rest with their body and status.

    Returns the status of every message, read back from the two tables.
    """
    is_accepted = F.col("status") == messages.ACCEPTED
    # Only dead letters need the body, so null it for accepted messages to avoid shuffling it.
    deliveries = messages.decode(raw_df).withColumn(
        "body", F.when(~is_accepted, F.col("body"))
    )
    with cached(
        messages.count_deliveries(deliveries).withColumn(
            _PARTITION_COLUMN, utc_date("enqueued_time")
        )
    ) as decoded_df:
        valid_df = with_lineage(
            decoded_df.filter(is_accepted).drop("body"), run_id or new_run_id()
        )
        accepted_df = tables.overwrite(valid_df, accepted_path, _PARTITION_COLUMN)
        dead_letters = tables.overwrite(
            decoded_df.filter(~is_accepted).drop(*schemas.TICK.names),
            dead_letter_path,
            _PARTITION_COLUMN,
        )
    return accepted_df.unionByName(dead_letters, allowMissingColumns=True).select(
        "message_id", "delivery_count", "status"
    )


def replay_dead_letters(
    spark: SparkSession,
    accepted_path: str,
    dead_letter_path: str,
    audit_path: str,
    aliases: messages.Aliases,
    run_id: str | None = None,
) -> DataFrame:
    """Decode the stored dead letters using `aliases`, and move those that are now valid to the accepted table.

    Returns both replayed and remaining dead letters with their `old_status`, `new_status` and, if replayed, decoded
    fields. Retries are idempotent: a dead letter is deleted only after its audit record is written, and is
    appended to the accepted table only if it isn't already there.
    """
    tables.recover_rewrite(spark, dead_letter_path)
    dead_letters = tables.read(
        spark, dead_letter_path, DEAD_LETTER_SCHEMA
    ).withColumnRenamed("status", "old_status")
    decoded_df = checkpoint(messages.decode(dead_letters, aliases=aliases))
    is_accepted = F.col("status") == messages.ACCEPTED
    replayed_df = checkpoint(
        with_lineage(decoded_df.filter(is_accepted), run_id or new_run_id())
    )
    run_concurrently(
        spark,
        lambda: tables.append_new(
            replayed_df.select(*REPLAY_AUDIT_SCHEMA.names),
            audit_path,
            ["message_id"],
            _PARTITION_COLUMN,
        ),
        lambda: tables.append_new(
            replayed_df.drop("body", "old_status"),
            accepted_path,
            ["message_id"],
            _PARTITION_COLUMN,
        ),
    )
    tables.drop_rows(
        replayed_df,
        dead_letter_path,
        DEAD_LETTER_SCHEMA,
        ["message_id"],
        _PARTITION_COLUMN,
    )

    still_invalid_df = decoded_df.filter(~is_accepted).drop(*schemas.TICK.names)
    outcomes = tables.read(spark, audit_path, REPLAY_AUDIT_SCHEMA).unionByName(
        still_invalid_df, allowMissingColumns=True
    )
    return outcomes.select(
        "message_id",
        "old_status",
        F.col("status").alias("new_status"),
        *schemas.TICK.names
    )
