"""Streaming jobs for raw messages: bronze ingestion and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden import schemas
from tickwarden.functions.clock import utc_date
from tickwarden.logs import StageLogger, new_run_id
from tickwarden.plans.bronze import with_lineage
from tickwarden.sources import files, messages, streams, tables
from tickwarden.sources.streams import Pace


def start_ingest(
    spark: SparkSession,
    source: str,
    bronze_path: str,
    checkpoint_dir: str,
    trigger_config: Pace = Pace(),
    run_id: str | None = None,
) -> StreamingQuery:
    """Decode every delivery and append it to bronze with its body and lineage, exactly once across restarts.

    `message_id` is reused as `tick_id` so that downstream tick jobs can read the table directly.

    Spark's built-in file sink would tie the table to a metadata log, which prevents compaction. Instead, batches
    are appended as plain files, and the first batch after a restart is deduplicated against any previous attempt.
    """
    run_id = run_id or new_run_id()
    raw_df = streams.read_messages(spark, source, trigger_config).select(
        *schemas.MESSAGE_METADATA.names
    )
    may_be_replay = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        ticks_df = (
            messages.decode(batch_df)
            .withColumn("tick_id", F.col("message_id"))
            .select(*schemas.BRONZE_MESSAGES.names)
        )
        if (
            may_be_replay
            and (existing_df := _read_previous_attempt(batch_df, bronze_path))
            is not None
        ):
            ticks_df = ticks_df.exceptAll(
                existing_df.withColumn("batch_id", F.lit(run_id))
            )
        tables.append(ticks_df, bronze_path, "ingestion_date", gather=False)
        may_be_replay = False
        StageLogger("bronze", run_id).info("stored batch %d", batch_id)

    return streams.start_foreach_batch(
        with_lineage(raw_df, run_id), process_batch, checkpoint_dir, trigger_config
    )


def start_dedup(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_dir: str,
    trigger_config: Pace = Pace(),
) -> StreamingQuery:
    """Append each message exactly once with its body unchanged, regardless of redeliveries or late arrival.

    A watermark would drop late first deliveries, and without one the streaming state would grow unbounded.
    Instead, deduplicate against the output table: redeliveries are exact duplicates, so only existing ids in the
    same date partition and id range need to be read.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = batch_df.distinct().withColumn(
            "enqueued_date", utc_date("enqueued_time")
        )
        tables.append_new(deduplicated_df, output_path, ["message_id"], "enqueued_date")

    return streams.start_foreach_batch(
        streams.read_messages(spark, source, trigger_config),
        process_batch,
        checkpoint_dir,
        trigger_config,
    )


def _read_previous_attempt(batch_df: DataFrame, bronze_path: str) -> DataFrame | None:
    """Return rows written by a previous attempt at this batch, matched on ingestion timestamp, or None."""
    spark = batch_df.sparkSession
    if not files.exists(spark, bronze_path):
        return None
    first_row = batch_df.select(
        "ingestion_date", F.unix_micros("ingestion_timestamp")
    ).first()
    if first_row is None:
        return None
    ingestion_date, ingestion_micros = first_row
    partition_df = tables.read_partitions(
        spark,
        bronze_path,
        schemas.BRONZE_MESSAGES,
        "ingestion_date",
        [str(ingestion_date)],
    )
    existing_df = partition_df.filter(
        F.col("ingestion_timestamp") == F.timestamp_micros(F.lit(ingestion_micros))
    )
    return None if existing_df.isEmpty() else existing_df
