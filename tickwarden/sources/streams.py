"""Streaming sources, triggers and rate limits."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tickwarden import schemas
from tickwarden.config import ROWS_PER_FILE, ROWS_PER_TRIGGER, TRIGGER_INTERVAL
from tickwarden.sources import files

# Marker file for tables used as a streaming source.
_STREAM_SOURCE_MARKER = "_FOLLOWED"
# The low bits of a message id hold the Kafka offset; the remaining high bits hold the partition.
_OFFSET_BITS = 48
_POLL_SECONDS = 5


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits (None for no limit).

    With `drain`, the query processes all available data and then stops. File sources can only be batched by whole
    files, so `rows_per_file` gives the maximum number of rows the producer writes per file. If that is unknown,
    use `bytes_per_trigger` to limit batches by total file size instead.
    """

    interval: str = TRIGGER_INTERVAL
    rows_per_trigger: int | None = ROWS_PER_TRIGGER
    rows_per_file: int = ROWS_PER_FILE
    drain: bool = False
    bytes_per_trigger: int | None = None

    def __post_init__(self) -> None:
        limits = self.rows_per_trigger, self.rows_per_file, self.bytes_per_trigger
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError(
                "rows_per_trigger, rows_per_file and bytes_per_trigger must be at least 1"
            )


# Both process all available data in one batch; `AVAILABLE_NOW_TRIGGER` then stops the query.
UNLIMITED_TRIGGER = Pace(rows_per_trigger=None)
AVAILABLE_NOW_TRIGGER = Pace(rows_per_trigger=None, drain=True)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that picks up new files of any age. By default, Spark skips files over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, trigger_config: Pace
) -> DataFrame:
    """Stream Parquet files from `path`, oldest first. The path may be a directory or a single file.

    A directory that is, or may become, a partitioned table is marked as a streaming source so compaction skips it.
    """
    if not path:
        raise ValueError("a source is required")
    reader = create_file_stream_reader(spark).schema(schema)
    if trigger_config.bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", trigger_config.bytes_per_trigger)
    elif trigger_config.rows_per_trigger:
        reader = reader.option(
            "maxFilesPerTrigger",
            max(1, trigger_config.rows_per_trigger // trigger_config.rows_per_file),
        )
    if files.is_file(spark, path):
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    elif files.exists(spark, path) and not files.has_data_files(spark, path):
        files.touch(spark, f"{path}/{_STREAM_SOURCE_MARKER}")
    return reader.parquet(path).select(*schema.names)


def is_stream_source(spark: SparkSession, table_path: str) -> bool:
    """Return whether the partitioned table has been marked as a streaming source."""
    return files.exists(spark, f"{table_path}/{_STREAM_SOURCE_MARKER}")


def read_messages(spark: SparkSession, source: str, trigger_config: Pace) -> DataFrame:
    """Stream raw messages from a directory or a `kafka://` URL (requires the Kafka connector)."""
    if urlsplit(source or "").scheme != "kafka":
        return read_parquet_stream(spark, source, schemas.MESSAGES, trigger_config)
    return from_kafka(
        spark.readStream.format("kafka")
        .options(**build_kafka_options(source, trigger_config))
        .load()
    )


def build_kafka_options(source: str, trigger_config: Pace) -> dict[str, str]:
    """Build connector options from `kafka://host:port/topic`. Query parameters add options such as credentials."""
    url = urlsplit(source)
    options = {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": url.path.lstrip("/"),
        "startingOffsets": "earliest",
    }
    if trigger_config.rows_per_trigger:
        options["maxOffsetsPerTrigger"] = str(trigger_config.rows_per_trigger)
    return options | dict(parse_qsl(url.query))


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to `schemas.MESSAGES`."""
    shard_id = F.col("partition").cast("long")
    return kafka_df.select(
        (F.shiftleft(shard_id, _OFFSET_BITS) + F.col("offset")).alias("message_id"),
        shard_id.alias("shard_id"),
        F.col("offset").alias("sequence_number"),
        F.col("timestamp").alias("enqueued_time"),
        F.col("value").alias("body"),
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its batch id.

    The query resumes from `checkpoint_dir` on restart, and the last batch may be replayed.
    """
    trigger = (
        {"availableNow": True}
        if trigger_config.drain
        else {"processingTime": trigger_config.interval}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def get_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return `<query id>-<batch id>`, which is stable across restarts."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
