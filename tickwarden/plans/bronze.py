"""Bronze jobs for file sources: CSV ingestion and schema enforcement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.logs import StageLogger, new_run_id
from tickwarden.operators.metrics import with_ingestion_date
from tickwarden.session import cached
from tickwarden.sources import csv_bars, streams, tables
from tickwarden.sources.streams import AVAILABLE_NOW_TRIGGER


def with_lineage(df: DataFrame, run_id: str) -> DataFrame:
    """Add lineage columns recording the ingestion time and run ID.

    In a streaming query the timestamp is that of the micro-batch, and stays the same if the batch is retried.
    """
    lineage_columns = {
        "ingestion_timestamp": F.current_timestamp(),
        "batch_id": F.lit(run_id),
        "record_quality": F.lit("raw"),
    }
    return with_ingestion_date(df.withColumns(lineage_columns))


def ingest_csv(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    run_id: str | None = None,
    archived: bool = False,
) -> DataFrame:
    """Incrementally ingest new CSV files under `source_path` and return the bronze table.

    If `archived` is set, `source_path` is instead a Parquet table with one row per CSV line. Either source is
    read as a stream, with processed files tracked in a checkpoint inside the bronze table. Retrying an
    interrupted load overwrites the same partition. `bar_id` is unique within a load.
    """
    if not source_path:
        raise ValueError("a source is required")
    run_id = run_id or new_run_id()
    if archived:
        lines = streams.read_parquet_stream(
            spark, source_path, schemas.CSV_LINES, AVAILABLE_NOW_TRIGGER
        )
    else:
        lines = csv_bars.read_text(
            streams.create_file_stream_reader(spark), source_path
        )

    def write_batch(batch_df: DataFrame, load_no: int) -> None:
        bars = csv_bars.parse(
            batch_df if archived else csv_bars.assign_line_ids(batch_df)
        )
        bars_with_ids = bars.withColumns(
            {"bar_id": F.monotonically_increasing_id(), "load_no": F.lit(load_no)}
        )
        bronze_df = bars_with_ids.select(*schemas.BRONZE_CSV_BARS.names, "load_no")
        tables.recover_rewrite(batch_df.sparkSession, bronze_path)
        tables.replace_partitions(
            bronze_df, bronze_path, "ingestion_date", "load_no", gather=False
        )
        StageLogger("bronze", run_id).info("stored load %d", load_no)

    streams.start_foreach_batch(
        with_lineage(lines, run_id),
        write_batch,
        f"{bronze_path}/_progress",
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return tables.read(spark, bronze_path, schemas.BRONZE_CSV_BARS)


def enforce_csv_schema(
    lines: DataFrame, bars_path: str, quarantine_path: str
) -> DataFrame:
    """Write schema-valid lines as typed bars, quarantine the rest as raw text, and return the violations."""
    is_valid = F.size("violations") == 0
    with cached(csv_bars.parse(lines)) as parsed_df:
        tables.replace(
            parsed_df.filter(is_valid).drop("line_text", "violations"), bars_path
        )
        rejected_df = tables.overwrite(
            parsed_df.filter(~is_valid).drop(*schemas.BAR.names), quarantine_path
        )
    return rejected_df.select("line_id", "file_name", F.inline("violations"))
