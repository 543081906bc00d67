"""End-to-end streaming pipeline: message decoding, validation, deduplication, both anomaly scorers, and minute bars."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden import schemas
from tickwarden.config import Z_THRESHOLD
from tickwarden.logs import new_run_id
from tickwarden.operators.rules import filter_valid
from tickwarden.operators.tick_anomalies import flag_by_zscore
from tickwarden.plans import quarantine
from tickwarden.plans.bronze import with_lineage
from tickwarden.plans.silver import deduplicate_ticks, validate_messages
from tickwarden.session import cached, checkpoint, run_concurrently
from tickwarden.sources import messages, streams, tables
from tickwarden.sources.streams import Pace
from tickwarden.streaming import curation, scoring
from tickwarden.streaming.totals import LAST_BATCH_COLUMN

LIVE_BARS = schemas.schema(
    curation.MINUTE_BARS,
    baseline_alerts=schemas.INTEGER,
    running_alerts=schemas.INTEGER,
)


@dataclass(frozen=True)
class LiveTables:
    """Output table paths and the checkpoint location (`progress`) for the pipeline."""

    silver: str
    quarantine: str
    baseline_alerts: str
    running_alerts: str
    minute_bars: str
    progress: str

    @classmethod
    def under(cls, root: str) -> Self:
        return cls(*(f"{root}/{name}" for name in cls.__dataclass_fields__))


def start_live_feed(
    spark: SparkSession,
    source: str,
    tickers_path: str,
    baselines_path: str,
    targets: LiveTables,
    trigger: Pace = Pace(),
    z_threshold: float = Z_THRESHOLD,
    set_aside_path: str | None = None,
    hourly: bool = True,
) -> StreamingQuery:
    """Start a single query that runs all jobs, so each micro-batch is read and decoded only once.

    `baselines_path` is a table written by `scoring.store_baselines`. Every step is idempotent per batch, so the
    pipeline can resume from any point. The running scorer requires new ticks in broker enqueue order. Out-of-order
    ticks fail the query or, if `set_aside_path` is set, are written there and still included in all other steps.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        batch_name = streams.get_batch_name(batch_df, batch_id)
        listed_tickers = session.read.schema(schemas.LISTED_TICKERS).parquet(
            tickers_path
        )
        ticks = _curate(messages.decode(batch_df), listed_tickers, targets, batch_name)

        scoring_input = ticks.withColumnRenamed("enqueued_time", "ingestion_timestamp")
        running_alerts = checkpoint(
            scoring.detect_running_anomalies(
                scoring_input,
                batch_id,
                targets.progress,
                z_threshold,
                set_aside_path=set_aside_path,
            )
        )
        flagged = flag_by_zscore(
            ticks,
            z_threshold,
            session.read.schema(scoring.BASELINES).parquet(baselines_path),
        )
        flagged = checkpoint(
            flagged.join(
                running_alerts.select("tick_id", F.lit(True).alias("is_sudden")),
                "tick_id",
                "left",
            )
        )
        alert_flags = {"baseline_alerts": "is_anomaly", "running_alerts": "is_sudden"}
        alerts = flagged.filter("is_anomaly").select(
            "tick_id", "symbol", "event_time", "price", "z_score", "event_date"
        )
        run_concurrently(
            session,
            lambda: tables.append_new(
                alerts, targets.baseline_alerts, ["tick_id"], "event_date"
            ),
            lambda: scoring.store_running_alerts(
                running_alerts, targets.running_alerts
            ),
            lambda: curation.add_to_minute_bars(
                flagged, targets.minute_bars, batch_name, hourly, **alert_flags
            ),
        )

    raw_messages = streams.read_messages(spark, source, trigger).select(
        *schemas.MESSAGE_METADATA.names
    )
    return streams.start_foreach_batch(
        with_lineage(raw_messages, new_run_id()),
        process_batch,
        targets.progress,
        trigger,
    )


def _curate(
    decoded: DataFrame, listed_tickers: DataFrame, targets: LiveTables, batch_name: str
) -> DataFrame:
    """Write rejected messages and new ticks. Read the new ticks back by batch name so a retry also returns them."""
    spark = decoded.sparkSession
    with cached(validate_messages(decoded, listed_tickers)) as validated:
        valid_ticks = deduplicate_ticks(filter_valid(validated)).withColumn(
            LAST_BATCH_COLUMN, F.lit(batch_name)
        )
        event_dates = valid_ticks.agg(
            tables.collect_partition_values("event_date")
        ).first()[0]
        run_concurrently(
            spark,
            lambda: quarantine.quarantine_messages(
                validated, targets.quarantine, batch_name
            ),
            lambda: tables.append_new(
                valid_ticks, targets.silver, schemas.TICK.names, "event_date"
            ),
        )
    silver_ticks = tables.read_partitions(
        spark, targets.silver, valid_ticks.schema, "event_date", event_dates
    )
    return checkpoint(
        silver_ticks.filter(F.col(LAST_BATCH_COLUMN) == batch_name).drop(
            LAST_BATCH_COLUMN
        )
    )
