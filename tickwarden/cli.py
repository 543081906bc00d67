"""Command-line interface with one subcommand per job. Options are derived from each command's function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwarden import schemas
from tickwarden.config import (
    IQR_MULTIPLIER,
    Z_THRESHOLD,
    AlertLimits,
    load_config,
    load_limits,
)
from tickwarden.operators.column_checks import find_column_outliers
from tickwarden.operators.rules import validate_bars
from tickwarden.plans import compaction, dead_letters, gold, reporting
from tickwarden.plans.audit_trail import write_audit_trail
from tickwarden.plans.bronze import ingest_csv
from tickwarden.plans.full_run import run_all
from tickwarden.plans.refresh import refresh_gold
from tickwarden.plans.release import replay_quarantine
from tickwarden.plans.rollback import roll_back
from tickwarden.plans.silver import SilverTables, run_silver
from tickwarden.plans.slots import process_slots
from tickwarden.plans.splits import restate_history
from tickwarden.queries.catalog import QUERIES
from tickwarden.session import build_session
from tickwarden.sources import streams, tables
from tickwarden.sources.streams import Pace
from tickwarden.streaming import curation, monitors, scoring
from tickwarden.streaming.ingest import start_dedup, start_ingest
from tickwarden.streaming.live_feed import LiveTables, start_live_feed


def run(spark: SparkSession, config: str) -> None:
    """Process new source data through the bronze, silver and gold layers."""
    run_all(spark, load_config(config))


def ingest(
    spark: SparkSession, source: str, bronze: str, progress: str, pace: Pace = Pace()
) -> None:
    """Ingest a message stream into bronze; with --drain, stop after the currently available messages."""
    start_ingest(spark, source, bronze, progress, pace).awaitTermination()


def land_csv(spark: SparkSession, source: str, bronze: str) -> None:
    """Ingest a directory of CSV files into bronze, skipping files loaded by earlier runs."""
    ingest_csv(spark, source, bronze)


def curate(
    spark: SparkSession,
    bronze: str,
    tickers: str,
    silver: str,
    quarantine: str,
    metrics: str,
    from_csv: bool = False,
) -> None:
    """Validate bronze bars, quarantine invalid rows and merge valid rows into silver."""
    targets = SilverTables(silver, quarantine, metrics)
    run_silver(
        spark,
        bronze,
        _read_listed_tickers(spark, tickers),
        targets,
        layout=_get_bar_layout(from_csv),
    )


def curate_slots(
    spark: SparkSession,
    bronze: str,
    tickers: str,
    silver: str,
    quarantine: str,
    metrics: str,
    until: datetime,
    from_csv: bool = False,
) -> None:
    """Curate the six-hour slots that have ended and have not been processed yet."""
    targets = SilverTables(silver, quarantine, metrics)
    process_slots(
        spark,
        bronze,
        _read_listed_tickers(spark, tickers),
        targets,
        until,
        _get_bar_layout(from_csv),
    )


def release(
    spark: SparkSession,
    quarantine: str,
    tickers: str,
    silver: str,
    audit: str,
    from_csv: bool = False,
) -> None:
    """Revalidate quarantined bars and move those that now pass into silver."""
    outcomes_df = replay_quarantine(
        spark,
        quarantine,
        _read_listed_tickers(spark, tickers),
        silver,
        audit,
        _get_bar_layout(from_csv),
    )
    outcomes_df.groupBy("outcome").count().show()


def score_ticks(
    spark: SparkSession, ticks: str, anomalies: str, z_threshold: float = Z_THRESHOLD
) -> None:
    """Overwrite a gold table with every tick and its z-score."""
    gold.detect_price_anomalies(spark, ticks, anomalies, z_threshold)


def score_days(
    spark: SparkSession,
    ticks: str,
    anomalies: str,
    first_date: date,
    last_date: date,
    z_threshold: float = Z_THRESHOLD,
) -> None:
    """Score the ticks in a date range against point-in-time history and append them to a gold table."""
    gold.append_days(
        _read(spark, ticks, schemas.BRONZE_TICKS),
        anomalies,
        first_date,
        last_date,
        z_threshold,
    )


def score_bars(
    spark: SparkSession,
    silver: str,
    anomalies: str,
    scorecard: str,
    z_threshold: float = Z_THRESHOLD,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> None:
    """Score the silver bars and overwrite the anomaly and scorecard tables."""
    gold.detect_bar_anomalies(
        spark, silver, anomalies, scorecard, z_threshold, iqr_multiplier
    )


def report(
    spark: SparkSession,
    bronze: str,
    tickers: str,
    quarantine: str,
    anomalies: str,
    scorecard: str,
    output: str,
    as_of: date,
    from_messages: bool = False,
) -> None:
    """Write the seven data quality reports for the bar tables or for a data lake ingested from messages."""
    if from_messages:
        layers = reporting.read_message_layers(
            spark, bronze, quarantine, anomalies, scorecard
        )
    else:
        bars_df = _read(spark, bronze, schemas.BRONZE_BARS)
        layers = reporting.Layers(
            bronze_raw=bars_df,
            silver_validated=validate_bars(
                bars_df, _read_listed_tickers(spark, tickers)
            ),
            silver_quarantine=tables.read(spark, quarantine, schemas.QUARANTINED_BARS),
            gold_anomaly_records=spark.read.parquet(anomalies),
            gold_dq_scorecard=spark.read.parquet(scorecard),
        )
    reporting.publish_reports(spark, layers, output, as_of).show()


def alert(
    spark: SparkSession, bronze: str, tickers: str, alerts: str, config: str = ""
) -> None:
    """Write alerts for batches of bars that breach a data quality threshold."""
    reporting.raise_alerts(
        _read(spark, bronze, schemas.BRONZE_BARS),
        _read_listed_tickers(spark, tickers),
        alerts,
        _resolve_alert_limits(config),
    )


def alert_messages(
    spark: SparkSession,
    bronze: str,
    quarantine: str,
    anomalies: str,
    scorecard: str,
    alerts: str,
    config: str = "",
) -> None:
    """Write alerts for each day and source whose ingested messages breach a data quality threshold."""
    layers = reporting.read_message_layers(
        spark, bronze, quarantine, anomalies, scorecard
    )
    reporting.raise_feed_alerts(layers, alerts, _resolve_alert_limits(config))


def trace(spark: SparkSession, config: str, trail: str) -> None:
    """Write an audit trail with the outcome and reason for each message ingested by the configured pipeline."""
    write_audit_trail(spark, load_config(config).locations, trail).groupBy(
        "outcome"
    ).count().show()


def enforce_schema(
    spark: SparkSession, source: str, accepted: str, letters: str
) -> None:
    """Validate a message table against the schema and split it into accepted and dead-letter tables."""
    dead_letters.enforce_message_schema(
        _read(spark, source, schemas.MESSAGES), accepted, letters
    )


def replay_letters(
    spark: SparkSession, accepted: str, letters: str, audit: str, aliases: str
) -> None:
    """Land the dead letters that conform under other field names, such as --aliases symbol=Symbol,symbol=ticker."""
    aliases_by_field: dict[str, list[str]] = {}
    for field, alias in _parse_pairs(aliases):
        aliases_by_field.setdefault(field, []).append(alias)
    dead_letters.replay_dead_letters(
        spark, accepted, letters, audit, aliases_by_field
    ).groupBy("new_status").count().show()


def refresh(
    spark: SparkSession,
    config: str,
    bronze: str,
    tickers: str,
    changes: str,
    from_csv: bool = False,
) -> None:
    """Merge late and corrected bars into the configured tables, rescore the affected tickers and log the changes."""
    run_config = load_config(config)
    layout = _get_bar_layout(from_csv)
    incoming_df = _read(spark, bronze, layout.schema)
    listed_tickers_df = _read_listed_tickers(spark, tickers)
    refresh_gold(
        incoming_df,
        listed_tickers_df,
        run_config.locations,
        changes,
        run_config.z_threshold,
        run_config.iqr_multiplier,
        layout,
    )


def rollback(
    spark: SparkSession,
    bronze: str,
    tickers: str,
    silver: str,
    audit: str,
    imported: str = "",
    min_score: float = AlertLimits.min_dq_score,
) -> None:
    """Roll back deliveries from silver when their data quality score is below --min-score."""
    outcomes_df = roll_back(
        spark,
        bronze,
        _read_listed_tickers(spark, tickers),
        silver,
        audit,
        imported or None,
        min_score,
    )
    outcomes_df.groupBy("outcome").count().show()


def restate(
    spark: SparkSession,
    silver: str,
    notices: str,
    adjusted: str,
    baselines: str,
    as_of: date,
    z_threshold: float = Z_THRESHOLD,
) -> None:
    """Write split-adjusted silver bars and their baselines."""
    restate_history(spark, silver, notices, adjusted, baselines, as_of, z_threshold)


def check_columns(
    spark: SparkSession,
    table: str,
    id_column: str,
    checks: str,
    output: str,
    z_threshold: float = Z_THRESHOLD,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> None:
    """Write outliers in value columns grouped by key columns, such as --checks symbol=price,source_system=volume."""
    df = spark.read.parquet(table)
    tables.replace(
        find_column_outliers(
            df, id_column, _parse_pairs(checks), z_threshold, iqr_multiplier
        ),
        output,
    )


def monitor(
    spark: SparkSession,
    ticks: str,
    tickers: str,
    output: str,
    config: str = "",
    pace: Pace = streams.UNLIMITED_TRIGGER,
) -> None:
    """Stream a tick table to maintain daily scores, hourly alerts, SLA metrics and feed sessions."""
    streams.await_all(
        monitors.start_all_monitors(
            spark,
            ticks,
            _read_listed_tickers(spark, tickers),
            output,
            pace,
            _resolve_alert_limits(config),
        )
    )


def live(
    spark: SparkSession,
    source: str,
    tickers: str,
    history: str,
    output: str,
    set_aside: str = "",
    pace: Pace = Pace(),
) -> None:
    """Write baselines from a tick table, then run the streaming pipeline from messages to minute bars with alert counts."""
    baselines_path = f"{output}/baselines"
    targets = LiveTables.under(output)
    scoring.store_baselines(_read(spark, history, schemas.BRONZE_TICKS), baselines_path)
    streaming_query = start_live_feed(
        spark,
        source,
        tickers,
        baselines_path,
        targets,
        pace,
        set_aside_path=set_aside or None,
    )
    streaming_query.awaitTermination()


def live_dedup(
    spark: SparkSession, source: str, output: str, progress: str, pace: Pace = Pace()
) -> None:
    """Deduplicate a message stream, writing each message exactly once."""
    start_dedup(spark, source, output, progress, pace).awaitTermination()


def live_silver(
    spark: SparkSession, bronze: str, tickers: str, output: str, pace: Pace = Pace()
) -> None:
    """Curate a stream of bronze bars into silver, quarantine and metrics tables under --output."""
    targets = SilverTables.under(output)
    curation.start_silver(
        spark, bronze, tickers, targets, f"{output}/progress", pace
    ).awaitTermination()


def live_bars(
    spark: SparkSession,
    ticks: str,
    bars: str,
    set_aside: str,
    progress: str,
    pace: Pace = Pace(),
) -> None:
    """Aggregate on-time ticks into one-minute bars and write the remaining ticks to --set-aside."""
    curation.start_minute_bars(
        spark, ticks, bars, set_aside, progress, pace
    ).awaitTermination()


def live_baseline_scores(
    spark: SparkSession,
    source: str,
    history: str,
    output: str,
    z_threshold: float = Z_THRESHOLD,
    pace: Pace = Pace(),
) -> None:
    """Write baselines from a tick table and score incoming messages against them."""
    paths = f"{output}/baselines", f"{output}/scored", f"{output}/progress"
    scoring.store_baselines(_read(spark, history, schemas.BRONZE_TICKS), paths[0])
    scoring.start_baseline_scoring(
        spark, source, *paths, pace, z_threshold
    ).awaitTermination()


def live_running_scores(
    spark: SparkSession,
    ticks: str,
    alerts: str,
    progress: str,
    z_threshold: float = Z_THRESHOLD,
    set_aside: str = "",
    pace: Pace = Pace(),
) -> None:
    """Alert on outlier ticks using a running z-score over all earlier ticks of the same symbol."""
    paths = ticks, alerts, progress
    scoring.start_running_zscore(
        spark, *paths, pace, z_threshold, set_aside_path=set_aside or None
    ).awaitTermination()


def compact(
    spark: SparkSession,
    table: str,
    target_file_bytes: int = compaction.TARGET_FILE_BYTES,
    open_from: str = "",
    despite_streams: bool = False,
) -> None:
    """Compact the small files in each past date partition into fewer, larger files."""
    options = {"open_from": open_from or None, "despite_streams": despite_streams}
    compaction.compact(spark, table, target_file_bytes, **options).show()


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a named query on a dataset directory and write the result or show its first rows."""
    if name not in QUERIES:
        raise SystemExit(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data_dir)
    if output:
        tables.replace(result_df, output)
    else:
        result_df.show()


COMMANDS = (
    run,
    ingest,
    land_csv,
    curate,
    curate_slots,
    release,
    score_ticks,
    score_days,
    score_bars,
    report,
    alert,
    alert_messages,
    trace,
    enforce_schema,
    replay_letters,
    refresh,
    rollback,
    restate,
    check_columns,
    monitor,
    live,
    live_dedup,
    live_silver,
    live_bars,
    live_baseline_scores,
    live_running_scores,
    compact,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="tickwarden", description="Quality jobs for market ticks and daily bars."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_command_arguments(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )

    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickwarden").setLevel(options.pop("log_level"))
    if "drain" in options:
        options["pace"] = Pace(**{name: options.pop(name) for name in asdict(Pace())})
    options.pop("command")(build_session(), **options)


def _add_command_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        param_type = parameter.annotation
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param_type is Pace:
            _add_trigger_arguments(parser, parameter.default)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                flag,
                type=getattr(param_type, "fromisoformat", param_type),
                required=True,
            )
        else:
            parser.add_argument(
                flag,
                type=param_type,
                default=parameter.default,
                help="default: %(default)r",
            )


def _add_trigger_arguments(parser: argparse.ArgumentParser, default: Pace) -> None:
    parser.add_argument(
        "--interval", help="how often a batch runs; default: %(default)r"
    )
    parser.add_argument(
        "--rows-per-trigger",
        type=int,
        help="the most rows in a batch; default: %(default)r",
    )
    parser.add_argument(
        "--rows-per-file",
        type=int,
        help="the most rows in a source file; default: %(default)r",
    )
    parser.add_argument(
        "--bytes-per-trigger",
        type=int,
        help="limit a batch of files by their size instead",
    )
    parser.add_argument(
        "--drain", action="store_true", help="end when all that is there now is done"
    )
    parser.set_defaults(**asdict(default))


def _parse_pairs(text: str) -> list[tuple[str, str]]:
    pairs = [tuple(pair.split("=")) for pair in text.split(",")]
    if any(len(pair) != 2 for pair in pairs):
        raise SystemExit(f"expected NAME=NAME pairs, separated by commas, not {text!r}")
    return pairs


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a required Parquet input. A missing path raises an error so a typo isn't treated as an empty table."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _read_listed_tickers(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.LISTED_TICKERS)


def _get_bar_layout(from_csv: bool) -> schemas.BarLayout:
    return schemas.DELIVERED_BAR_LAYOUT if from_csv else schemas.LANDED_BAR_LAYOUT


def _resolve_alert_limits(config: str) -> AlertLimits:
    return load_limits(config) if config else AlertLimits()
