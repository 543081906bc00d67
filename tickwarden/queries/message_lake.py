"""End-to-end jobs on the raw message stream: audit trail, dead-letter replay, reports and the live pipeline."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickwarden.config import AlertLimits
from tickwarden.functions.numeric import percent
from tickwarden.logs import new_run_id
from tickwarden.operators.metrics import union_with_label
from tickwarden.operators.reports import VIOLATION_LABELS
from tickwarden.plans import full_run
from tickwarden.plans.audit_trail import write_audit_trail
from tickwarden.plans.dead_letters import enforce_message_schema, replay_dead_letters
from tickwarden.plans.reporting import publish_message_reports
from tickwarden.queries import AS_OF
from tickwarden.queries.inputs import replay_deliveries, build_run_config
from tickwarden.queries.shared_sql import (
    BY_SYMBOL,
    DECODED_MESSAGES,
    IS_VALID_TICK,
    MESSAGE_STATUS,
    is_z_outlier,
    pct,
    period_index,
    stddev_pop,
    count_if,
    utc_day,
    z_score,
)
from tickwarden.schemas import PRICE_COLUMNS
from tickwarden.session import new_temp_path
from tickwarden.sources import tables
from tickwarden.sources.dataset import load, get_table_path
from tickwarden.sources.streams import AVAILABLE_NOW_TRIGGER
from tickwarden.streaming.live_feed import LIVE_BARS, LiveTables, start_live_feed
from tickwarden.streaming.scoring import store_baselines

SYMBOL_ALIASES = {"symbol": ("Symbol", "ticker")}
_EVENT = "symbol, event_time, price, volume, source_system"


def message_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and curate the messages batch by batch, and return each message's outcome and the reason for it."""
    work_dir = new_temp_path(spark, "audit-trail")
    config = build_run_config(spark, data_dir, "messages", "hub_messages")
    for source_path in replay_deliveries(spark, data_dir, "hub_messages", work_dir):
        run_id = new_run_id()
        full_run.land(spark, replace(config, source=source_path), run_id)
        full_run.curate(spark, config, run_id)
    return write_audit_trail(spark, config.locations, f"{work_dir}/trail")


MESSAGE_AUDIT_TRAIL_SQL = f"""
WITH {DECODED_MESSAGES},
judged AS (
    SELECT message_id, enqueued_time, {_EVENT}, sha256(body) AS body_sha256, count(*) AS delivery_count,
        nullif(concat_ws(',', if(doc IS NOT NULL, NULL, 'decodable'),
            if(isfinite(price) AND price > 0, NULL, 'price_positive'),
            if(isfinite(volume) AND volume > 0, NULL, 'volume_positive'),
            if(symbol IS NOT NULL, NULL, 'no_null_ticker'), if(event_time IS NOT NULL, NULL, 'no_null_date'),
            if(is_listed, NULL, 'valid_ticker')), '') AS failed_rules
    FROM (SELECT *, symbol IN (SELECT ticker FROM listed_tickers) AS is_listed FROM decoded) GROUP BY ALL),
traced AS (
    SELECT *, if(failed_rules IS NULL, first(message_id) OVER same_event, NULL) AS kept_message_id FROM judged
    WINDOW same_event AS (PARTITION BY {_EVENT} ORDER BY enqueued_time, message_id))
SELECT message_id, delivery_count,
    CASE WHEN failed_rules IS NOT NULL THEN 'quarantined' WHEN kept_message_id = message_id THEN 'kept'
        ELSE 'duplicate' END AS outcome,
    failed_rules, kept_message_id, body_sha256
FROM traced
"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter messages that fail schema validation, replay them with symbol field aliases, and ingest those that pass."""
    work_dir = new_temp_path(spark, "dead-letters")
    accepted_path = f"{work_dir}/accepted"
    dead_letter_path = f"{work_dir}/dead_letters"
    enforce_message_schema(
        load(spark, data_dir, "hub_messages"), accepted_path, dead_letter_path
    )
    return replay_dead_letters(
        spark, accepted_path, dead_letter_path, f"{work_dir}/audit", SYMBOL_ALIASES
    )


DEAD_LETTER_REPLAY_SQL = f"""
WITH {DECODED_MESSAGES},
letters AS (
    SELECT DISTINCT *, {MESSAGE_STATUS} AS old_status,
        [name FOR name IN ['symbol', 'Symbol', 'ticker'] IF json_type(doc, name) <> 'NULL'][1] AS symbol_name
    FROM decoded WHERE old_status <> 'accepted'),
aliased AS (
    SELECT * REPLACE (
        if(json_type(doc, symbol_name) = 'VARCHAR', doc ->> symbol_name, NULL) AS symbol,
        if(symbol_name IS NULL, doc, json_merge_patch(doc, json_object('symbol', doc -> symbol_name))) AS doc)
    FROM letters),
judged AS (SELECT *, {MESSAGE_STATUS} AS new_status FROM aliased)
SELECT message_id, old_status, new_status, landed.* EXCLUDE (message_id)
FROM judged LEFT JOIN (SELECT message_id, {_EVENT} FROM judged WHERE new_status = 'accepted') landed USING (message_id)
"""


def message_lake_reports_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    limits: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Run the message pipeline, publish its reports and alerts, and return their key metrics in a common schema."""
    config = build_run_config(
        spark, data_dir, "messages", "hub_messages", limits=limits, dashboard=False
    )
    full_run.run_all(spark, config)
    publish_message_reports(
        spark,
        config.locations,
        reports_dir := new_temp_path(spark, "reports"),
        as_of,
        limits,
    )

    def read_report_metrics(
        report_name: str,
        hit_count_expr: str,
        date_expr: str = "NULL",
        subject_expr: str = "NULL",
        predicate: str = "true",
    ) -> DataFrame:
        key_exprs = (
            f"date({date_expr}) AS report_date",
            f"string({subject_expr}) AS subject",
        )
        report = spark.read.parquet(f"{reports_dir}/{report_name}").filter(predicate)
        return report.selectExpr(
            *key_exprs, "total_records AS total_count", f"{hit_count_expr} AS hit_count"
        )

    field_template = "CASE rule_name WHEN '{price_positive}' THEN 'price' WHEN '{volume_positive}' THEN 'volume' END"
    violations = read_report_metrics(
        "rule_violations",
        "violation_count",
        subject_expr=field_template.format_map(VIOLATION_LABELS),
    )
    invalid_count_expr = "total_records - valid_records"
    is_quarantine_alert = "metric = 'quarantine_rate_pct'"
    metrics_by_report = {
        "overall_dq_score": read_report_metrics(
            "overall_dq_score", "total_clean", "report_date", "source_system"
        ),
        "ticker_anomaly_rate": read_report_metrics(
            "ticker_anomaly_rate", "anomaly_count", subject_expr="ticker"
        ),
        "completeness_check": read_report_metrics(
            "completeness_check", "complete_records"
        ),
        "rule_violations": violations.dropna(subset="subject"),
        "quarantine_alerts": read_report_metrics(
            "alerts",
            invalid_count_expr,
            "enqueued_date",
            "source_system",
            is_quarantine_alert,
        ),
    }
    return (
        union_with_label("report_name", metrics_by_report)
        .filter("total_count > 0")
        .withColumn("pct", percent("hit_count", "total_count"))
    )


MESSAGE_LAKE_REPORTS_RUN_SQL = f"""
WITH {DECODED_MESSAGES},
once AS (SELECT DISTINCT message_id, enqueued_time, {_EVENT}, {IS_VALID_TICK} AS is_valid FROM decoded),
ticks AS (
    SELECT *, {utc_day("event_time")} AS day, {is_z_outlier(z_score("price", BY_SYMBOL))} AS is_anomaly
    FROM (SELECT DISTINCT {_EVENT} FROM once WHERE is_valid)),
figures (report_name, report_date, subject, total_count, hit_count) AS (
    SELECT 'overall_dq_score', day, source_system, count(*), {count_if("NOT is_anomaly")} FROM ticks GROUP BY 2, 3
    UNION ALL SELECT 'ticker_anomaly_rate', NULL, symbol, count(*), {count_if("is_anomaly")}
        FROM ticks WHERE day >= DATE '{AS_OF}' - 30 GROUP BY 3
    UNION ALL SELECT 'completeness_check', NULL, NULL, count(*),
        {count_if("symbol IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL")} FROM once
    UNION ALL SELECT 'rule_violations', NULL, 'price', count(*), {count_if("price <= 0")} FROM once
    UNION ALL SELECT 'rule_violations', NULL, 'volume', count(*), {count_if("volume <= 0")} FROM once
    UNION ALL SELECT 'quarantine_alerts', {utc_day("enqueued_time")}, source_system, count(*), {count_if("NOT is_valid")}
        FROM once GROUP BY 2, 3)
SELECT *, {pct("hit_count", "total_count")} AS pct
FROM figures WHERE total_count > 0 AND (report_name <> 'quarantine_alerts' OR pct > 10)
"""


def live_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages through the full live pipeline and return the minute bars with their alert counts."""
    work_dir = new_temp_path(spark, "live-feed")
    targets = LiveTables.under(work_dir)
    tickers_path = get_table_path(data_dir, "listed_tickers")
    baselines_path = f"{work_dir}/baselines"
    store_baselines(load(spark, data_dir, "bronze_ticks"), baselines_path)
    for source_path in replay_deliveries(spark, data_dir, "hub_messages", work_dir):
        start_live_feed(
            spark,
            source_path,
            tickers_path,
            baselines_path,
            targets,
            AVAILABLE_NOW_TRIGGER,
            hourly=False,
        ).awaitTermination()
    bars = tables.read(spark, targets.minute_bars, LIVE_BARS)
    return bars.select(
        "symbol",
        "minute_start",
        "tick_count",
        *PRICE_COLUMNS,
        "baseline_alerts",
        "running_alerts",
    )


LIVE_FEED_RUN_SQL = f"""
WITH {DECODED_MESSAGES},
baselines AS (
    SELECT symbol, avg(price) AS mean, {stddev_pop("price")} AS std FROM bronze_ticks
    WHERE isfinite(price) AND price > 0 GROUP BY ALL),
ticks AS (
    SELECT * FROM decoded WHERE {IS_VALID_TICK}
    QUALIFY row_number() OVER (PARTITION BY {_EVENT} ORDER BY enqueued_time, message_id) = 1),
scored AS (
    SELECT *, {is_z_outlier("(price - mean) / nullif(std, 0)")} AS is_far,
        count(*) OVER history >= 20 AND {is_z_outlier(z_score("price", "OVER history"))} AS is_sudden
    FROM ticks LEFT JOIN baselines USING (symbol)
    WINDOW history AS (
        PARTITION BY symbol ORDER BY enqueued_time, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT symbol, to_timestamp({period_index("event_time", 60)} * 60) AS minute_start, count(*) AS tick_count,
    first(price ORDER BY event_time, message_id) AS open_price,
    last(price ORDER BY event_time, message_id) AS close_price, max(price) AS high_price, min(price) AS low_price,
    {count_if("is_far")} AS baseline_alerts, {count_if("is_sudden")} AS running_alerts
FROM scored GROUP BY ALL
"""
