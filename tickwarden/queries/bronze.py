"""Bronze queries: raw data ingestion and schema enforcement."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden import schemas
from tickwarden.plans.bronze import enforce_csv_schema
from tickwarden.plans.dead_letters import enforce_message_schema
from tickwarden.queries.shared_sql import DECODED_MESSAGES, MESSAGE_STATUS, PARSED_LINES
from tickwarden.session import new_temp_path
from tickwarden.sources import messages, tables
from tickwarden.sources.dataset import load, get_table_path
from tickwarden.sources.streams import AVAILABLE_NOW_TRIGGER
from tickwarden.streaming.ingest import start_ingest


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into a bronze table, unfiltered, with one decoded row per delivery."""
    work_dir = new_temp_path(spark, "message-ingest")
    source_path = get_table_path(data_dir, "hub_messages")
    start_ingest(
        spark,
        source_path,
        f"{work_dir}/bronze",
        f"{work_dir}/progress",
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    bronze = tables.read(spark, f"{work_dir}/bronze", schemas.BRONZE_MESSAGES)
    return bronze.select("message_id", *schemas.TICK.names, "record_quality")


BRONZE_STREAM_INGEST_SQL = f"""
WITH {DECODED_MESSAGES}
SELECT message_id, symbol, event_time, price, volume, source_system, 'raw' AS record_quality FROM decoded
"""


def message_schema_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to the accepted or dead-letter table, and return each message's status."""
    work_dir = new_temp_path(spark, "message-schema")
    return enforce_message_schema(
        load(spark, data_dir, "hub_messages"),
        f"{work_dir}/accepted",
        f"{work_dir}/dead_letters",
    )


MESSAGE_SCHEMA_ENFORCE_SQL = f"""
WITH {DECODED_MESSAGES}
SELECT message_id, count(*) AS delivery_count, any_value({MESSAGE_STATUS}) AS status FROM decoded GROUP BY message_id
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types, with message counts and first and last seen times."""
    return messages.profile_fields(load(spark, data_dir, "hub_messages"))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {DECODED_MESSAGES},
named AS (SELECT DISTINCT message_id, enqueued_time, doc, unnest(json_keys(doc)) AS field_name FROM objects),
typed AS (SELECT *, lower(json_type(doc, '$."' || field_name || '"')) AS kind FROM named)
SELECT field_name,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('double', 'bigint', 'ubigint') THEN 'number'
         ELSE kind END AS json_type,
    count(*) AS message_count, min(enqueued_time) AS first_seen, max(enqueued_time) AS last_seen,
    bool_and(kind = 'varchar' AND field_name IN ('symbol', 'event_time', 'source_system')
        OR kind IN ('double', 'bigint', 'ubigint') AND field_name IN ('price', 'volume')
        OR kind = 'null' AND field_name IN ('price', 'volume', 'source_system')) AS is_expected
FROM typed GROUP BY 1, 2
"""


def csv_schema_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines into typed bars, quarantine malformed lines, and return type and field count violations."""
    work_dir = new_temp_path(spark, "csv-schema")
    return enforce_csv_schema(
        load(spark, data_dir, "bar_csv_lines"),
        f"{work_dir}/bars",
        f"{work_dir}/quarantine",
    )


CSV_SCHEMA_ENFORCE_SQL = f"""
WITH {PARSED_LINES},
checks AS (
    SELECT line_id, file_name,
        unnest(['open_price', 'close_price', 'high_price', 'low_price', 'volume', 'trade_date', 'field_count'])
            AS column_name,
        unnest([fields[2], fields[3], fields[4], fields[5], fields[6], fields[7], len(fields)::VARCHAR]) AS raw_value,
        unnest([open_price IS NULL, close_price IS NULL, high_price IS NULL, low_price IS NULL,
                volume IS NULL, trade_date IS NULL, len(fields) <> 8]) AS is_unfit
    FROM parsed)
SELECT line_id, file_name, column_name, raw_value FROM checks WHERE is_unfit AND raw_value IS NOT NULL
"""
