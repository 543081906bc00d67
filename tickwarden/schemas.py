"""Schemas for the raw inputs and the bronze, silver and quarantine tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
FLAG = BooleanType()
DATE, INSTANT = DateType(), TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Columns that uniquely identify a row. `message_id` is excluded because messages can be redelivered.
ROW_ID_COLUMNS = ("tick_id", "bar_id", "entry_id")
PRICE_COLUMNS = ("open_price", "close_price", "high_price", "low_price")
BAR_KEY_COLUMNS = ("ticker", "trade_date")
BAR_VALUE_COLUMNS = (*BAR_KEY_COLUMNS, *PRICE_COLUMNS, "volume")
# Sort key for versions of the same bar; the highest value is the latest.
BAR_VERSION_COLUMNS = ("ingestion_timestamp", "bar_id")
# Sort key for tick arrival order.
TICK_ORDER_COLUMNS = ("ingestion_timestamp", "tick_id")

TICK = schema(
    symbol=TEXT, event_time=INSTANT, price=NUMBER, volume=NUMBER, source_system=TEXT
)
BAR = schema(
    ticker=TEXT,
    **dict.fromkeys(PRICE_COLUMNS, NUMBER),
    volume=INTEGER,
    trade_date=DATE,
    source_system=TEXT,
)
LINEAGE = schema(ingestion_timestamp=INSTANT, batch_id=TEXT)

MESSAGES = schema(
    message_id=INTEGER,
    shard_id=INTEGER,
    sequence_number=INTEGER,
    enqueued_time=INSTANT,
    body=BinaryType(),
)
LINE_METADATA = schema(line_id=INTEGER, file_name=TEXT, received_at=INSTANT)
CSV_LINES = schema(LINE_METADATA, line_text=TEXT)

BRONZE_TICKS = schema(schema(tick_id=INTEGER), TICK, LINEAGE)
BRONZE_BARS = schema(schema(bar_id=INTEGER), BAR, LINEAGE)
# Output schemas of the two ingest jobs: the bronze columns plus source metadata.
MESSAGE_METADATA = schema(message_id=INTEGER, enqueued_time=INSTANT, body=BinaryType())
BRONZE_MESSAGES = schema(
    BRONZE_TICKS,
    MESSAGE_METADATA,
    status=TEXT,
    record_quality=TEXT,
    ingestion_date=DATE,
)
BRONZE_CSV_BARS = schema(
    BRONZE_BARS, LINE_METADATA, record_quality=TEXT, ingestion_date=DATE
)
SILVER_BARS = schema(BAR, LINEAGE)
QUARANTINED_BARS = schema(
    schema(entry_id=INTEGER),
    SILVER_BARS,
    quarantine_reason=TEXT,
    quarantine_timestamp=INSTANT,
)

LISTED_TICKERS = schema(ticker=TEXT, venue=TEXT)
TICK_REVIEWS = schema(
    review_id=INTEGER, tick_id=INTEGER, is_bad=FLAG, reviewed_at=INSTANT
)
TRADING_DAYS = schema(trade_date=DATE, opens_at=INSTANT, closes_at=INSTANT)
CORPORATE_ACTIONS = schema(
    notice_id=INTEGER,
    announced_at=INSTANT,
    ticker=TEXT,
    effective_date=DATE,
    split_ratio=NUMBER,
)

_LOSSLESS_CASTS = {
    (IntegerType(), INTEGER),
    (IntegerType(), NUMBER),
    (FloatType(), NUMBER),
}


class BarLayout(NamedTuple):
    """The bar columns stored in silver and quarantine, and the version columns that determine the latest record."""

    schema: StructType
    version: tuple[str, ...]


LANDED_BAR_LAYOUT = BarLayout(BRONZE_BARS, BAR_VERSION_COLUMNS)
# Version by receipt time, since one load can ingest many files and files can be loaded out of order.
DELIVERED_BAR_LAYOUT = BarLayout(
    schema(BRONZE_BARS, LINE_METADATA), ("received_at", "line_id", "file_name")
)


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has an incompatible type."""


def enforce_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Select the expected columns with lossless numeric widening; raise `SchemaMismatchError` on other mismatches."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif (
            actual != field.dataType and (actual, field.dataType) not in _LOSSLESS_CASTS
        ):
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df.select(
        [F.col(field.name).cast(field.dataType) for field in expected_schema]
    )
