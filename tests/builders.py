"""Builders for synthetic test data. Rows have valid defaults that each test can override."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwarden import schemas

NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2024, 1, 8, tzinfo=UTC)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `BASE_TIMESTAMP` (a Monday, 00:00 UTC)."""
    return BASE_TIMESTAMP + timedelta(**offset)


def date_at(day_offset: int) -> date:
    return timestamp_at(days=day_offset).date()


def bar(bar_id: int, **overrides: object) -> dict:
    prices = {
        "open_price": 10.0,
        "close_price": 11.0,
        "high_price": 12.0,
        "low_price": 9.0,
    }
    metadata = {
        "source_system": "north",
        "ingestion_timestamp": timestamp_at(hours=22),
        "batch_id": "first",
    }
    return {
        "bar_id": bar_id,
        "ticker": "AAA",
        **prices,
        "volume": 100,
        "trade_date": date_at(0),
        **metadata,
    } | overrides


def make_daily_bars(close_prices: Iterable[float], ticker: str = "AAA") -> list[dict]:
    """Build one bar per day from the given close prices."""
    return [
        bar(i, ticker=ticker, trade_date=date_at(i), close_price=close)
        for i, close in enumerate(close_prices)
    ]


def tick(tick_id: int, **overrides: object) -> dict:
    timestamps = {
        "event_time": timestamp_at(seconds=tick_id),
        "ingestion_timestamp": timestamp_at(seconds=tick_id + 1),
    }
    trade = {"symbol": "AAA", "price": 10.0, "volume": 5.0, "source_system": "north"}
    return {"tick_id": tick_id, **trade, **timestamps, "batch_id": "first"} | overrides


def make_tick_series(
    prices: Iterable[float], symbol: str = "AAA", first_id: int = 0
) -> list[dict]:
    """Build one tick per second from the given prices."""
    return [
        tick(tick_id, symbol=symbol, price=price)
        for tick_id, price in enumerate(prices, first_id)
    ]


def make_message_body(**overrides: object) -> bytes:
    event = {
        "symbol": "AAA",
        "event_time": "2024-01-08T00:00:00Z",
        "price": 10,
        "volume": 5,
        "source_system": "north",
    }
    return json.dumps(event | overrides).encode()


def message(
    message_id: int, payload: bytes | None = make_message_body(), **overrides: object
) -> dict:
    metadata = {
        "shard_id": 0,
        "sequence_number": message_id,
        "enqueued_time": timestamp_at(seconds=message_id),
    }
    return {"message_id": message_id, **metadata, "body": payload} | overrides


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(rows: Iterable[dict], schema: StructType) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def table(schema_ddl: str, *rows: tuple) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_df((dict(zip(schema.names, row, strict=True)) for row in rows), schema)


def make_bars_df(*rows: dict) -> DataFrame:
    return make_df(rows, schemas.BRONZE_BARS)


def ticks(*rows: dict) -> DataFrame:
    return make_df(rows, schemas.BRONZE_TICKS)


def make_listed_tickers_df(*tickers: str) -> DataFrame:
    return make_df(({"ticker": ticker} for ticker in tickers), schemas.LISTED_TICKERS)


def append_parquet_file(directory: Path, schema: StructType, *rows: dict) -> str:
    """Write the rows to a new Parquet file in `directory` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), directory / f"{uuid4().hex}.parquet")
    return str(directory)


@contextmanager
def stopped_at(module: object, function: str, after: bool = False) -> Iterator[None]:
    """Inject a failure before `function` runs (or just after, if `after` is set) and assert that the block raises."""
    original = getattr(module, function)

    def inject_failure(*args: object, **kwargs: object) -> None:
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(module, function, inject_failure)
        yield
