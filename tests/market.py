"""Synthetic skewed data to stress the jobs: one hot key holds a third of each table, with ties and edge-case values."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    INF,
    NAN,
    make_arrow_table,
    timestamp_at,
    bar,
    make_message_body,
    date_at,
    message,
    tick,
)
from tickwarden import schemas
from tickwarden.sources import csv_bars, dataset

LISTED_TICKERS = ["HOT", "AAB", "ABB", "AB", "AABB", "FLAT", "ÉÉ", "😀X"]
UNLISTED_TICKERS = [None, "", " aab ", "AAA", "ＨＯＴ", "😀", "X" * 200]
SOURCES = ["north"] * 4 + ["süd", "süd", "NORTH", " north", "", None]
TRADING_DAY_OFFSETS = [offset for offset in range(-28, 12) if offset % 7 < 5]


def write(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write the dataset as Parquet and return its directory. Omitted tables are written empty."""
    for name, schema in dataset.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            dataset.get_table_path(str(output_dir), name),
        )
    return str(output_dir)


def make_skewed_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _MarketDataGenerator(seed)
    bars_by_key = {
        (row["ticker"], row["trade_date"]): row
        for row in map(generator.bar, range(900))
    }
    messages = [generator.message(i) for i in range(400)]
    return {
        "bronze_ticks": [generator.tick(i) for i in range(2_000)],
        "bronze_bars": [generator.bar(i) for i in range(900)],
        "silver_bars": [
            row
            for row in bars_by_key.values()
            if None not in map(row.get, schemas.BAR_VALUE_COLUMNS)
        ],
        "quarantined_bars": [generator.entry(i) for i in range(200)],
        "hub_messages": messages + messages[::9] + messages[3:4] * 200,
        "bar_csv_lines": [generator.line(i) for i in range(500)],
        "tick_reviews": [generator.judgement(i) for i in range(600)],
        "corporate_actions": [generator.notice(i) for i in range(90)],
        "listed_tickers": [
            {"ticker": ticker} for ticker in LISTED_TICKERS + ["HOT"] * 5
        ],
        "trading_days": [
            {
                "trade_date": date_at(offset),
                "opens_at": timestamp_at(days=offset, hours=14),
                "closes_at": timestamp_at(days=offset, hours=21),
            }
            for offset in TRADING_DAY_OFFSETS[:20] + TRADING_DAY_OFFSETS[21:]
        ],
    }


class _MarketDataGenerator(random.Random):
    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.04 else default

    def ticker(self, number: int) -> str | None:
        return (
            "HOT"
            if number % 3 == 0
            else self.choice(LISTED_TICKERS * 6 + UNLISTED_TICKERS)
        )

    def price(self, ticker: str | None, day_offset: int) -> float | None:
        mean_price = 20 if ticker == "ABB" and day_offset > 0 else 60
        valid_price = (
            0.1
            if ticker == "FLAT"
            else self.mostly(round(self.gauss(mean_price, 1), 2), 6.0, 90.0, 600.0)
        )
        return self.mostly(valid_price, None, NAN, INF, -INF, 0.0, -1.0)

    def instant(self, day_offset: int) -> datetime:
        return timestamp_at(
            days=day_offset,
            hours=self.choice([14, 14, 14, 23.9]),
            seconds=30 * self.randrange(-4, 40),
        )

    def tick(self, number: int) -> dict:
        symbol = self.ticker(number)
        day_offset = self.choice(TRADING_DAY_OFFSETS[::3])
        ingested_at = (
            timestamp_at(hours=15) if number % 6 == 0 else self.instant(day_offset)
        )
        lag = timedelta(
            seconds=self.mostly(
                self.choice([0, 1.5, 20, 300]), -3_600, 300.000001, 900_000
            )
        )
        return tick(
            number,
            symbol=symbol,
            price=self.price(symbol, day_offset),
            volume=self.mostly(
                float(self.randrange(1, 50)), None, NAN, INF, -0.0, 0.0, -2.5
            ),
            source_system=self.choice(SOURCES),
            event_time=self.mostly(ingested_at - lag, None),
            ingestion_timestamp=ingested_at,
            batch_id=f"{ingested_at:%j-%H}-{ingested_at.minute // 8}",
        )

    def bar(self, number: int) -> dict:
        ticker = self.ticker(number)
        day_offset = 0 if number % 3 == 0 else self.choice(TRADING_DAY_OFFSETS)
        ingested_at = timestamp_at(
            days=day_offset + self.choice([0, 0, 1, 3]), hours=self.choice([18, 22])
        )
        return bar(
            number,
            ticker=ticker,
            open_price=self.mostly(60.0, None, NAN, 0.0),
            close_price=60.0 if number % 6 == 0 else self.price(ticker, day_offset),
            high_price=self.mostly(61.0, None, INF, NAN, 1.0),
            low_price=self.mostly(59.0, None, -INF),
            volume=(
                100
                if number % 6 == 0
                else self.mostly(self.randrange(50, 200), None, 0, 10**12)
            ),
            trade_date=self.mostly(
                date_at(day_offset), None, date_at(-19_730), date_at(27_000)
            ),
            source_system=self.choice(SOURCES),
            ingestion_timestamp=ingested_at,
            batch_id=f"{ingested_at:%j-%H}",
        )

    def entry(self, number: int) -> dict:
        quarantine_fields = {
            "quarantine_reason": self.choice(["rule", "schema"]),
            "quarantine_timestamp": self.instant(14),
        }
        return self.bar(number) | {"entry_id": number} | quarantine_fields

    def message(self, number: int) -> dict:
        event = self.tick(number)
        fields = {
            name: None if event[name] in (NAN, INF, -INF) else event[name]
            for name in schemas.TICK.names
        }
        raw_event_time = event["event_time"] and self.mostly(
            event["event_time"].isoformat(), "2024-02-30T00:00:00Z", 17
        )
        json_body = make_message_body(
            **fields
            | {"event_time": raw_event_time}
            | self.mostly({}, {"price": "1.5"}, {"extra": {"price": [1]}})
        )
        # Deliberately corrupt a small fraction of the message bodies.
        body = self.mostly(
            json_body,
            None,
            b"",
            json_body[:20],
            json_body + b"}",
            b"\xff\xfe",
            b"[]",
            b"{}",
        )
        position = {
            "shard_id": number % 2,
            "sequence_number": number // 2 + number // 50 * 3,
        }
        return message(
            number,
            self.mostly(body, make_message_body()),
            enqueued_time=event["ingestion_timestamp"],
            **position,
        )

    def line(self, number: int) -> dict:
        row = self.bar(number)
        fields = [
            "" if row[name] is None else str(row[name]).replace("nan", "NaN")
            for name in schemas.BAR.names
        ]
        text = ",".join(
            self.mostly(field, f'"{field}"', '"1,000"', "N/A") for field in fields
        )
        metadata = {
            "line_id": number,
            "file_name": f"{number // 150}.csv",
            "received_at": timestamp_at(hours=-(number // 300)),
        }
        return metadata | {
            "line_text": self.mostly(
                text, None, "", csv_bars.HEADER, text + ",,", fields[0] + ",1"
            )
        }

    def judgement(self, number: int) -> dict:
        review_fields = {
            "is_bad": self.choice([True, False, False, None]),
            "reviewed_at": timestamp_at(days=self.choice([20, 21])),
        }
        return {
            "review_id": number,
            "tick_id": 3 if number % 3 == 0 else self.randrange(2_100),
        } | review_fields

    def notice(self, number: int) -> dict:
        effective_date = (
            date_at(5)
            if number % 3 == 0
            else self.mostly(date_at(self.choice([-20, 0, 23, 24])), None)
        )
        ratio = self.choice([2.0, 3.0, 0.1, 1.0, 0.0, -2.0, None, NAN, INF])
        split_fields = {
            "ticker": self.ticker(number),
            "effective_date": effective_date,
            "split_ratio": ratio,
        }
        return {
            "notice_id": number,
            "announced_at": timestamp_at(days=self.choice([-30, -29])),
        } | split_fields
