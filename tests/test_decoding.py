"""Tests for parsing JSON messages and CSV lines against their declared schemas. All malformed input is synthetic."""

import csv
import io
import json
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    INF,
    NAN,
    timestamp_at,
    make_message_body,
    make_df,
    message,
    table,
)
from tests.compare import assert_rows_equal, collect_rows
from tickwarden import schemas
from tickwarden.sources import csv_bars, messages, streams

NULL_FIELDS = (None,) * 5
VALID_FIELDS = ("AAA", timestamp_at(), 10.0, 5.0, "north")
HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)
EDGE_CASE_TEXT = st.text(st.sampled_from('a é😀,"\\{}:\t'), min_size=1, max_size=8)


def raw(*bodies):
    return make_df(
        (message(message_id, body) for message_id, body in enumerate(bodies)),
        schemas.MESSAGES,
    )


def decode_bodies(bodies, *columns):
    return collect_rows(messages.decode(raw(*bodies)).orderBy("message_id"), *columns)


def parse_lines(*texts):
    lines = [
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(texts)
    ]
    return csv_bars.parse(make_df(lines, schemas.CSV_LINES)).orderBy("line_id")


def test_empty_and_malformed_bodies_decode_to_null_fields():
    malformed = [
        b" ",
        b"ping",
        b"null",
        b"12",
        b"[]",
        b"[" + make_message_body() + b"]",
        make_message_body()[:-1],
        make_message_body() + b"x",
        make_message_body() + make_message_body(),
    ]
    malformed += [
        b"{'symbol': 'AAA'}",
        make_message_body(price=NAN),
        b'{"symbol": "\xff"}',
        b'{"symbol": "A",}',
        make_message_body() + b",{}]",
    ]
    expected = [(*NULL_FIELDS, "empty")] * 2 + [(*NULL_FIELDS, "malformed")] * len(
        malformed
    )
    assert (
        decode_bodies([None, b"", *malformed], *schemas.TICK.names, "status")
        == expected
    )


def test_invalid_field_does_not_affect_other_fields():
    cases = {
        b" "
        + make_message_body(extra={"price": 1, "note": "x" * 50_000})
        + b"\n": (*VALID_FIELDS, "accepted"),
        make_message_body(price="10"): (
            "AAA",
            timestamp_at(),
            None,
            5.0,
            "north",
            "wrong_type",
        ),
        make_message_body(volume=True): (
            "AAA",
            timestamp_at(),
            10.0,
            None,
            "north",
            "wrong_type",
        ),
        make_message_body(symbol=12): (None, *VALID_FIELDS[1:], "wrong_type"),
        make_message_body(symbol=["AAA"]): (None, *VALID_FIELDS[1:], "wrong_type"),
        make_message_body(symbol=None): (None, *VALID_FIELDS[1:], "missing_required"),
        make_message_body().replace(b"symbol", b"Symbol"): (
            None,
            *VALID_FIELDS[1:],
            "missing_required",
        ),
        make_message_body(symbol="", price=-1, volume=None): (
            "",
            timestamp_at(),
            -1.0,
            None,
            "north",
            "accepted",
        ),
        b'{"price": "first", "symbol": 1, '
        + make_message_body()[1:]: (*VALID_FIELDS, "accepted"),
        b'{"price": 1.25E2, "volume": 1e999}': (
            None,
            None,
            125.0,
            INF,
            None,
            "missing_required",
        ),
    }
    assert decode_bodies(cases, *schemas.TICK.names, "status") == list(cases.values())


def test_timestamps_without_time_zone_default_to_utc():
    cases = {
        "2024-01-08T00:00:00": timestamp_at(),
        "2024-01-08T00:00:00.123456Z": timestamp_at(microseconds=123_456),
        "2024-01-08T05:30:00.5+05:30": timestamp_at(milliseconds=500),
        "2024-01-07T19:00:00-0500": timestamp_at(),
        "2024-01-08T00:01Z": timestamp_at(minutes=1),
        **dict.fromkeys(
            ["2024-01-08", "2024-02-30T00:00:00Z", "2024-01-08T25:00:00Z", "now", ""]
        ),
    }
    assert decode_bodies(
        [make_message_body(event_time=text) for text in cases], "event_time"
    ) == [(time,) for time in cases.values()]


@HYPOTHESIS_SETTINGS
@given(st.lists(EDGE_CASE_TEXT, min_size=30, max_size=30))
def test_json_round_trip_preserves_text(texts):
    bodies = [
        json.dumps({text: text, "symbol": text}, ensure_ascii=False).encode()
        for text in texts
    ]
    assert (
        decode_bodies(
            bodies + [make_message_body(symbol=text) for text in texts], "symbol"
        )
        == [(text,) for text in texts] * 2
    )


def test_field_profile_deduplicates_messages_and_uses_last_value_per_key():
    messages_df = raw(
        b'{"price": 1, "price": "1", "extra": {"a": 1, "a": 2}, "": null}',
        b'{"price": 2}',
        b"[1]",
    )
    assert_rows_equal(
        messages.profile_fields(messages_df.union(messages_df)).select(
            "field_name", "json_type", "message_count", "is_expected"
        ),
        [
            ("price", "string", 1, False),
            ("price", "number", 1, True),
            ("extra", "object", 1, False),
            ("", "null", 1, False),
        ],
    )


def test_kafka_message_ids_are_unique_across_partitions():
    kafka_schema = "partition int, offset long, timestamp timestamp, value binary"
    messages_df = streams.from_kafka(
        table(kafka_schema, (0, 5, timestamp_at(), b"a"), (1, 5, timestamp_at(), b"b"))
    )
    assert messages_df.columns == schemas.MESSAGES.names
    assert_rows_equal(
        messages_df,
        [(5, 0, 5, timestamp_at(), b"a"), (2**48 + 5, 1, 5, timestamp_at(), b"b")],
    )


def test_builds_kafka_options_from_url():
    assert streams.build_kafka_options(
        "kafka://broker.example:9093/ticks?kafka.security.protocol=SSL", streams.Pace()
    ) == {
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.security.protocol": "SSL",
        "subscribe": "ticks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10000",
    }


def test_csv_fields_are_cast_independently():
    lines = [
        csv_bars.HEADER,
        "",
        None,
        ' a ,"1.5",NaN,1e2,.5,+7,2024-02-29,"x, y",more',
        "B,$1",
        csv_bars.HEADER,
    ]
    assert_rows_equal(
        parse_lines(*lines).select(*schemas.BAR.names),
        [
            (" a ", 1.5, NAN, 100.0, 0.5, 7, date(2024, 2, 29), "x, y"),
            ("B", *[None] * 7),
        ],
    )


def test_csv_violations_report_invalid_fields_and_wrong_field_count():
    lines = [
        'A,"1,000",1d,,Infinity,1.0,2023-02-29,s',
        "A,1,1,1,1,9223372036854775808,2024-1-8",
        "A" + "," * 30_000,
    ]
    assert_rows_equal(
        parse_lines(*lines).select("line_id", F.inline("violations")),
        [
            (0, "open_price", "1,000"),
            (0, "close_price", "1d"),
            (0, "low_price", "Infinity"),
            (0, "volume", "1.0"),
            (0, "trade_date", "2023-02-29"),
            (1, "volume", "9223372036854775808"),
            (1, "trade_date", "2024-1-8"),
            (1, "field_count", "7"),
            (2, "field_count", "30001"),
        ],
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, st.floats(allow_nan=False, allow_infinity=False)),
        min_size=30,
        max_size=30,
    )
)
def test_csv_round_trip_preserves_bars(values):
    rows = [
        (text, price, price, price, price, 2**63 - 1, date(2024, 1, 8), text)
        for text, price in values
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        collect_rows(parse_lines(*buffer.getvalue().splitlines()), *schemas.BAR.names)
        == rows
    )
