"""Decoding the JSON bodies of tick messages against the declared schema."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.functions import json_text
from tickwarden.functions.evaluation import evaluate_once
from tickwarden.operators.joins import repartition_if_small

REQUIRED_FIELDS = ("symbol", "event_time")
ACCEPTED = "accepted"
# For a field of a tick, other names under which it is looked for in turn.
Aliases = Mapping[str, Sequence[str]]

# For each declared type: the JSON type that carries it, and how to read it.
_JSON_CONVERTERS = {
    schemas.TEXT: ("string", json_text.as_string),
    schemas.INSTANT: ("string", json_text.as_instant),
    schemas.NUMBER: ("number", json_text.as_number),
}


def decode(
    messages: DataFrame, body: str = "body", aliases: Aliases | None = None
) -> DataFrame:
    """Add the five tick fields and a `status`. No row is dropped.

    A missing or mistyped field is null and leaves the others intact; a body that isn't one JSON object
    gives five nulls. `status` is the first that applies of "empty", "malformed", "wrong_type",
    "missing_required" and "accepted". It judges the form only: a negative price is accepted.
    """
    if unknown := set(aliases or ()).difference(schemas.TICK.names):
        raise ValueError(
            f"only the fields of a tick can have aliases, not {sorted(unknown)}"
        )
    raw = {name: F.col(f"raw_{name}") for name in schemas.TICK.names}
    fields = {
        field.name: _JSON_CONVERTERS[field.dataType][1](raw[field.name])
        for field in schemas.TICK
    }
    status = (
        F.when(F.zeroifnull(F.octet_length(body)) == 0, "empty")
        .when(~F.col("is_object"), "malformed")
        .when(
            reduce(
                or_, (value.isNotNull() & F.isnull(name) for name, value in raw.items())
            ),
            "wrong_type",
        )
        .when(reduce(or_, map(F.isnull, REQUIRED_FIELDS)), "missing_required")
        .otherwise(ACCEPTED)
    )
    parsed = json_text.with_json_fields(
        repartition_if_small(messages), body, schemas.TICK.names, aliases
    )
    tick = evaluate_once(
        F.struct(*(value.alias(name) for name, value in fields.items()))
    )
    decoded = parsed.withColumn("_tick", tick).select("*", "_tick.*")
    return decoded.select(*messages.columns, *fields, status.alias("status"))


def count_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message with its `delivery_count`; repeated deliveries are exact copies."""
    return messages.groupBy(*messages.columns).agg(F.count("*").alias("delivery_count"))


def profile_fields(messages: DataFrame) -> DataFrame:
    """Which top-level fields occur with which JSON type, how often and when, and whether that's declared."""
    declared = [
        (field.name, _JSON_CONVERTERS[field.dataType][0]) for field in schemas.TICK
    ]
    optional = [
        (name, "null") for name in schemas.TICK.names if name not in REQUIRED_FIELDS
    ]
    is_expected = reduce(
        or_,
        (
            (F.col("field_name") == name) & (F.col("json_type") == kind)
            for name, kind in declared + optional
        ),
    )
    distinct = messages.select("message_id", "enqueued_time", "body").distinct()
    return (
        json_text.explode_fields(repartition_if_small(distinct), "body")
        .groupBy(
            "field_name", json_text.json_type(F.col("raw_value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("enqueued_time").alias("first_seen"),
            F.max("enqueued_time").alias("last_seen"),
        )
        .withColumn("is_expected", is_expected)
    )
