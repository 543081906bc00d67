"""Strict parsing of JSON objects with `from_json`.

By default, `from_json` is too permissive for schema enforcement. It parses the number 12 and the
string "12" to the same value in a string column, and it ignores content after the first value. To detect both cases,
strings are prefixed with a space before parsing, and the body is parsed as the first element of a two-element array.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_MARKER = " "
_SENTINEL = "seal"

_DATE_HOUR_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"
_SECONDS_PATTERN = r":\d{2}(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def with_json_fields(
    df: DataFrame,
    body_col: str,
    field_names: Sequence[str],
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Parse the JSON body and add `is_object` plus a `raw_<name>` column for each requested top-level field.

    Duplicate keys resolve to their last value. A missing or null field falls back to the first non-null value
    among its `aliases`. Use `json_type` and the `as_*` functions below to interpret the raw values.
    """
    keys_by_field = {
        name: [name, *(aliases or {}).get(name, ())] for name in field_names
    }
    json_keys = list(dict.fromkeys(chain.from_iterable(keys_by_field.values())))
    fields_ddl = ", ".join(
        f"`{_MARKER}{key.replace('`', '``')}`: string" for key in json_keys
    )
    parsed_df = _with_parsed_object(
        df, body_col, f"struct<{fields_ddl}, {_SENTINEL}: string>"
    )
    # Field names that differ only in case are ambiguous in Spark, so access them by position.
    positional_struct = F.col("_object").cast(
        f"struct<{', '.join(f'f{index}: string' for index in range(len(json_keys) + 1))}>"
    )
    raw_columns = {
        f"raw_{name}": F.coalesce(
            *(
                positional_struct[f"f{json_keys.index(key)}"]
                for key in keys_by_field[name]
            )
        )
        for name in field_names
    }
    return parsed_df.withColumns(
        {"is_object": F.isnotnull("_object"), **raw_columns}
    ).drop("_object")


def explode_fields(df: DataFrame, body_col: str) -> DataFrame:
    """Explode each valid JSON object into one row per top-level `field_name`, keeping the last `raw_value` per key."""
    keys = F.map_keys("_object")
    fields_df = (
        _with_parsed_object(df, body_col, "map<string, string>")
        .withColumn("_backwards", F.reverse(keys))
        .select("*", F.posexplode("_object").alias("_position", "_name", "raw_value"))
    )
    last_position = F.size("_backwards") - F.array_position(
        "_backwards", F.col("_name")
    )
    return fields_df.filter(F.col("_position") == last_position).select(
        *df.columns, as_string(F.col("_name")).alias("field_name"), "raw_value"
    )


def json_type(raw: Column) -> Column:
    """Return the JSON type of a raw value: string, number, boolean, object, array or null."""
    return (
        F.when(raw.isNull(), "null")
        .when(raw.startswith(_MARKER), "string")
        .when(raw.startswith("{"), "object")
        .when(raw.startswith("["), "array")
        .when(raw.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(raw: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(raw.startswith(_MARKER), F.substr(raw, F.lit(2)))


def as_number(raw: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including quoted numbers."""
    # The parser returns a quoted "Infinity" for numbers that overflow a double.
    return F.when(~raw.startswith(_MARKER), F.btrim(raw, F.lit('"')).try_cast("double"))


def as_instant(raw: Column) -> Column:
    """Parse an ISO-8601 datetime string as a timestamp, assuming UTC if it has no offset. Return null if invalid."""
    text = as_string(raw)
    normalized = (
        F.when(
            text.rlike(
                rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"),
            F.regexp_replace(text, _DATE_HOUR_MINUTE_PATTERN, "$0:00"),
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}\z"), F.concat(text, F.lit(":00Z"))
        )
    )
    return normalized.try_cast("timestamp_ltz")


def _with_parsed_object(df: DataFrame, body_col: str, schema_ddl: str) -> DataFrame:
    """Add the parsed body as `_object`, which is null unless the body is exactly one well-formed UTF-8 JSON object."""
    text = F.try_validate_utf8(F.col(body_col).cast("string"))
    # Whitespace after a closing quote is ignored, so the slower regex is only needed for escaped quotes.
    marked_text = F.when(
        text.contains("\\"), F.regexp_replace(text, _STRING_TOKEN, f'"{_MARKER}$1"')
    )
    marked_text = marked_text.otherwise(
        F.replace(text, F.lit('"'), F.lit(f'"{_MARKER}'))
    )
    # The sentinel element holds the body's hash, so a body can't forge it and close the array early.
    body_hash = F.xxhash64(body_col).cast("string")
    document = F.concat(
        F.lit("["), marked_text, F.lit(f',{{"{_SENTINEL}":"'), body_hash, F.lit('"}]')
    )
    is_fully_parsed = (F.size("_pair") == 2) & (
        F.get("_pair", 1)[_SENTINEL] == body_hash
    )
    return (
        df.withColumn(
            "_pair",
            evaluate_once(
                F.from_json(document, f"array<{schema_ddl}>", _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn(
            "_object", evaluate_once(F.when(is_fully_parsed, F.get("_pair", 0)))
        )
        .drop("_pair")
    )
