"""DuckDB SQL fragments shared by the cross-check queries."""


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def period_index(timestamp: str, seconds: int) -> str:
    """Return SQL for a timestamp's bucket index, using `seconds`-wide buckets from the Unix epoch."""
    return f"floor(epoch_us({timestamp}) / {seconds}e6)::BIGINT"


def pct(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to 2 decimals, or null if the denominator is zero."""
    return f"(((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0))::DOUBLE / 100)"


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching the condition."""
    return f"count(*) FILTER ({condition})"


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def stddev_pop(value: str, over_clause: str = "") -> str:
    """Return SQL for the population standard deviation, exactly 0 when all values are equal."""
    return f"if(min({value}) {over_clause} = max({value}) {over_clause}, 0, stddev_pop({value}) {over_clause})"


def z_score(value: str, over_clause: str) -> str:
    """Return SQL for the z-score over a window, or null if the standard deviation is zero."""
    return f"(({value} - avg({value}) {over_clause}) / nullif({stddev_pop(value, over_clause)}, 0))"


def snap_to_zero(score: str) -> str:
    """Return SQL that sets near-zero scores to 0 to remove floating-point noise."""
    return f"if(abs({score}) <= 1e-9, 0, {score})"


def is_z_outlier(score: str) -> str:
    """Return a SQL predicate for an absolute z-score of at least 3, with floating-point tolerance."""
    return f"coalesce(abs({score}) >= 3 - 3e-12, false)"


def beyond_fences(value: str, q1: str, q3: str, multiplier: str = "1.5") -> str:
    """Return a SQL predicate for a value outside the IQR fences, with floating-point tolerance."""
    low = f"({q1} - {multiplier} * ({q3} - {q1}))"
    high = f"({q3} + {multiplier} * ({q3} - {q1}))"
    return f"coalesce({value} < {low} - 1e-12 * abs({low}) OR {value} > {high} + 1e-12 * abs({high}), false)"


def is_iqr_outlier(value: str, over_clause: str) -> str:
    """Return the `beyond_fences` predicate using the exact quartiles of a window."""
    return beyond_fences(
        value,
        f"quantile_cont({value}, 0.25) {over_clause}",
        f"quantile_cont({value}, 0.75) {over_clause}",
    )


BY_TICKER = "OVER (PARTITION BY ticker)"
BY_SYMBOL = "OVER (PARTITION BY symbol)"
BAR_FIELDS = "ticker, open_price, close_price, high_price, low_price, volume, trade_date, source_system"
BAR_COLUMNS = f"{BAR_FIELDS}, ingestion_timestamp, batch_id"
IS_LATEST_BAR = "row_number() OVER (PARTITION BY ticker, trade_date ORDER BY ingestion_timestamp DESC, bar_id DESC) = 1"
SCORECARD_COUNTS = f"""count(*) AS total_records, {count_if("is_anomaly")} AS anomaly_count,
    {count_if("NOT is_anomaly")} AS clean_count, {pct(count_if("NOT is_anomaly"), "count(*)")} AS dq_score"""
BAR_AGGREGATES = """first(price ORDER BY event_time, tick_id) AS open_price,
    last(price ORDER BY event_time, tick_id) AS close_price, max(price) AS high_price, min(price) AS low_price,
    coalesce(sum(volume) FILTER (isfinite(volume) AND volume > 0), 0) AS volume, count(*) AS tick_count"""

IS_VALID_BAR = """coalesce(
    ticker IN (SELECT ticker FROM listed_tickers) AND trade_date IS NOT NULL
    AND isfinite(open_price) AND isfinite(close_price) AND isfinite(high_price) AND isfinite(low_price)
    AND open_price > 0 AND close_price > 0 AND volume > 0 AND high_price >= low_price, false)"""
IS_VALID_TICK = """coalesce(
    symbol IN (SELECT ticker FROM listed_tickers) AND event_time IS NOT NULL
    AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0, false)"""
IS_PRICED = (
    "symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) AND price > 0"
)

CHECKED_BARS = f"checked AS (SELECT *, {IS_VALID_BAR} AS is_valid FROM bronze_bars)"
FLAGGED_BARS = f"""{CHECKED_BARS},
flagged AS (
    SELECT *, {is_z_outlier(z_score("close_price", BY_TICKER))} OR {is_z_outlier(z_score("volume", BY_TICKER))} AS is_anomaly
    FROM checked WHERE is_valid)"""
BAR_SCORECARD = f"""{FLAGGED_BARS},
scorecard AS (SELECT trade_date AS report_date, ticker, source_system, {SCORECARD_COUNTS} FROM flagged GROUP BY ALL)"""

PRICED_TICKS = f"priced AS (SELECT * FROM bronze_ticks WHERE {IS_PRICED})"
FLAGGED_TICKS = f"""{PRICED_TICKS},
flagged AS (
    SELECT *, {utc_day("event_time")} AS report_date, {is_z_outlier(z_score("price", BY_SYMBOL))} AS is_anomaly
    FROM priced)"""


def _json_text(key: str) -> str:
    return f"CASE WHEN json_type(doc, '{key}') = 'VARCHAR' THEN doc ->> '{key}' END"


def _json_number(key: str) -> str:
    return f"CASE WHEN json_type(doc, '{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> '{key}')::DOUBLE END"


DECODED_MESSAGES = rf"""texts AS (SELECT *, try(decode(body)) AS text FROM hub_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{{]') THEN text::JSON END AS doc FROM texts),
timed AS (SELECT *, {_json_text("event_time")} AS written FROM objects),
decoded AS (
    SELECT message_id, enqueued_time, body, doc, {_json_text("symbol")} AS symbol,
        CASE WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\dT[\d:.]+') THEN try_cast(written || 'Z' AS TIMESTAMPTZ)
             WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
             THEN try_cast(written AS TIMESTAMPTZ)
        END AS event_time,
        {_json_number("price")} AS price, {_json_number("volume")} AS volume,
        {_json_text("source_system")} AS source_system
    FROM timed)"""
MESSAGE_STATUS = """CASE
    WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty'
    WHEN doc IS NULL THEN 'malformed'
    WHEN symbol IS NULL AND json_type(doc, 'symbol') <> 'NULL'
      OR event_time IS NULL AND json_type(doc, 'event_time') <> 'NULL'
      OR price IS NULL AND json_type(doc, 'price') <> 'NULL'
      OR volume IS NULL AND json_type(doc, 'volume') <> 'NULL'
      OR source_system IS NULL AND json_type(doc, 'source_system') <> 'NULL' THEN 'wrong_type'
    WHEN symbol IS NULL OR event_time IS NULL THEN 'missing_required'
    ELSE 'accepted' END"""


def _csv_field(index: int, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(fields[{index}], '{pattern}') THEN try_cast(fields[{index}] AS {sql_type}) END"


_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"
_WHOLE = r"[+-]?\d+"
_ISO_DATE = r"\d{4}-\d\d-\d\d"
PARSED_LINES = f"""split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')) AS fields
    FROM bar_csv_lines WHERE line_text NOT IN ('', '{BAR_FIELDS.replace(" ", "")}')),
parsed AS (
    SELECT *, fields[1] AS ticker, fields[8] AS source_system,
        {_csv_field(2, _DECIMAL, "DOUBLE")} AS open_price, {_csv_field(3, _DECIMAL, "DOUBLE")} AS close_price,
        {_csv_field(4, _DECIMAL, "DOUBLE")} AS high_price, {_csv_field(5, _DECIMAL, "DOUBLE")} AS low_price,
        {_csv_field(6, _WHOLE, "BIGINT")} AS volume, {_csv_field(7, _ISO_DATE, "DATE")} AS trade_date
    FROM split)"""
