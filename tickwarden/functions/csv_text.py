"""CSV line parsing and strict casting of fields to their declared types.

`from_csv` is unsuitable for malformed input: it doesn't report a line's field count, it accepts thousands
separators and partial dates, and a single line with too many commas fails the whole job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"

# The pattern a field must match before it is cast to each type.
_TYPE_PATTERNS = {
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN",
    LongType(): r"[+-]?\d++",
    DateType(): r"(?!0000)\d{4}-\d{2}-\d{2}",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Commas inside quoted fields are not delimiters."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def extract_field(fields: Column | str, index: int) -> Column:
    """Return the unquoted field at `index`, or null if it is empty or missing."""
    field = F.get(fields, index)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`, returning null if it is not valid for that type."""
    if data_type == StringType():
        return text
    return F.when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )
