"""Read daily bar CSV files and parse them against the declared schema.

Input is first loaded as raw lines (`schemas.CSV_LINES`), whether it comes from a directory of files or an
archive table. This preserves the original text of malformed records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tickwarden import schemas
from tickwarden.functions import csv_text
from tickwarden.functions.evaluation import evaluate_once
from tickwarden.operators.joins import repartition_if_small

HEADER = ",".join(schemas.BAR.names)
FIELD_COUNT_VIOLATION = "field_count"
# Placeholder that Spark uses in directory names for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_text(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read the lines of all files under `input_dir` as a batch or stream. Use `assign_line_ids` to finalize `line_id`.

    `received_at` is the file's modification time. A large file may arrive as part files in a
    `file_name=<name>` directory, as written by distributed exports.
    """
    path = _percent_decode(F.col("_metadata.file_path"))
    partition_value = _percent_decode(
        F.regexp_extract(path, r"/file_name=([^/]+)/[^/]+\z", 1)
    )
    file_name = F.when(partition_value == _HIVE_DEFAULT_PARTITION, "").when(
        partition_value != "", partition_value
    )
    return reader.text(input_dir, recursiveFileLookup=True).select(
        F.col("_metadata.file_block_start").alias("line_id"),
        file_name.otherwise(F.substring_index(path, "/", -1)).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line_text"),
    )


def assign_line_ids(lines_df: DataFrame) -> DataFrame:
    """Assign a monotonically increasing `line_id` within each file, without a shuffle.

    A task never reads more lines than a block has bytes, so a line's block offset plus its row index
    within the task stays below the offset of the next block.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return lines_df.withColumn("line_id", F.col("line_id") + row_index)


def parse(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines, adding the eight bar columns and `violations`. Empty lines and headers are dropped.

    Empty, missing or unparsable fields become null without affecting other fields. `violations` holds a
    (`column_name`, `raw_value`) entry for each failed cast, plus the field count if it isn't eight.
    """
    raw_cols = {
        f"_{name}": csv_text.extract_field("_fields", index)
        for index, name in enumerate(schemas.BAR.names)
    }
    typed_cols = [
        csv_text.try_cast_text(F.col(f"_{field.name}"), field.dataType).alias(
            field.name
        )
        for field in schemas.BAR
    ]
    non_string_cols = [
        field.name for field in schemas.BAR if field.dataType != schemas.TEXT
    ]
    violations = [
        _build_violation_array(
            F.isnull(name) & F.isnotnull(f"_{name}"), name, F.col(f"_{name}")
        )
        for name in non_string_cols
    ]
    field_count = F.size("_fields")
    violations.append(
        _build_violation_array(
            field_count != len(schemas.BAR),
            FIELD_COUNT_VIOLATION,
            field_count.cast("string"),
        )
    )
    return (
        repartition_if_small(lines_df)
        .filter(~F.col("line_text").isin("", HEADER))
        .withColumn("_fields", evaluate_once(csv_text.split_fields(F.col("line_text"))))
        .withColumns(raw_cols)
        .select("*", *typed_cols)
        .select(
            *lines_df.columns,
            *schemas.BAR.names,
            F.concat(*violations).alias("violations"),
        )
    )


def _build_violation_array(
    condition: Column, column_name: str, raw_value: Column
) -> Column:
    violation = F.struct(
        F.lit(column_name).alias("column_name"), raw_value.alias("raw_value")
    )
    return F.when(condition, F.array(violation)).otherwise(F.array())


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike in a URL query string, plus signs are literal."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
