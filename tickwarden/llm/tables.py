"""Input normalization and materialization helpers shared by all corpus operators."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickwarden.operators.joins import lookup_join, materialize_with_size
from tickwarden.session import checkpoint_as_table, setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null `key_col` and keep one row per key, choosing the greatest `order_col`.

    The duplicate check shuffles only the key column. Keys are usually unique, in which case no full rows are shuffled.
    """
    df = df.filter(F.col(key_col).isNotNull())
    duplicate_keys = materialize_with_size(
        df.groupBy(key_col)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(key_col)
    )
    if not duplicate_keys.row_count:
        return df
    wrapped = _wrap_in_struct(df, key_col)
    sort_key = F.struct(F.col("row")[order_col].isNotNull(), F.col("row")[order_col])
    deduplicated = (
        lookup_join(wrapped, duplicate_keys, [key_col], "semi")
        .groupBy(key_col)
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return (
        lookup_join(wrapped, duplicate_keys, [key_col], "anti")
        .union(deduplicated)
        .select("row.*")
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded` on `doc_id`, preserving all columns. The join is null-safe."""
    return lookup_join(
        _wrap_in_struct(docs, "doc_id"), excluded.select("doc_id"), ["doc_id"], "anti"
    ).select("row.*")


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, keep one row per id with `deduplicate_by_key`, and replace null text with empty."""
    unique_docs = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    return unique_docs.select("doc_id", text_or_empty().alias("text"))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, releasing its upstream shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return checkpoint_as_table(df)


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize a full corpus copy with Zstandard, which compresses prose far better than Spark's default codec."""
    with setting(df.sparkSession, _PARQUET_CODEC_CONF, "zstd"):
        return materialize(df)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and collect small aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


def _wrap_in_struct(df: DataFrame, key_col: str) -> DataFrame:
    """Select the key and the full row as a struct, so input column names can't collide with temporary columns."""
    return df.select(key_col, F.struct("*").alias("row"))
