"""Find tickers that appear in the data but not in the ticker list, and suggest corrections."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.operators.joins import (
    repartition_if_small,
    lookup_join,
    materialize_with_size,
)

# Match kinds other than substitution. A substitution's kind is its 1-based character position.
_EQUAL, _SHORTENED = 0, -1


def unknown_tickers(
    ticks: DataFrame, bars: DataFrame, listed_tickers: DataFrame
) -> DataFrame:
    """Return each unlisted ticker with its tick and bar counts and its first and last ingestion timestamps."""
    occurrences = ticks.select(
        F.col("symbol").alias("ticker"),
        "ingestion_timestamp",
        F.lit(True).alias("is_tick"),
    )
    occurrences = occurrences.union(
        bars.select("ticker", "ingestion_timestamp", F.lit(False))
    )
    return (
        occurrences.filter(F.isnotnull("ticker"))
        .groupBy("ticker")
        .agg(
            F.count_if("is_tick").alias("tick_count"),
            F.count_if(~F.col("is_tick")).alias("bar_count"),
            F.min("ingestion_timestamp").alias("first_seen"),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
        .join(listed_tickers.select("ticker").distinct(), "ticker", "anti")
    )


def suggest_corrections(bars: DataFrame, listed_tickers: DataFrame) -> DataFrame:
    """Match each unlisted ticker, trimmed and uppercased, to listed tickers within an edit distance of one.

    Strings one edit apart become equal after deleting a character from one or both (symmetric delete). Listed
    tickers are counted per deletion variant, and each unknown ticker looks up its own variants. This finds
    every candidate without a pairwise comparison.
    """
    known_df = listed_tickers.select("ticker").distinct()
    unknown_df = (
        bars.filter(F.isnotnull("ticker"))
        .groupBy("ticker")
        .agg(F.count("*").alias("bar_count"))
        .join(known_df, "ticker", "anti")
        .withColumn(
            "cleaned", F.translate(F.trim("ticker"), ascii_lowercase, ascii_uppercase)
        )
        .withColumn("longest", known_df.agg(F.max(F.length("ticker"))).scalar())
    )
    variant_index = (
        _explode_deletion_variants(
            repartition_if_small(known_df),
            "ticker",
            whole=[_EQUAL],
            shortened=_SHORTENED,
        )
        .groupBy("kind", "text")
        .agg(F.count("*").alias("matches"), F.min("ticker").alias("first_match"))
    )
    cleaned = F.col("cleaned")
    # Skip variants for strings at least two characters longer than every listed ticker, since they cannot match.
    search_df = unknown_df.withColumn(
        "cleaned", F.when(F.length(cleaned) <= F.col("longest") + 1, cleaned)
    ).drop("longest")
    probe_df = _explode_deletion_variants(
        search_df, "cleaned", whole=[_EQUAL, _SHORTENED], shortened=_EQUAL
    )

    is_exact = F.bool_or((F.col("kind") == _EQUAL) & (F.col("first_match") == cleaned))
    # An exact match also matches as a substitution at every position, so subtract those duplicates.
    duplicate_count = F.when(is_exact, F.length(cleaned)).otherwise(0)
    return (
        lookup_join(probe_df, materialize_with_size(variant_index), ["kind", "text"])
        .groupBy("ticker", "bar_count", "cleaned")
        .agg(
            (F.zeroifnull(F.sum("matches")) - duplicate_count).alias("candidate_count"),
            F.when(is_exact, cleaned)
            .otherwise(F.min("first_match"))
            .alias("suggestion"),
            F.when(is_exact, 0).when(F.count("matches") > 0, 1).alias("edit_distance"),
        )
        .drop("cleaned")
    )


def _explode_deletion_variants(
    df: DataFrame, column: str, whole: list[int], shortened: int
) -> DataFrame:
    """Explode `column` into one row per distinct (`kind`, `text`) variant. Null input yields only null `text`.

    The original string is emitted once per kind in `whole`. Each single-character deletion is emitted
    with two kinds: the deleted character's position and `shortened`.
    """
    text, position = F.col(column), F.col("_position")
    # Deleting either of two identical adjacent characters gives the same variant, which must be counted only once.
    is_repeated_char = (position > 1) & (
        F.substr(text, position, F.lit(1)) == F.substr(text, position - 1, F.lit(1))
    )
    kinds = F.when(position == 0, F.lit(whole)).when(
        is_repeated_char, F.array(position)
    )
    return (
        df.withColumn(
            "_position", F.explode(F.sequence(F.lit(0), F.zeroifnull(F.length(text))))
        )
        .withColumn(
            "text",
            F.when(position == 0, text).otherwise(
                F.overlay(text, F.lit(""), position, 1)
            ),
        )
        .withColumn(
            "kind", F.explode(kinds.otherwise(F.array(position, F.lit(shortened))))
        )
        .drop("_position")
    )
