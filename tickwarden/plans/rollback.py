"""Roll back deliveries that scored below the data quality threshold from the silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.config import AlertLimits
from tickwarden.functions.numeric import exact_percent
from tickwarden.operators.dedup import keep_latest
from tickwarden.operators.joins import lookup_join, materialize_with_size
from tickwarden.operators.metrics import dq_score
from tickwarden.operators.rules import TickerList, filter_valid, validate_bars
from tickwarden.schemas import BAR_KEY_COLUMNS, BRONZE_BARS, SILVER_BARS
from tickwarden.session import cached, checkpoint_with_metrics
from tickwarden.sources import tables

# A delivery is the set of rows sent by one source in one batch.
DELIVERY_KEY = ("batch_id", "source_system")
WITHDRAWN_SCHEMA = schemas.schema(
    BRONZE_BARS, delivery_score=schemas.NUMBER, withdrawn_at=schemas.INSTANT
)


def roll_back(
    spark: SparkSession,
    bronze_path: str,
    listed: TickerList,
    silver_path: str,
    audit_path: str,
    imported_path: str | None = None,
    min_score: float = AlertLimits.min_dq_score,
) -> DataFrame:
    """Roll back from silver every delivery with fewer than `min_score` percent valid rows.

    Each withdrawn bar is replaced by the latest valid bar from another delivery or from the initial import.
    Imported bars are not in bronze, so pass their table as `imported_path`. They are never withdrawn.
    Returns each key's final bar and `outcome`: "unchanged", "restored" or "deleted".

    The job is idempotent: withdrawn bars go to the audit table first, then silver is updated in a single rewrite.
    """
    tables.recover_rewrite(spark, silver_path)
    silver = tables.read(spark, silver_path, BRONZE_BARS)
    imported = (
        tables.empty(spark, SILVER_BARS)
        if imported_path is None
        else spark.read.parquet(imported_path)
    )
    with cached(
        validate_bars(
            schemas.enforce_schema(spark.read.parquet(bronze_path), BRONZE_BARS), listed
        )
    ) as validated:
        failing_scores = dq_score(validated, DELIVERY_KEY).filter(
            F.col("valid_records") * 100 < F.col("total_records") * min_score
        )
        failed_deliveries = materialize_with_size(
            failing_scores.select(
                *DELIVERY_KEY,
                exact_percent("valid_records", "total_records").alias("delivery_score")
            )
        )
        withdrawn = lookup_join(
            silver.filter(F.isnotnull("bar_id")),
            failed_deliveries,
            DELIVERY_KEY,
            "inner",
        )
        withdrawn, observed_metrics = checkpoint_with_metrics(
            withdrawn, days=tables.collect_partition_values("trade_date")
        )
        if observed_metrics["days"]:
            audit_columns = {
                "withdrawn_at": F.current_timestamp(),
                "trade_month": F.trunc("trade_date", "month"),
            }
            audit_entries = withdrawn.withColumns(audit_columns)
            tables.append_new(
                audit_entries,
                audit_path,
                ["bar_id", "ingestion_timestamp"],
                "trade_month",
            )

            withdrawn_keys = materialize_with_size(withdrawn.select(*BAR_KEY_COLUMNS))
            eligible_bars = lookup_join(
                filter_valid(validated), failed_deliveries, DELIVERY_KEY, "anti"
            )
            candidates = eligible_bars.unionByName(
                schemas.enforce_schema(imported, SILVER_BARS), allowMissingColumns=True
            )
            affected_partitions = silver.filter(
                F.col("trade_date").cast("string").isin(list(observed_metrics["days"]))
            )
            rebuilt_partitions = lookup_join(
                affected_partitions, withdrawn_keys, BAR_KEY_COLUMNS, "anti"
            ).union(
                _select_latest_bars(
                    lookup_join(candidates, withdrawn_keys, BAR_KEY_COLUMNS, "semi")
                )
            )
            tables.rewrite(
                rebuilt_partitions,
                silver_path,
                "trade_date",
                covering=observed_metrics["days"],
            )
    return _classify_outcomes(
        tables.read(spark, silver_path, SILVER_BARS),
        tables.read(spark, audit_path, WITHDRAWN_SCHEMA),
    )


def _select_latest_bars(candidates: DataFrame) -> DataFrame:
    """Return the latest bar per key. As in a merge, imported bars take precedence on timestamp ties."""
    flagged = candidates.withColumn("is_imported", F.isnull("bar_id"))
    return keep_latest(
        flagged, BAR_KEY_COLUMNS, ["ingestion_timestamp", "is_imported", "bar_id"]
    ).select(*BRONZE_BARS.names)


def _classify_outcomes(silver: DataFrame, withdrawn: DataFrame) -> DataFrame:
    withdrawn_keys = withdrawn.select(
        *BAR_KEY_COLUMNS, F.lit(True).alias("was_withdrawn")
    ).distinct()
    outcome = (
        F.when(F.isnull("was_withdrawn"), "unchanged")
        .when(F.isnotnull("ingestion_timestamp"), "restored")
        .otherwise("deleted")
    )
    value_columns = silver.drop(*BAR_KEY_COLUMNS).columns
    return silver.join(withdrawn_keys, list(BAR_KEY_COLUMNS), "full").select(
        *BAR_KEY_COLUMNS, outcome.alias("outcome"), *value_columns
    )
