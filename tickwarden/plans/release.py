"""Release quarantined bars that now pass validation, for example after their ticker was listed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.operators.dedup import keep_latest
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.rules import filter_valid_bars
from tickwarden.plans import quarantine
from tickwarden.schemas import BAR_KEY_COLUMNS, LANDED_BAR_LAYOUT, BarLayout
from tickwarden.session import checkpoint, checkpoint_with_metrics
from tickwarden.sources import tables

AUDIT_SCHEMA = schemas.schema(
    entry_id=schemas.INTEGER,
    bar_id=schemas.INTEGER,
    ingestion_timestamp=schemas.INSTANT,
    ticker=schemas.TEXT,
    trade_date=schemas.DATE,
    outcome=schemas.TEXT,
    released_at=schemas.INSTANT,
    ingestion_month=schemas.DATE,
)


def replay_quarantine(
    spark: SparkSession,
    quarantine_path: str,
    listed_tickers: DataFrame,
    silver_path: str,
    audit_path: str,
    layout: BarLayout = LANDED_BAR_LAYOUT,
) -> DataFrame:
    """Release quarantined entries that now pass validation, and return the outcome of every entry to date.

    The latest valid entry per bar key is "inserted" into silver, or "updated" if it is strictly newer than
    the existing bar. Other valid entries are "superseded"; the rest stay quarantined as "still_invalid".
    `layout` must match the job that writes both tables.

    The audit record is written first and the quarantine table is updated last, so a retry finds the same
    entries and preserves the outcomes recorded before silver changed.
    """
    tables.recover_rewrite(spark, quarantine_path)
    tables.recover_rewrite(spark, silver_path)
    quarantine_df = quarantine.read_bars(spark, quarantine_path, layout)
    valid_df, metrics = checkpoint_with_metrics(
        filter_valid_bars(quarantine_df, listed_tickers),
        days=tables.collect_partition_values("trade_date"),
    )
    if metrics["days"]:
        silver_df = tables.read_partitions(
            spark, silver_path, layout.schema, "trade_date", metrics["days"]
        )
        released_df = checkpoint(_with_outcome(valid_df, silver_df, layout))
        audit_df = released_df.withColumn("released_at", F.current_timestamp()).select(
            *AUDIT_SCHEMA.names
        )
        tables.append_new(
            audit_df,
            audit_path,
            ["ticker", *quarantine.ENTRY_KEY],
            quarantine.PARTITION_COLUMN,
        )
        upsert_df = released_df.filter(F.col("outcome") != "superseded").select(
            *layout.schema.names
        )
        tables.upsert(
            upsert_df, silver_path, BAR_KEY_COLUMNS, "trade_date", layout.version
        )
        tables.drop_rows(
            released_df,
            quarantine_path,
            quarantine_df.schema,
            quarantine.ENTRY_KEY,
            quarantine.PARTITION_COLUMN,
        )

    still_invalid_df = quarantine.read_bars(spark, quarantine_path, layout).withColumn(
        "outcome", F.lit("still_invalid")
    )
    outcomes = tables.read(spark, audit_path, AUDIT_SCHEMA).unionByName(
        still_invalid_df, allowMissingColumns=True
    )
    return outcomes.select(*quarantine.ENTRY_KEY, *BAR_KEY_COLUMNS, "outcome")


def _with_outcome(
    valid_df: DataFrame, silver_df: DataFrame, layout: BarLayout
) -> DataFrame:
    order_columns = list(dict.fromkeys([*layout.version, *quarantine.ENTRY_KEY]))
    latest_entries = keep_latest(
        valid_df.select(*BAR_KEY_COLUMNS, *order_columns),
        BAR_KEY_COLUMNS,
        order_columns,
    )
    existing_versions = silver_df.select(
        *BAR_KEY_COLUMNS, F.struct(*layout.version).alias("stored")
    )
    outcome = F.when(F.isnull("stored"), "inserted").when(
        tables.is_newer(layout.version, F.col("stored")), "updated"
    )
    outcomes = latest_entries.join(
        existing_versions, list(BAR_KEY_COLUMNS), "left"
    ).select(*quarantine.ENTRY_KEY, outcome.alias("outcome"))
    return null_safe_join(valid_df, outcomes, quarantine.ENTRY_KEY, "left").fillna(
        {"outcome": "superseded"}
    )
