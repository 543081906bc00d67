"""Load market tables stored as `<name>.parquet` in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden import schemas

TABLE_SCHEMAS = {
    "hub_messages": schemas.MESSAGES,
    "bar_csv_lines": schemas.CSV_LINES,
    "bronze_ticks": schemas.BRONZE_TICKS,
    "bronze_bars": schemas.BRONZE_BARS,
    "silver_bars": schemas.SILVER_BARS,
    "quarantined_bars": schemas.QUARANTINED_BARS,
    "listed_tickers": schemas.LISTED_TICKERS,
    "tick_reviews": schemas.TICK_REVIEWS,
    "trading_days": schemas.TRADING_DAYS,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a dataset table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
