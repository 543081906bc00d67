"""Data lake maintenance for bars: dashboard publishing, gold refresh, rollback and stock split adjustment."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.config import TableLocations
from tickwarden.functions.numeric import exact_percent
from tickwarden.operators.metrics import union_with_label
from tickwarden.plans import dashboard, gold, silver
from tickwarden.plans.full_run import run_all
from tickwarden.plans.refresh import refresh_gold
from tickwarden.plans.rollback import roll_back
from tickwarden.plans.splits import restate_history
from tickwarden.queries import AS_OF
from tickwarden.queries.inputs import build_run_config, valid_bars
from tickwarden.queries.shared_sql import (
    BAR_COLUMNS,
    BY_TICKER,
    CHECKED_BARS,
    IS_LATEST_BAR,
    is_z_outlier,
    finite,
    is_iqr_outlier,
    period_index,
    snap_to_zero,
    stddev_pop,
    z_score,
)
from tickwarden.session import new_temp_path, run_concurrently
from tickwarden.sources.dataset import load, get_table_path

# Merge candidates (existing silver and valid bronze bars), and the predicate that selects one per key.
_OFFERS = f"""offers AS (
    SELECT {BAR_COLUMNS}, NULL AS bar_id FROM silver_bars
    UNION ALL SELECT {BAR_COLUMNS}, bar_id FROM checked WHERE is_valid)"""
_WINS = """row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY ingestion_timestamp DESC, bar_id DESC NULLS FIRST) = 1"""


def dashboard_publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the bronze bars, publish the dashboard, and return one value per tile and group."""
    config = build_run_config(
        spark, data_dir, "bars", "bronze_bars", iqr_multiplier=None
    )
    run_all(spark, config)
    published = dashboard.read(spark, config.locations.dashboard)

    def build_tile(
        df: DataFrame,
        subject_col: str,
        count_expr: str,
        value: Column,
        date_expr: str = "NULL",
    ) -> DataFrame:
        group_cols = F.expr(date_expr).cast("date").alias("report_date"), F.col(
            subject_col
        ).alias("subject")
        return df.select(
            *group_cols,
            F.expr(count_expr).alias("record_count"),
            value.cast("double").alias("value"),
        )

    def build_pct_tile(
        df: DataFrame,
        subject_col: str,
        numerator: str,
        denominator: str = "total_records",
        date_expr: str = "NULL",
    ) -> DataFrame:
        return build_tile(
            df,
            subject_col,
            denominator,
            exact_percent(F.expr(numerator), F.expr(denominator)),
            date_expr,
        )

    by_source = published.score_trend.filter("grain = 'day_source'")
    bar_count_expr = "both_count + price_only_count + volume_only_count + neither_count"
    tiles = {
        "trend": build_pct_tile(
            by_source,
            "source_system",
            "total_records - anomaly_count",
            date_expr="report_date",
        ),
        "heatmap_price": build_pct_tile(
            published.anomaly_heatmap,
            "ticker",
            "both_count + price_only_count",
            bar_count_expr,
        ),
        "heatmap_volume": build_pct_tile(
            published.anomaly_heatmap,
            "ticker",
            "both_count + volume_only_count",
            bar_count_expr,
        ),
        "quarantine": build_pct_tile(
            published.quarantine_rate, "source_system", "quarantined_count"
        ),
        "sla": build_tile(
            published.sla_compliance,
            "batch_id",
            "records_processed",
            F.col("duration_minutes"),
        ),
        "rolling_mean": build_tile(
            published.rolling_stats,
            "ticker",
            "frame_rows",
            F.col("rolling_mean_close"),
            "trade_date",
        ),
        "rolling_std": build_tile(
            published.rolling_stats,
            "ticker",
            "frame_rows",
            F.col("rolling_std_close"),
            "trade_date",
        ),
    }
    return union_with_label("tile", tiles)


DASHBOARD_PUBLISH_RUN_SQL = f"""
WITH {CHECKED_BARS},
scored AS (
    SELECT *, {is_z_outlier(z_score("close_price", BY_TICKER))} AS p, {is_z_outlier(z_score("volume", BY_TICKER))} AS v,
        count(*) OVER recent AS n, avg(close_price) OVER recent AS mean, {stddev_pop("close_price", "OVER recent")} AS std
    FROM (SELECT * FROM checked WHERE is_valid QUALIFY {IS_LATEST_BAR})
    WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING)),
timed AS (SELECT batch_id, {period_index("ingestion_timestamp", 60)} AS minute_no FROM checked)
SELECT 'trend' AS tile, trade_date AS report_date, source_system AS subject, count(*) AS record_count,
    avg(if(p OR v, 0, 100)) AS value FROM scored GROUP BY 2, 3
UNION ALL SELECT 'heatmap_price', NULL, ticker, count(*), avg(if(p, 100, 0)) FROM scored GROUP BY 3
UNION ALL SELECT 'heatmap_volume', NULL, ticker, count(*), avg(if(v, 100, 0)) FROM scored GROUP BY 3
UNION ALL SELECT 'quarantine', NULL, source_system, count(*), avg(if(is_valid, 0, 100)) FROM checked GROUP BY 3
UNION ALL SELECT 'sla', NULL, batch_id, count(*), max(minute_no) - min(minute_no) FROM timed GROUP BY 3
UNION ALL SELECT 'rolling_mean', trade_date, ticker, n, mean FROM scored
UNION ALL SELECT 'rolling_std', trade_date, ticker, n, std FROM scored
"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed silver and gold from the curated bars, refresh both with the bronze bars, and return the changes."""
    work_dir = new_temp_path(spark, "refresh")
    curated_bars = load(spark, data_dir, "silver_bars")
    locations = TableLocations.under(work_dir)
    run_concurrently(
        spark,
        lambda: silver.import_bars(curated_bars, locations.silver),
        lambda: gold.score_curated_bars(
            curated_bars, locations.anomalies, locations.scorecard
        ),
    )
    incoming_bars = load(spark, data_dir, "bronze_bars")
    listed_tickers = load(spark, data_dir, "listed_tickers")
    return refresh_gold(incoming_bars, listed_tickers, locations, f"{work_dir}/changes")


_IS_ANOMALY = " OR ".join(
    f"{is_z_outlier(z_score(value, BY_TICKER))} OR {is_iqr_outlier(value, BY_TICKER)}"
    for value in (finite("close_price"), "volume")
)
GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH {CHECKED_BARS}, {_OFFERS},
earlier AS (SELECT ticker, trade_date, {_IS_ANOMALY} AS was_anomaly FROM silver_bars),
later AS (SELECT *, {_IS_ANOMALY} AS is_anomaly FROM (SELECT * FROM offers QUALIFY {_WINS}))
SELECT ticker, trade_date,
    CASE WHEN was_anomaly IS NULL THEN 'inserted' WHEN bar_id IS NOT NULL THEN 'updated' ELSE 'rescored' END AS change,
    close_price, volume, was_anomaly, is_anomaly
FROM later LEFT JOIN earlier USING (ticker, trade_date)
WHERE bar_id IS NOT NULL OR was_anomaly <> is_anomaly
"""


def roll_back_bad_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid bronze bars into a copy of silver, then roll back deliveries with a DQ score below 85."""
    work_dir = new_temp_path(spark, "rollback")
    silver.import_bars(load(spark, data_dir, "silver_bars"), f"{work_dir}/silver")
    silver.merge_bars(valid_bars(spark, data_dir), f"{work_dir}/silver")
    bronze_path = get_table_path(data_dir, "bronze_bars")
    listed_tickers = load(spark, data_dir, "listed_tickers")
    return roll_back(
        spark,
        bronze_path,
        listed_tickers,
        f"{work_dir}/silver",
        f"{work_dir}/audit",
        get_table_path(data_dir, "silver_bars"),
    )


BAD_DELIVERY_ROLLBACK_SQL = f"""
WITH {CHECKED_BARS}, {_OFFERS},
bad AS (
    SELECT bar_id FROM checked WINDOW delivery AS (PARTITION BY batch_id, source_system)
    QUALIFY 100 * count(*) FILTER (is_valid) OVER delivery < 85 * count(*) OVER delivery),
merged AS (SELECT ticker, trade_date, bar_id IN (SELECT bar_id FROM bad) AS was_bad FROM offers QUALIFY {_WINS}),
mended AS (SELECT * EXCLUDE (bar_id) FROM offers ANTI JOIN bad USING (bar_id) QUALIFY {_WINS})
SELECT ticker, trade_date,
    CASE WHEN was_bad IS NOT TRUE THEN 'unchanged' WHEN batch_id IS NULL THEN 'deleted' ELSE 'restored' END AS outcome,
    mended.* EXCLUDE (ticker, trade_date)
FROM merged LEFT JOIN mended USING (ticker, trade_date)
"""


def split_adjusted_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write and return silver bars split-adjusted through `as_of`, scoring each close against its adjusted history."""
    work_dir = new_temp_path(spark, "splits")
    silver_path = get_table_path(data_dir, "silver_bars")
    corporate_actions_path = get_table_path(data_dir, "corporate_actions")
    return restate_history(
        spark,
        silver_path,
        corporate_actions_path,
        f"{work_dir}/adjusted",
        f"{work_dir}/baselines",
        as_of,
    )


SPLIT_ADJUSTED_HISTORY_SQL = f"""
WITH latest AS (
    SELECT * FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY ticker, effective_date ORDER BY announced_at DESC, notice_id DESC) = 1),
factored AS (
    SELECT *, coalesce((
        SELECT product(split_ratio) FROM latest
        WHERE latest.ticker = bars.ticker AND effective_date > trade_date AND effective_date <= DATE '{AS_OF}'
            AND isfinite(split_ratio) AND split_ratio > 0), 1) AS split_factor
    FROM silver_bars bars),
adjusted AS (
    SELECT ticker, trade_date, split_factor, open_price / split_factor AS adj_open,
        close_price / split_factor AS adj_close, high_price / split_factor AS adj_high,
        low_price / split_factor AS adj_low, volume * split_factor AS adj_volume
    FROM factored)
SELECT *,
    CASE WHEN stddev_pop({finite("adj_close")}) {BY_TICKER} > 1e-9 * abs(avg({finite("adj_close")}) {BY_TICKER})
        THEN {snap_to_zero(z_score(finite("adj_close"), BY_TICKER))} END AS price_z,
    {is_z_outlier("price_z")} AS is_anomaly
FROM adjusted
"""
