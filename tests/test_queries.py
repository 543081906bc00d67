"""Compare each query with its DuckDB reference SQL on market data, skewed edge-case data and empty tables."""

from collections.abc import Collection
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tickwarden.queries.catalog import QUERIES, QUERY_SQL

# These queries have no single correct result. They are covered by the sketch, sampling and model tests.
WITHOUT_SQL = {
    "approx_iqr_fences",
    "approx_latency_percentiles",
    "approx_symbol_coverage",
    "quarantine_review_sample",
    "failure_root_causes",
    "bad_tick_classifier",
    "expected_volume_model",
    "ticker_quality_clusters",
    "unsupervised_tick_outliers",
    "suggested_quality_rules",
}
SKEW_HANDLING_QUERIES = {
    "bar_revision_history",
    "column_outlier_checks",
    "gold_price_anomalies",
    "hub_sequence_gaps",
    "iqr_price_outliers",
    "late_arrival_report",
    "rolling_zscore_anomalies",
    "sigma_clipped_baselines",
    "source_volume_drift",
    "stream_minute_bars",
    "ticker_correction_suggestions",
}
CORE_JOBS = {
    "anomaly_rate",
    "batch_dq_score",
    "bronze_stream_ingest",
    "completeness_check",
    "csv_to_scorecard_run",
    "dedup_latest",
    "dq_scorecard",
    "gold_bar_anomalies",
    "messages_to_scorecard_run",
    "null_profile",
    "overall_dq_score",
    "quarantine_append",
    "quarantine_summary",
    "record_verdicts",
    "rolling_dq_7rows",
    "rolling_price_stats",
    "rule_violations",
    "silver_upsert",
    "silver_validation_run",
    "sla_compliance",
    "stream_dq_daily",
    "threshold_alerts",
    "ticker_anomaly_rate",
}
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = {
    "anomaly_rate",
    "completeness_check",
    "detector_threshold_sweep",
    "dq_trend_rollup",
    "duplicate_rate",
    "null_profile",
    "rule_violations",
}


def make_query_params(always: Collection[str]) -> list:
    return [
        pytest.param(name, marks=() if name in always else pytest.mark.exhaustive)
        for name in QUERIES
    ]


def check_query(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if name in QUERY_SQL:
        assert_matches_sql(result_df, QUERY_SQL[name], data_dir)
    else:
        result_df.collect()


def test_only_exempt_queries_lack_reference_sql():
    assert QUERIES.keys() - QUERY_SQL.keys() == WITHOUT_SQL


def test_every_query_is_documented():
    docs_text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in docs_text] == []


@pytest.mark.parametrize("name", QUERY_SQL)
def test_query_on_market_data(spark, data_dir, name):
    check_query(spark, name, data_dir)


@pytest.mark.parametrize(
    "name", make_query_params(always=CORE_JOBS | SKEW_HANDLING_QUERIES)
)
def test_query_on_skewed_edge_case_data(spark, skewed_dir, as_if_huge, name):
    check_query(spark, name, skewed_dir)


@pytest.mark.parametrize(
    "name", make_query_params(always=QUERIES_WITH_ROWS_ON_EMPTY_INPUT)
)
def test_query_on_empty_tables(spark, empty_dir, name):
    check_query(spark, name, empty_dir)
