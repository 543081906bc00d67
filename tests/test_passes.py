"""Check how often the core jobs scan and shuffle their largest table when no lookup table can be broadcast."""

import pytest

from tests import market
from tests.builders import timestamp_at, bar, date_at, tick
from tests.compare import assert_matches_sql
from tests.passes import PassCounts, count_passes
from tickwarden.queries.catalog import QUERIES, QUERY_SQL

ROW_COUNT = 6_000
TICKERS = ["HOT"] * 7 + ["AAA", "BBB", "NEW"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write low-cardinality data so that only scans and shuffles of unaggregated rows reach the table's row count."""
    symbols = ["FEW"] * 10 + TICKERS * (ROW_COUNT // 10 - 1)
    tables = {
        "bronze_bars": [
            bar(n, ticker=TICKERS[n % 10], trade_date=date_at(n % 3), volume=n % 37)
            for n in range(ROW_COUNT)
        ],
        "bronze_ticks": [
            tick(n, symbol=symbol, price=1.2 ** (n % 23))
            for n, symbol in enumerate(symbols)
        ],
        "tick_reviews": [
            {
                "review_id": n,
                "tick_id": n,
                "is_bad": n > 20,
                "reviewed_at": timestamp_at(),
            }
            for n in range(23)
        ],
        "listed_tickers": [{"ticker": ticker} for ticker in TICKERS[:-1]],
    }
    return market.write(tables, tmp_path_factory.mktemp("repetitive"))


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("silver_validation_run", PassCounts(scans=2, shuffles=1)),
        ("scheduled_silver_runs", PassCounts(scans=2, shuffles=1)),
        ("overall_dq_score", PassCounts(scans=2, shuffles=1)),
        ("rolling_dq_7rows", PassCounts(scans=2, shuffles=1)),
        ("threshold_alerts", PassCounts(scans=2, shuffles=1)),
        # The third scan reads back the anomaly records written by the job.
        ("dq_scorecard", PassCounts(scans=3, shuffles=1)),
        ("iqr_price_outliers", PassCounts(scans=4, shuffles=3)),
        ("detector_threshold_sweep", PassCounts(scans=4, shuffles=3)),
        ("detector_label_agreement", PassCounts(scans=4, shuffles=3)),
    ],
)
def test_bronze_scans_and_shuffles_stay_within_limits(
    spark, tmp_path, folder, as_if_huge, name, most
):
    def run_job():
        assert_matches_sql(QUERIES[name](spark, folder), QUERY_SQL[name], folder)

    pass_counts = count_passes(spark, tmp_path / "events", ROW_COUNT, run_job)
    assert (
        0 < pass_counts.scans <= most.scans and pass_counts.shuffles <= most.shuffles
    ), pass_counts
