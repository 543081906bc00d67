"""Tests for the ML detectors, evaluated on holdout data and injected faults."""

import random
from datetime import UTC, datetime, time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    INF,
    NAN,
    timestamp_at,
    bar,
    make_bars_df,
    date_at,
    make_df,
    make_listed_tickers_df,
    table,
    tick,
    ticks,
)
from tests.compare import assert_rows_equal, collect_rows
from tickwarden import schemas
from tickwarden.models import (
    bad_ticks,
    expected_volume,
    quality_clusters,
    unusual_ticks,
)
from tickwarden.models.linear import LinearModel
from tickwarden.models.price_levels import compute_price_levels
from tickwarden.models.suggested_rules import propose_rules, backtest_rules
from tickwarden.operators.rules import Rule, filter_valid, validate_bars
from tickwarden.queries import TRAINING_CUTOFF
from tickwarden.sources.dataset import load

CUTOFF = datetime.combine(TRAINING_CUTOFF, time(), UTC)


def test_label_comes_from_latest_non_null_review():
    reviews = [
        (1, 7, True, timestamp_at()),
        (2, 7, False, timestamp_at()),
        (3, 7, None, timestamp_at(days=1)),
        (4, 8, None, timestamp_at()),
    ]
    reviews_df = make_df(
        (dict(zip(schemas.TICK_REVIEWS.names, row)) for row in reviews),
        schemas.TICK_REVIEWS,
    )
    assert_rows_equal(bad_ticks.get_latest_labels(reviews_df), [(7, False)])


def test_classifier_has_high_holdout_auc_without_label_leakage(
    spark, data_dir, tmp_path
):
    bronze_df = load(spark, data_dir, "bronze_ticks")
    reviews_df = load(spark, data_dir, "tick_reviews")
    holdout_df = bronze_df.where(F.col("ingestion_timestamp") >= CUTOFF)
    scored_df = bad_ticks.train_and_score(
        bronze_df, reviews_df, CUTOFF, f"{tmp_path}/model", f"{tmp_path}/quality"
    )
    rows = collect_rows(scored_df)
    assert len(rows) == holdout_df.count() and all(
        0 <= prob <= 1 for _, _, prob in rows
    )

    positive_probs, negative_probs = (
        np.array([prob for _, label, prob in rows if label is target])
        for target in (True, False)
    )
    roc_auc = (np.sign(positive_probs[:, None] - negative_probs).mean() + 1) / 2
    assert roc_auc > 0.9
    assert spark.read.parquet(f"{tmp_path}/quality").first().roc_auc == pytest.approx(
        roc_auc, abs=0.001
    )

    train_reviews_df = reviews_df.join(holdout_df, "tick_id", "anti")
    retrained_scores_df = bad_ticks.train_and_score(
        bronze_df, train_reviews_df, CUTOFF, f"{tmp_path}/blind", f"{tmp_path}/unknown"
    )
    reloaded_scores_df = bad_ticks.score(
        holdout_df,
        compute_price_levels(bronze_df),
        LinearModel.load(spark, f"{tmp_path}/model"),
    )
    for rescored_df in (retrained_scores_df, reloaded_scores_df):
        probs_by_tick = dict(collect_rows(rescored_df, "tick_id", "bad_probability"))
        assert probs_by_tick == pytest.approx(
            {tick_id: prob for tick_id, _, prob in rows}, abs=1e-9
        )


def test_volume_model_beats_previous_bar_baseline(spark, data_dir, tmp_path):
    silver_df = load(spark, data_dir, "silver_bars")
    scored_df = expected_volume.train_and_score(
        silver_df, TRAINING_CUTOFF, f"{tmp_path}/model", f"{tmp_path}/quality"
    )
    volumes_pdf = (
        silver_df.where("volume > 0").toArrow().to_pandas().sort_values("trade_date")
    )
    volumes_pdf["previous"] = np.log(volumes_pdf.groupby("ticker").volume.shift())
    joined_pdf = (
        scored_df.toArrow().to_pandas().merge(volumes_pdf, on=["ticker", "trade_date"])
    )
    model_rmse, naive_rmse = (
        np.sqrt(np.mean((joined_pdf.log_volume - joined_pdf[column]) ** 2))
        for column in ("predicted_log_volume", "previous")
    )
    assert model_rmse < 0.9 * naive_rmse
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quality"),
        [(len(joined_pdf), model_rmse, naive_rmse)],
    )


def test_volume_prediction_does_not_leak_target_or_future_bars(tmp_path):
    def predict(*holdout_volumes):
        volumes = enumerate(
            [100, 130, 90, 0, 110, 120, 95, 105, 140, 100, *holdout_volumes]
        )
        rows = (
            bar(
                0, trade_date=date_at(n), volume=volume, close_price=NAN, high_price=INF
            )
            for n, volume in volumes
        )
        scored_df = expected_volume.train_and_score(
            make_bars_df(*rows), date_at(10), f"{tmp_path}/model", f"{tmp_path}/quality"
        )
        return scored_df.orderBy("trade_date").first()

    normal_row = predict(110)
    spike_row = predict(9_000, 1)
    assert spike_row.predicted_log_volume == pytest.approx(
        normal_row.predicted_log_volume
    )
    assert (normal_row.is_volume_anomaly, spike_row.is_volume_anomaly) == (False, True)


def test_issue_rates_count_incomplete_duplicate_and_late_bars():
    faults = [{"trade_date": None}] * 2 + [
        {"open_price": NAN},
        {"ingestion_timestamp": timestamp_at(days=2)},
        {"ticker": "B"},
    ]
    rates_df = quality_clusters.compute_issue_rates(
        make_bars_df(*(bar(0, **fault) for fault in faults)),
        make_listed_tickers_df("AAA", "AAA", "C"),
    )
    assert_rows_equal(rates_df, [("AAA", 0.75, 0.5, 0.25)])


def test_clustering_recovers_imbalanced_synthetic_clusters():
    rng = random.Random(4)
    cluster_sizes = {(0, 0, 0): 200, (0.8, 0, 0): 30, (0, 0.8, 0): 10, (0, 0, 0.8): 5}
    rows = [
        (str(center), *(x + rng.random() / 10 for x in center))
        for center, size in cluster_sizes.items()
        for _ in range(size)
    ]
    rates_df = table(
        "planted string, missing_share double, repeat_share double, late_share double",
        *rows,
    )
    clustered_df = quality_clusters.assign_clusters(rates_df)
    assert clustered_df.select("planted", "cluster_id").distinct().count() == 4
    assert_rows_equal(
        quality_clusters.describe_clusters(clustered_df).select("ticker_count"),
        [(n,) for n in cluster_sizes.values()],
    )


def test_tick_outliers_include_rare_combinations_of_common_values():
    def make_delayed_tick(tick_id, source, lag_seconds, **overrides):
        return tick(
            tick_id,
            source_system=source,
            ingestion_timestamp=timestamp_at(seconds=tick_id + lag_seconds),
            **overrides,
        )

    normal_ticks = [
        make_delayed_tick(tick_id, *[("quick", 1), ("slow", 1_000)][tick_id % 2])
        for tick_id in range(1_000)
    ]
    outlier_ticks = [
        make_delayed_tick(-1, "quick", 1_000),
        make_delayed_tick(-2, "slow", 1_000, price=99.0),
        make_delayed_tick(-3, "quick", 1, volume=NAN),
    ]
    bronze_df = ticks(*normal_ticks, *outlier_ticks)
    binned_df = unusual_ticks.bin_ticks(bronze_df, compute_price_levels(bronze_df))
    outliers_df = unusual_ticks.score(binned_df, unusual_ticks.fit(binned_df)).where(
        "is_outlier"
    )
    assert_rows_equal(
        outliers_df.select("tick_id", "main_factor"),
        [(-1, "combination"), (-2, "price"), (-3, "volume")],
    )


def test_suggested_rules_catch_injected_faults_without_false_positives():
    valid_bars = [
        bar(
            0,
            trade_date=date_at(n % 5),
            ingestion_timestamp=timestamp_at(days=n % 5),
            source_system="o'k",
        )
        for n in range(200)
    ]
    faults = [{"close_price": 12.5}, {"ticker": "aaa"}, {"volume": None}]
    bronze_df = make_bars_df(
        *valid_bars, *(valid_bars[0] | fault for fault in faults * 20)
    )
    backtest_df = backtest_rules(
        propose_rules(make_bars_df(*valid_bars)), make_bars_df(*valid_bars), bronze_df
    )
    expected_rules = [
        "close_price_at_most_high_price",
        "close_to_open_in_range",
        "ticker_spelling",
        "volume_present",
    ]
    assert_rows_equal(
        backtest_df.where("catches_faults").select("rule_name", "fail_count"),
        [(name, 20) for name in expected_rules],
    )
    custom_rules = [
        Rule(*rule) for rule in collect_rows(backtest_df, "rule_name", "condition")
    ]
    assert filter_valid(validate_bars(bronze_df, ["AAA"], custom_rules)).count() == len(
        valid_bars
    )
