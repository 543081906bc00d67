"""Scalability tests: hot key salting and slicing, broadcast size checks, and scan pruning."""

import contextlib
import io
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import table
from tests.compare import assert_rows_equal, collect_rows
from tickwarden.operators.incidents import label_components
from tickwarden.operators.joins import (
    estimate_size_bytes,
    find_hot_keys,
    null_safe_join,
    lookup_join,
)
from tickwarden.operators.ordering import SLICE_COLUMN, Ordering, before
from tickwarden.queries.catalog import QUERIES
from tickwarden.session import (
    new_temp_path,
    setting,
    get_app_checkpoint_dir,
    run_concurrently,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows, half of which have a null key."""
    return spark.range(3_000).select(
        "id", F.when(F.col("id") % 2 == 1, F.col("id") % 200).alias("key")
    )


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_group_size(df, *group_columns):
    return df.groupBy(*group_columns).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_null_safe_join(lopsided, as_if_huge, how):
    lookup_df = table(
        "key long, name string", (None, "hot"), (1, "one"), (999, "unused")
    )
    joined_df = lookup_join(lopsided, lookup_df, ["key"], how)
    assert "_salt" in get_query_plan(joined_df)
    assert_rows_equal(joined_df, null_safe_join(lopsided, lookup_df, ["key"], how))


def test_shuffled_lookup_join_distributes_hot_key_across_partitions(
    lopsided, as_if_huge
):
    assert collect_rows(find_hot_keys(lopsided, ["key"]), "key") == [(None,)]
    joined_df = lookup_join(
        lopsided,
        lopsided.groupBy("key").agg(F.min("id").alias("least")),
        ["key"],
        "inner",
    )
    assert (
        max_group_size(joined_df.withColumn("task", F.spark_partition_id()), "task")
        < 900
    )


def test_shuffled_lookup_join_distributes_exact_duplicates(spark, as_if_huge):
    duplicates_df = spark.range(3_000, numPartitions=40).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = lookup_join(
        duplicates_df, table("key long, name string", (0, "same")), ["key"]
    )
    assert (
        max_group_size(joined_df.withColumn("task", F.spark_partition_id()), "task")
        < 1_200
    )


def test_measured_lookup_size_determines_join_strategy(spark, lopsided):
    keys_df = lopsided.select("key").distinct()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "2k"):
        assert "BroadcastHashJoin" in get_query_plan(
            lookup_join(lopsided, keys_df.withColumn("note", F.lit("x")), ["key"])
        )
        assert "ShuffledHashJoin" in get_query_plan(
            lookup_join(lopsided, keys_df.withColumn("note", F.lit("x" * 99)), ["key"])
        )
        assert "SortMergeJoin" in get_query_plan(
            lookup_join(lopsided, keys_df.withColumn("note", F.lit("x" * 999)), ["key"])
        )


def test_sliced_scans_match_window_functions_with_bounded_slice_size(
    lopsided, as_if_huge
):
    ordering = Ordering(["key"], ["id"])
    window = Window.partitionBy("key").orderBy("id")
    value = F.col("id") * 7_919 % 1_009
    sliced_df = ordering.cut_hot(lopsided)
    scans = [
        ordering.sum_before,
        ordering.max_before,
        ordering.previous,
        ordering.following,
    ]
    window_exprs = [
        F.zeroifnull(F.sum(value).over(before(window))),
        F.max(value).over(before(window)),
        F.lag(value).over(window),
        F.lead(value).over(window),
    ]
    scanned_df = ordering.scan(
        sliced_df, **{scan.__name__: scan(value) for scan in scans}
    )
    assert_rows_equal(
        scanned_df.drop(SLICE_COLUMN), lopsided.select("*", *window_exprs)
    )
    assert max_group_size(sliced_df, "key", SLICE_COLUMN) < 100


def test_lookback_spans_multiple_slices(lopsided, as_if_huge):
    ordering = Ordering(["key"], ["id"])
    lookback = 120
    padded_df = ordering.with_lead_in(ordering.cut_hot(lopsided), lookback)
    sums_df = padded_df.withColumn(
        "sum", F.sum("id").over(ordering.in_slice.rowsBetween(-lookback, -1))
    )
    expected_sum = F.sum("id").over(
        Window.partitionBy("key").orderBy("id").rowsBetween(-lookback, -1)
    )
    assert_rows_equal(
        sums_df.filter("NOT is_lead_in").select("id", "sum"),
        lopsided.select("id", expected_sum),
    )


def test_size_estimates_do_not_compound_across_graph_contraction_steps(spark):
    edges_df = spark.range(60).selectExpr("id AS node", "id + 1 AS neighbour")
    labelled_df = label_components(edges_df, edges_df)
    assert labelled_df.select("node").distinct().count() == 1
    assert estimate_size_bytes(labelled_df) < 10**100


def test_duplicate_bars_are_dropped_before_shuffle(spark, data_dir):
    assert "row_number(), 1, Partial" in get_query_plan(
        QUERIES["dedup_latest"](spark, data_dir)
    )


def test_tick_scoring_avoids_windows_and_prunes_columns(spark, data_dir):
    plan = get_query_plan(QUERIES["anomaly_rate"](spark, data_dir))
    assert "Window" not in plan
    assert "ReadSchema: struct<symbol:string,event_time:timestamp,price:double>" in plan
    assert "GreaterThan(price,0.0)" in plan


def test_salting_reads_only_one_extra_column(spark, data_dir, as_if_huge):
    plan = get_query_plan(QUERIES["anomaly_rate"](spark, data_dir))
    assert (
        "ReadSchema: struct<tick_id:bigint,symbol:string,event_time:timestamp,price:double>"
        in plan
    )


def test_time_range_filter_is_pushed_down_to_tick_scan(spark, data_dir):
    assert "GreaterThanOrEqual(event_time," in get_query_plan(
        QUERIES["tick_bar_reconciliation"](spark, data_dir)
    )


@pytest.mark.parametrize(
    "name", ["rule_violations", "completeness_check", "record_completeness"]
)
def test_all_rules_and_columns_share_one_scan(spark, data_dir, name):
    assert get_query_plan(QUERIES[name](spark, data_dir)).count("ReadSchema") == 1


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_temp_path(spark, "test")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_app_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_setting_persists_until_last_overlapping_context_exits(spark):
    first, second = (setting(spark, "spark.tickwarden.trial", "on") for _ in range(2))
    with contextlib.ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("spark.tickwarden.trial") == "on"
    assert spark.conf.get("spark.tickwarden.trial", None) is None


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
