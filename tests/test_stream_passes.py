"""Tests that scan and shuffle counts stay bounded as replay deliveries and monitor history grow."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.passes import count_passes
from tickwarden.schemas import BRONZE_TICKS
from tickwarden.sources import tables
from tickwarden.sources.streams import AVAILABLE_NOW_TRIGGER
from tickwarden.streaming.monitors import COMPLIANCE, start_sla_monitor
from tickwarden.streaming.replay import replay

ROW_COUNT = 600


@pytest.fixture
def unordered(spark, tmp_path):
    """Return an unsorted table with three rows per timestamp (null for ids 0-2) and ids assigned in time order."""
    df = spark.range(ROW_COUNT).withColumn(
        "at", F.expr("timestamp_seconds(nullif(id DIV 3, 0))")
    )
    return tables.overwrite(df.orderBy(F.xxhash64("id")), str(tmp_path / "table"))


@pytest.mark.parametrize("deliveries", [1, 4, 5, 10])
def test_replay_delivers_each_row_once_in_order_and_keeps_ties_together(
    spark, tmp_path, unordered, deliveries
):
    row_counts = []
    for stream_path in replay(unordered, str(tmp_path / "stream"), "at", deliveries):
        delivered_df = spark.read.parquet(stream_path)
        ids = sorted(row.id for row in delivered_df.collect())
        assert (
            delivered_df.columns == unordered.columns
            and ids == list(range(len(ids)))
            and len(ids) % 3 == 0
        )
        row_counts.append(len(ids))
    assert len(set(row_counts)) == deliveries and row_counts[-1] == ROW_COUNT


def test_replay_does_not_rescan_table_per_delivery(spark, tmp_path, unordered):
    deliveries = replay(unordered, str(tmp_path / "stream"), "at", 12)
    passes = count_passes(spark, tmp_path / "log", ROW_COUNT, lambda: list(deliveries))
    assert passes.scans <= 3 and passes.shuffles <= 1


def test_late_tick_breaches_old_batch_sla_without_full_shuffle(spark, tmp_path):
    source_path, compliance_path, checkpoint_path = (
        str(tmp_path / name) for name in ("ticks", "compliance", "progress")
    )

    def append_and_monitor(batches_df, day_expr):
        ticks_df = batches_df.selectExpr(
            "string(id) AS batch_id",
            f"timestamp_seconds(86400 * {day_expr}) AS ingestion_timestamp",
        )
        tables.append(
            tables.empty(spark, BRONZE_TICKS).unionByName(
                ticks_df, allowMissingColumns=True
            ),
            source_path,
        )
        start_sla_monitor(
            spark, source_path, compliance_path, checkpoint_path, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    append_and_monitor(spark.range(ROW_COUNT, numPartitions=1), "(id % 20)")
    passes = count_passes(
        spark,
        tmp_path / "log",
        ROW_COUNT,
        lambda: append_and_monitor(spark.range(1, numPartitions=1), "19"),
    )
    daily_rows = tables.read(spark, compliance_path, COMPLIANCE).collect()
    assert [row.batch_count for row in daily_rows] == [ROW_COUNT // 20] * 20
    assert {
        row.start_date: row.failed_count for row in daily_rows if row.failed_count
    } == {date(1970, 1, 1): 1}
    assert passes.shuffles == 0
