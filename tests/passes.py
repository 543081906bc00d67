"""Count a job's table scans and shuffles using the Spark event log."""

import json
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class PassCounts(NamedTuple):
    scans: int
    shuffles: int


def count_passes(
    spark: SparkSession, log_dir: Path, table_row_count: int, job: Callable[[], object]
) -> PassCounts:
    """Run `job` and count the stages whose input or shuffle write records exceed half of `table_row_count`."""
    log_dir.mkdir()
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()

    rows_read, rows_shuffled = Counter(), Counter()
    for event in map(
        json.loads, (log_dir / "job").read_text(encoding="utf-8").splitlines()
    ):
        if metrics := event.get("Task Metrics"):
            rows_read[event["Stage ID"]] += metrics["Input Metrics"]["Records Read"]
            rows_shuffled[event["Stage ID"]] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
    return PassCounts(
        *(
            sum(count > table_row_count / 2 for count in by_stage.values())
            for by_stage in (rows_read, rows_shuffled)
        )
    )
