"""Spark session setup and helpers for checkpointing and caching intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Performance tuning only; these settings never affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # The default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without this, a long-running stream accumulates the DataFrame checkpoints of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column operation is most of the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session id, config key) to the original value, followed by the overrides of active `setting` blocks.
_conf_overrides: dict[tuple[int, str], list[str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "tickwarden",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Cluster sizing is left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tickwarden-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's checkpoint directory."""
    return f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_app_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Use this instead of `checkpoint` for iterative self-joins.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. After a dozen iterations the
    estimate has millions of digits and planning takes minutes. Reading from Parquet resets it to the actual size.
    """
    path = new_temp_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and return the result with small aggregate metrics observed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Lost blocks are recomputed from lineage."""
    # By default, AQE doesn't coalesce a cached plan's shuffle partitions, causing tiny tasks and files downstream.
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If threads overlap, the last to exit restores the original value."""
    override_key = id(spark), key
    with _conf_overrides_lock:
        values = _conf_overrides.get(override_key) or [spark.conf.get(key, None)]
        spark.conf.set(key, value)
        _conf_overrides[override_key] = [*values, value]
    try:
        yield
    finally:
        with _conf_overrides_lock:
            original, *active_overrides = _conf_overrides.pop(override_key)
            del active_overrides[-1 - active_overrides[::-1].index(value)]
            if active_overrides:
                _conf_overrides[override_key] = [original, *active_overrides]
            if (
                restored := active_overrides[-1] if active_overrides else original
            ) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, restored)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't underutilize the cluster.

    Returns results in argument order. If an action fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
