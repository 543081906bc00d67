"""Read and write plain Parquet tables so that interrupted jobs can be safely retried.

All functions assume a single writer per partition. Partition columns are non-null days, months or run ids,
so the lists of partition values collected to the driver stay small at any data volume.
"""

import secrets
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwarden.operators.joins import null_safe_join
from tickwarden.session import checkpoint_with_metrics, setting, run_concurrently
from tickwarden.sources import files

_STAGING = "_staging"
_PUBLISHED = "_PUBLISHED"
# Metadata stored with a staged rewrite: the partition columns and the partitions to truncate.
_COLUMNS, _EMPTIED = "_columns", "_emptied"
# (save mode, partition overwrite mode) for each type of write.
_APPEND = ("append", "static")
_WHOLE_TABLE = ("overwrite", "static")
_OWN_PARTITIONS = ("overwrite", "dynamic")


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if it doesn't exist."""
    if not files.exists(spark, path):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: str,
    values: Collection[str],
) -> DataFrame:
    """Read the given partitions. Unlike filtering `read`, this avoids listing files in other partitions."""
    partition_paths = _list_partition_paths(spark, path, partition_by, values)
    if not partition_paths:
        return empty(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_paths)
        .select(*schema.names)
    )


def collect_partition_values(partition_col: Column | str) -> Column:
    """Return an aggregate expression that collects distinct partition values as they appear in directory names."""
    return F.collect_set(partition_col).cast("array<string>")


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize and prune."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def replace(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the entire table with `rows`."""
    _write(_rebalance(rows, partition_by), path, partition_by, _WHOLE_TABLE)


def overwrite(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire table with `rows` and read it back."""
    replace(rows, path, *partition_by)
    return read(rows.sparkSession, path, rows.schema)


def append(rows: DataFrame, path: str, *partition_by: str, gather: bool = True) -> None:
    """Append `rows` without deduplicating. For single-partition writes, `gather=False` avoids a shuffle."""
    recover_rewrite(rows.sparkSession, path)
    _write(
        _rebalance(rows, partition_by) if gather else rows, path, partition_by, _APPEND
    )


def replace_partitions(
    rows: DataFrame, path: str, *partition_by: str, gather: bool = True
) -> None:
    """Overwrite only the partitions present in `rows`. If `rows` is read from the same table, use `rewrite`."""
    _write(
        _rebalance(rows, partition_by) if gather else rows,
        path,
        partition_by,
        _OWN_PARTITIONS,
    )


def append_new(
    rows: DataFrame, path: str, keys: Sequence[str], partition_by: str
) -> int:
    """Append rows whose key is not yet in the table, and return the number inserted.

    This is idempotent: a retry inserts only the missing rows, and empty input writes nothing. Each key must
    always map to the same partition. The first key column must be a non-null number or string, because its
    min/max range is used to skip existing files.
    """
    spark = rows.sparkSession
    recover_rewrite(spark, path)
    aggregates = {
        "partitions": collect_partition_values(partition_by),
        "lowest": F.min(keys[0]),
        "highest": F.max(keys[0]),
    }
    rows, metrics = checkpoint_with_metrics(rows, **aggregates)
    if not metrics["partitions"]:
        return 0
    existing_df = read_partitions(
        spark, path, rows.schema, partition_by, metrics["partitions"]
    )
    existing_keys_df = existing_df.filter(
        F.col(keys[0]).between(metrics["lowest"], metrics["highest"])
    ).select(*keys)
    # Count after the shuffle, in the write stage, so that retried tasks aren't double-counted.
    observation = Observation()
    inserts_df = _rebalance(
        null_safe_join(rows, existing_keys_df, keys, "anti"), [partition_by]
    ).observe(observation, F.count("*").alias("rows"))
    _write(inserts_df, path, [partition_by], _APPEND)
    return observation.get["rows"]


def upsert(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: str,
    version: Sequence[str] = (),
    earliest: bool = False,
) -> None:
    """Insert new keys and update existing ones. `rows` must be unique by key and include all table columns.

    Each key must always map to the same partition. With `version` columns, a row replaces the existing one only if
    it is strictly newer (or strictly older with `earliest`), so replayed and stale rows are no-ops.
    Insert-only partitions are appended to; only partitions with updates are rewritten.
    """
    spark = rows.sparkSession
    if not files.exists(spark, path):
        append(rows, path, partition_by)
        return

    recover_rewrite(spark, path)
    rows, metrics = checkpoint_with_metrics(
        rows, partitions=collect_partition_values(partition_by)
    )
    existing_df = read_partitions(
        spark, path, rows.schema, partition_by, metrics["partitions"]
    )
    existing_versions_df = existing_df.select(
        *keys, F.struct(F.lit(True), *version).alias("_stored")
    )
    is_update = F.isnotnull("_stored")
    should_write = ~is_update | is_newer(version, F.col("_stored"), earliest)
    changes_df, metrics = checkpoint_with_metrics(
        null_safe_join(rows, existing_versions_df, keys, "left").filter(should_write),
        changed=collect_partition_values(partition_by),
        updated=collect_partition_values(F.when(is_update, F.col(partition_by))),
    )

    changes_df, needs_rewrite = changes_df.drop("_stored"), F.col(partition_by).cast(
        "string"
    ).isin(list(metrics["updated"]))
    writes = []
    if metrics["updated"]:
        unchanged_df = null_safe_join(
            existing_df.filter(needs_rewrite),
            changes_df.filter(needs_rewrite).select(*keys),
            keys,
            "anti",
        )
        writes.append(
            lambda: rewrite(
                unchanged_df.unionByName(changes_df.filter(needs_rewrite)),
                path,
                partition_by,
            )
        )
    if len(metrics["changed"]) > len(metrics["updated"]):
        inserts_df = _rebalance(changes_df.filter(~needs_rewrite), [partition_by])
        writes.append(lambda: _write(inserts_df, path, [partition_by], _APPEND))
    run_concurrently(spark, *writes)


def drop_rows(
    deletes_df: DataFrame,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    partition_by: str,
) -> None:
    """Delete rows matching the keys in `deletes_df` by rewriting the affected partitions."""
    spark = deletes_df.sparkSession
    recover_rewrite(spark, path)
    affected_partitions = deletes_df.agg(
        collect_partition_values(partition_by)
    ).first()[0]
    if not affected_partitions:
        return
    existing_df = read_partitions(
        spark, path, schema, partition_by, affected_partitions
    )
    rewrite(
        null_safe_join(existing_df, deletes_df.select(*keys), keys, "anti"),
        path,
        partition_by,
        covering=affected_partitions,
    )


def clear_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: str,
    values: Collection[str],
) -> None:
    """Truncate the given partitions. Spark's dynamic overwrite only replaces partitions that receive rows."""
    for partition_path in _list_partition_paths(spark, path, partition_by, values):
        replace(empty(spark, schema).drop(partition_by), partition_path)


def rewrite(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    covering: Collection[str] = (),
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Safely overwrite partitions with `rows` derived from those same partitions.

    Spark deletes a partition before moving its replacement in, so a failure in between would lose data. The rows
    are therefore fully staged first, allowing `recover_rewrite` to finish the write. Partitions in `covering` are
    overwritten even if they receive no rows. `arrange` optionally repartitions the staged rows before writing.
    """
    spark = rows.sparkSession
    staging = files.StagingFolder(spark, f"{path}/{_STAGING}")
    observation = Observation()
    rows.observe(
        observation, collect_partition_values(partition_by[0]).alias("partitions")
    ).write.parquet(staging.path)
    partitions_to_clear = set(covering).difference(observation.get["partitions"])
    for value in partitions_to_clear:
        files.touch(spark, f"{staging.path}/{_EMPTIED}/{value}")
    files.touch(spark, f"{staging.path}/{_COLUMNS}/{'-'.join(partition_by)}")
    staging.seal()
    staged_df = spark.read.schema(rows.schema).parquet(staging.path)
    replace_partitions(
        arrange(staged_df) if arrange else staged_df,
        path,
        *partition_by,
        gather=arrange is None,
    )
    clear_partitions(spark, path, rows.schema, partition_by[0], partitions_to_clear)
    staging.remove()


def recover_rewrite(spark: SparkSession, path: str) -> None:
    """Complete an interrupted `rewrite`. Call this before any other write, or a later recovery would undo that write."""
    for name in files.names(spark, f"{path}/{_STAGING}"):
        staging_dir = f"{path}/{_STAGING}/{name}"
        is_complete = files.exists(spark, f"{staging_dir}/{files.StagingFolder.SEAL}")
        if is_complete and not files.exists(spark, f"{staging_dir}/{_PUBLISHED}"):
            staged_df = spark.read.parquet(staging_dir)
            partition_by = files.names(spark, f"{staging_dir}/{_COLUMNS}")[0].split("-")
            replace_partitions(staged_df, path, *partition_by)
            clear_partitions(
                spark,
                path,
                staged_df.schema,
                partition_by[0],
                files.names(spark, f"{staging_dir}/{_EMPTIED}"),
            )
            files.touch(spark, f"{staging_dir}/{_PUBLISHED}")


def list_partitions(spark: SparkSession, path: str, partition_by: str) -> list[str]:
    """Return the table's partition values in sorted order."""
    prefix = f"{partition_by}="
    return [
        name.removeprefix(prefix)
        for name in files.names(spark, path)
        if name.startswith(prefix)
    ]


def is_newer(version: Sequence[str], existing: Column, reverse: bool = False) -> Column:
    """Test whether the `version` columns lexicographically exceed the `existing` struct. Null comparisons yield null."""
    if not version:
        return F.lit(True)
    name, *rest = version
    newer = F.col(name) < existing[name] if reverse else F.col(name) > existing[name]
    return (
        newer | ((F.col(name) == existing[name]) & is_newer(rest, existing, reverse))
        if rest
        else newer
    )


def _list_partition_paths(
    spark: SparkSession, path: str, partition_by: str, values: Collection[str]
) -> list[str]:
    dir_names = {f"{partition_by}={value}" for value in values}
    return (
        [f"{path}/{name}" for name in files.names(spark, path) if name in dir_names]
        if dir_names
        else []
    )


def _rebalance(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by partition columns to avoid small files. Unlike `repartition`, this splits skewed partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def _write(
    rows: DataFrame, path: str, partition_by: Sequence[str], write_mode: tuple[str, str]
) -> None:
    save_mode, overwrite_mode = write_mode
    # Writes to a table share a temporary directory unless their attempt ids differ. With a shared directory,
    # a commit would also publish task output left behind by an earlier killed write.
    committer_options = {
        "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
    }
    writer = rows.write.mode(save_mode).options(
        partitionOverwriteMode=overwrite_mode, **committer_options
    )
    if not partition_by:
        writer.parquet(path)
        return
    with _limit_partition_coalescing(rows.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def _limit_partition_coalescing(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep AQE from coalescing small partitions into one task, since each output file has a fixed creation cost."""
    return setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "8k"
    )
