"""Compaction of the small files produced by frequent appends."""

import logging
from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.session import checkpoint
from tickwarden.sources import streams, tables

TARGET_FILE_BYTES = 256 * 2**20
_log = logging.getLogger(__name__)


def compact(
    spark: SparkSession,
    path: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    partition_by: str = "ingestion_date",
    open_from: str | None = None,
    despite_streams: bool = False,
) -> DataFrame:
    """Compact each partition that has more files than its size requires, leaving the data unchanged.

    Partitions on or after `open_from` are skipped. It defaults to the current UTC date, which may still be receiving
    appends. Subpartitions, such as those for individual CSV loads, are preserved. Returns `files_before`
    and `files_after` per day.

    A file stream would reprocess compacted files as new data, so tables used as a streaming source are rejected.
    Pass `despite_streams` once those streams are retired or will restart from scratch.
    """
    if target_file_bytes < 1:
        raise ValueError("target_file_bytes must be positive")
    if streams.is_stream_source(spark, path) and not despite_streams:
        raise ValueError(
            f"a stream reads {path}, and would count the compacted rows again"
        )
    tables.recover_rewrite(spark, path)
    stats_before = checkpoint(count_partition_files(spark, path, partition_by))
    closed_partitions = stats_before.filter(
        F.col(partition_by) < (open_from or datetime.now(UTC).date().isoformat())
    )
    target_file_count = F.greatest(
        F.lit(1), F.round(F.col("bytes") / target_file_bytes)
    ).cast("int")
    plan = dict(
        closed_partitions.filter(F.col("files") > target_file_count)
        .select("folder", target_file_count)
        .collect()
    )
    if plan:
        partition_columns = [
            segment.partition("=")[0] for segment in next(iter(plan)).split("/")
        ]
        partition_dir = F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
                for name in partition_columns
            ),
        )
        uncompacted_df = spark.read.options(mergeSchema=True, basePath=path).parquet(
            *(f"{path}/{name}" for name in plan)
        )
        tables.rewrite(
            uncompacted_df,
            path,
            *partition_columns,
            arrange=lambda staged_df: _repartition_by_plan(
                staged_df, partition_dir, plan
            ),
        )
    _log.info(
        "compacted %d partitions of %s into %d files",
        len(plan),
        path,
        sum(plan.values()),
    )

    def sum_files_by_day(stats: DataFrame, alias: str) -> DataFrame:
        return stats.groupBy(partition_by).agg(F.sum("files").alias(alias))

    stats_after = count_partition_files(spark, path, partition_by)
    return sum_files_by_day(stats_before, "files_before").join(
        sum_files_by_day(stats_after, "files_after"), partition_by
    )


def count_partition_files(
    spark: SparkSession, path: str, partition_by: str
) -> DataFrame:
    """Return the partition value (as a string), `files` and `bytes` per leaf `folder`, without opening any file."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    path_pattern = rf"/({partition_by}=([^/]+)(?:/\w+=\d+)*)/[^/]+\z"
    partition_dir, partition_value = (
        F.regexp_extract("path", path_pattern, group) for group in (1, 2)
    )
    layout_error = F.raise_error(
        f"the table must be partitioned by {partition_by}, and below that only by numbers"
    )
    return files_df.groupBy(
        F.when(partition_dir == "", layout_error)
        .otherwise(partition_dir)
        .alias("folder")
    ).agg(
        F.first(partition_value).alias(partition_by),
        F.count("*").alias("files"),
        F.sum("length").alias("bytes"),
    )


def _repartition_by_plan(
    staged_df: DataFrame, partition_dir: Column, plan: dict[str, int]
) -> DataFrame:
    """Repartition to one task per output file, distributing each partition's rows evenly across its files."""
    offsets = accumulate(plan.values(), initial=0)
    file_ranges = F.lit(
        [[offset, count] for offset, count in zip(offsets, plan.values())]
    )
    file_range = F.map_from_arrays(F.lit(list(plan)), file_ranges)[partition_dir]
    round_robin_key = F.hash("_metadata.file_name") + F.col("_metadata.row_index")
    assigned_df = staged_df.withColumn(
        "_file", (file_range[0] + F.pmod(round_robin_key, file_range[1])).cast("int")
    )
    return assigned_df.repartitionById(sum(plan.values()), "_file").drop("_file")
