"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwarden.session import new_temp_path
from tickwarden.sources import files

# Intermediate arrays take tens of bytes per byte of text, so this determines Python worker memory usage.
BATCH_BYTES = 2 * 2**20

# The columns of an output batch in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[Any]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `func` once per partition, passing its batches in order.

    By default Spark sends batches of up to 64 MB, with several copies in both the JVM and Python. If the session has
    no explicit limit, it is set to `BATCH_BYTES`. The setting is not restored, as Spark reads it at execution time.
    """
    _ship_package(df.sparkSession)
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _as_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Call `func` on each batch produced by `iter_text_batches`."""
    return map_partitions(
        df,
        lambda batches: chain.from_iterable(map(func, iter_text_batches(batches))),
        schema,
    )


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `BATCH_BYTES` in their `text` column. Individual texts are never split."""
    for batch in batches:
        for chunk in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            yield batch[chunk]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group rows by the integer columns `keys` and call `func` on each group. The caller must bound group sizes.

    Unlike `applyInArrow`, this transfers many small groups in one batch. `func` must return NumPy or Arrow arrays.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            key_values = np.stack([batch[key].to_numpy() for key in keys])
            group_starts = [
                0,
                *(
                    np.flatnonzero(
                        (key_values[:, 1:] != key_values[:, :-1]).any(axis=0)
                    )
                    + 1
                ),
            ]
            if results := [
                func(batch[start:end]) for start, end in pairwise(group_starts)
            ]:
                yield [_concatenate(arrays) for arrays in zip(*results)]
            pending_group = batch[group_starts[-1] :]
        if pending_group is not None:
            yield func(pending_group)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding each slice's last element, is below `limit`."""
    chunk_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


def _as_array(column: Any, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _concatenate(arrays: Sequence[Any]) -> Any:
    return (
        pa.concat_arrays(arrays)
        if isinstance(arrays[0], pa.Array)
        else np.concatenate(arrays)
    )


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers once, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_temp_path(spark, 'code')}/{_ARCHIVE_NAME}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
