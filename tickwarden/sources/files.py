"""Filesystem operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work on any storage the session can read. They never touch table data.
"""

import uuid
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, resolved using the session's Hadoop configuration."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_data_files(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` directly contains any data files, ignoring hidden and metadata files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return any(
        status.isFile() and status.getPath().getName()[0] not in "._"
        for status in fs.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small payload to a new file. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class StagingFolder:
    """A uniquely named staging directory. This is the only kind of path that the library deletes."""

    SEAL = "_COMPLETE"

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self._spark = spark
        self._path = f"{parent_dir}/{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def seal(self) -> None:
        """Write the completion marker."""
        touch(self._spark, f"{self._path}/{self.SEAL}")

    def remove(self) -> None:
        """Delete the completion marker, then the directory, so a partially deleted directory never appears complete."""
        for path in (f"{self._path}/{self.SEAL}", self._path):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
