"""Tests for idempotent table writes and recovery from interrupted writes."""

import pytest

from tests.builders import date_at, append_parquet_file, stopped_at, table
from tests.compare import assert_rows_equal
from tickwarden.sources import tables


def make_versioned_df(*rows):
    return table(
        "key string, version long, day date",
        *((key, version, date_at(day_offset)) for key, version, day_offset in rows),
    )


def stored(spark, table_dir):
    return tables.read(spark, str(table_dir), make_versioned_df().schema)


def upsert(table_dir, *rows):
    tables.upsert(make_versioned_df(*rows), str(table_dir), ["key"], "day", ["version"])


def list_data_files(table_dir):
    return set(table_dir.glob("day=*/*.parquet"))


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "table"


def test_append_new_inserts_only_missing_keys(spark, folder):
    assert tables.append_new(make_versioned_df(), str(folder), ["key"], "day") == 0
    assert not folder.exists()
    assert (
        tables.append_new(make_versioned_df(("a", 1, 0)), str(folder), ["key"], "day")
        == 1
    )
    assert (
        tables.append_new(
            make_versioned_df(("a", 2, 0), ("b", 1, 1)), str(folder), ["key"], "day"
        )
        == 1
    )
    files_before = list_data_files(folder)
    assert (
        tables.append_new(make_versioned_df(("b", 1, 1)), str(folder), ["key"], "day")
        == 0
    )
    assert list_data_files(folder) == files_before
    assert_rows_equal(
        stored(spark, folder), make_versioned_df(("a", 1, 0), ("b", 1, 1))
    )


def test_uncommitted_files_from_killed_write_are_ignored(spark, folder):
    # A killed process can't clean up, so the output of its completed tasks stays in Hadoop's _temporary directory.
    task_output_dir = (
        folder
        / "_temporary"
        / "0"
        / "task_202401080000_0001_m_000000"
        / f"day={date_at(0)}"
    )
    append_parquet_file(
        task_output_dir,
        make_versioned_df().drop("day").schema,
        {"key": "a", "version": 1},
    )
    tables.append_new(make_versioned_df(("a", 1, 0)), str(folder), ["key"], "day")
    assert_rows_equal(stored(spark, folder), make_versioned_df(("a", 1, 0)))


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, folder):
    upsert(folder, ("a", 1, 0), (None, 1, 0), ("b", 5, 1))
    unchanged_files = set(folder.glob(f"day={date_at(1)}/*.parquet"))
    upsert(folder, (None, 2, 0), ("b", 4, 1), ("c", 1, 1), ("d", 1, 2))
    assert_rows_equal(
        stored(spark, folder),
        make_versioned_df(
            ("a", 1, 0), (None, 2, 0), ("b", 5, 1), ("c", 1, 1), ("d", 1, 2)
        ),
    )
    assert unchanged_files and unchanged_files < list_data_files(folder)

    files_before = list_data_files(folder)
    upsert(folder, (None, 2, 0), ("b", 4, 1))
    upsert(folder)
    assert list_data_files(folder) == files_before
    assert not list(folder.glob("_staging/*"))


def test_partition_lost_in_interrupted_upsert_is_recovered_once(spark, folder):
    upsert(folder, ("a", 1, 0), ("b", 1, 0))
    with stopped_at(tables, "replace_partitions"):
        upsert(folder, ("a", 2, 0))
    # Simulate a crash after Spark deleted the old partition but before it moved the new one into place.
    for file in list_data_files(folder):
        file.unlink()
    upsert(folder, ("a", 3, 0))
    upsert(folder, ("c", 1, 0))
    assert_rows_equal(
        stored(spark, folder), make_versioned_df(("a", 3, 0), ("b", 1, 0), ("c", 1, 0))
    )


def test_recovery_ignores_partially_staged_rows(spark, folder):
    upsert(folder, ("a", 1, 0))
    with stopped_at(tables.files.StagingFolder, "seal"):
        upsert(folder, ("a", 2, 0))
    tables.recover_rewrite(spark, str(folder))
    assert_rows_equal(stored(spark, folder), make_versioned_df(("a", 1, 0)))


def test_drop_rows_can_empty_a_partition(spark, folder):
    upsert(folder, ("a", 1, 0), ("b", 1, 1), ("c", 1, 1))
    tables.drop_rows(
        make_versioned_df(("a", 1, 0), ("b", 1, 1)),
        str(folder),
        make_versioned_df().schema,
        ["key"],
        "day",
    )
    assert_rows_equal(stored(spark, folder), make_versioned_df(("c", 1, 1)))
