"""Helpers for comparing a DataFrame with expected rows or with a DuckDB query over the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickwarden.sources import dataset


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in dataset.TABLE_SCHEMAS:
        path = Path(dataset.get_table_path(data_dir, name))
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, and NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    result = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows_equal(df, result.fetchall())


def _values_equal(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        both_nan = math.isnan(mine) and math.isnan(theirs)
        return both_nan or math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-11)
    return mine == theirs


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error can't change the row order."""
    non_floats = [
        (i, str(value))
        for i, value in enumerate(row)
        if not isinstance(value, float | None)
    ]
    floats = [
        (i, f"{value + 0.0:.7e}")
        for i, value in enumerate(row)
        if isinstance(value, float)
    ]
    return non_floats, floats
