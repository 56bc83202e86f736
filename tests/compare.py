"""Helpers for comparing a DataFrame with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return conn


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(_normalize_value(column.to_pylist()) for column in table.columns))
    )


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return True, tuple(map(_sort_key, value))
    return value is not None, round(value, 6) if isinstance(value, float) else value


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as a sorted list of tuples, also converting structs to tuples."""
    return sorted(_to_tuples(df.toArrow()), key=_sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` equals `expected`, ignoring row order and comparing floats with tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{df.columns}: got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` has the columns and rows of `sql` run on `data_dir`; return the row count."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(df, _to_tuples(expected))
    return expected.num_rows
