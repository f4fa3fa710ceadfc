"""Helpers for order-insensitive comparison of query results."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from chartline.sql import with_shared_ctes


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values_of(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).collect()
    values = [tuple(row) if len(columns) > 1 else row[0] for row in rows]
    return sorted(values, key=_sort_key)


def run_statement(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement that may reference the shared CTEs."""
    return run_statement(with_shared_ctes(statement), data_dir)


def assert_same_rows(
    actual: DataFrame | Sequence[dict], expected: Sequence[dict]
) -> None:
    """Assert that two results are equal, ignoring row order, column order and float rounding."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row == {
            name: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for name, value in expected_row.items()
        }
    assert len(actual) == len(expected)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return (1, [_sort_key(value[name]) for name in sorted(value)])
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (1, 0 if isinstance(value, float) else value)
