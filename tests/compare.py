"""Order-insensitive row comparison, with a tolerance for floating-point summation error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

import duckdb
from pyspark.sql import DataFrame

from dueline.sources.schemas import TABLES


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's raw factory tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to naive UTC."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns)]


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: Sequence) -> tuple:
    non_float_key = repr([0.0 if isinstance(value, float) else value for value in row])
    return non_float_key, [
        float(f"{value * math.pi:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    expected = connect(folder).sql(sql)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())
