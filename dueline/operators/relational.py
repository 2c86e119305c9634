"""Helpers for SQL column expressions, aggregations and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate_by(
    rows: DataFrame, key: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``key`` and compute the named SQL aggregates, or return the distinct keys if none are given."""
    if not aggregates:
        return rows.select(*key).distinct()
    return rows.groupBy(*key).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame | None:
    """Union DataFrames by column name, skipping ``None`` entries and filling missing columns with null."""
    non_null_dfs = [df for df in dfs if df is not None]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), non_null_dfs
        )
        if non_null_dfs
        else None
    )


def with_key_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``key_hash``. As the leading key column, it lets sorts compare numbers instead of codes with a common prefix."""
    return with_columns(rows, key_hash=f"xxhash64({', '.join(key)})")


def aggregate_for_join(
    rows: DataFrame, key: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Like :func:`aggregate_by`, for a result that will be joined on its key.

    Also grouping by a hash of the key forces a separate shuffle for the join. Without it,
    adaptive query execution could not split skewed partitions on the other side.
    """
    return aggregate_by(
        with_key_hash(rows, key), ["key_hash", *key], **aggregates
    ).drop("key_hash")


def flag_matches(
    rows: DataFrame, other_rows: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other_rows``. Null keys never match."""
    flagged_keys = aggregate_for_join(other_rows, key).selectExpr(
        "*", f"true AS {flag_column}"
    )
    return with_columns(
        rows.join(flagged_keys, list(key), "left"),
        **{flag_column: f"{flag_column} IS NOT NULL"},
    )


def join_copartitioned(
    rows: DataFrame,
    other_rows: DataFrame,
    key: Sequence[str],
    partition_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key`` without reshuffling inputs already partitioned by ``partition_column``.

    That column must be part of the key and have few rows per value. Spark shuffles by all
    equi-join columns, so the remaining key columns are compared with range predicates.
    """
    other_rows = other_rows.withColumnsRenamed({name: f"other_{name}" for name in key})
    range_predicates = (
        f"{name} >= other_{name} AND {name} <= other_{name}"
        for name in key
        if name != partition_column
    )
    join_condition = F.expr(
        " AND ".join(
            [f"{partition_column} = other_{partition_column}", *range_predicates]
        )
    )
    return rows.join(other_rows.hint("merge"), join_condition, how).drop(
        *(f"other_{name}" for name in key)
    )


def join_null_safe(
    rows: DataFrame, groups: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups`` on ``key`` using null-safe equality."""
    groups = groups.withColumnsRenamed({name: f"group_{name}" for name in key})
    join_condition = F.expr(" AND ".join(f"{name} <=> group_{name}" for name in key))
    return rows.join(groups, join_condition, how).drop(
        *(f"group_{name}" for name in key)
    )
