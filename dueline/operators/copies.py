"""Represent duplicate rows as a single row with a count.

Duplicate keys multiply rows at every join in a run, and each order line gets the routes of all lines
in the same order, so an order with n lines has about n * n operations. Most of them are identical.
Operators therefore carry one row with a ``copies`` count and explode it only when an output needs
the individual rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dueline.factory import Factory
from dueline.operators.relational import with_columns, join_copartitioned, aggregate_by
from dueline.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 4_096
_CHUNK_STARTS = f"IF(copies <= {_COPIES_PER_CHUNK}, array(0L), sequence(0L, copies - 1, {_COPIES_PER_CHUNK}))"

# Rows with more copies than this are repartitioned across all tasks before being exploded.
_MAX_COPIES_WITHOUT_SHUFFLE = 16


def join_by_order(
    left: DataFrame, right: DataFrame, on: Sequence[str], factory: Factory, how: str
) -> DataFrame:
    """Join on a key that includes ``order_id``.

    Use a co-partitioned join if each order fits in one task, otherwise a shuffle join that can split an order.
    """
    return (
        join_copartitioned(left, right, on, "order_id", how)
        if factory.order_tasks
        else left.join(right, list(on), how)
    )


def join_with_copy_counts(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], factory: Factory, how: str
) -> DataFrame:
    """Join an order table, multiplying ``copies`` by its duplicate counts instead of emitting duplicate rows."""
    lookup_counts = aggregate_by(
        factory.by_order(lookup), lookup.columns, matches="count(*)"
    )
    joined = join_by_order(df, lookup_counts, on, factory, how)
    return with_columns(joined, copies="copies * coalesce(matches, 1)").drop("matches")


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode to one row per copy, numbered from 0 in ``copy_no``.

    All lines of an order share a partition, and before the explode there are too few for Spark to detect
    skew. Rows with many copies are therefore chunked and hash-partitioned first. The rest are not shuffled.
    """
    large_chunks = with_columns(
        df.filter(f"copies > {_MAX_COPIES_WITHOUT_SHUFFLE}"),
        first_copy=f"explode({_CHUNK_STARTS})",
    )
    small_chunks = with_columns(
        df.filter(f"copies <= {_MAX_COPIES_WITHOUT_SHUFFLE}"), first_copy="0L"
    )
    repartitioned = large_chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *large_chunks.columns
    )
    return _explode_chunks(small_chunks).unionByName(_explode_chunks(repartitioned))


def explode_copies_without_shuffle(df: DataFrame) -> DataFrame:
    """Explode like :func:`explode_copies` but without a shuffle, for copies caused only by duplicate master records."""
    return _explode_chunks(with_columns(df, first_copy=f"explode({_CHUNK_STARTS})"))


def _explode_chunks(chunks: DataFrame) -> DataFrame:
    copy_numbers = f"IF(copies = 1, array(0L), sequence(first_copy, least(first_copy + {_COPIES_PER_CHUNK}, copies) - 1))"
    return with_columns(chunks, copy_no=f"explode({copy_numbers})").drop(
        "first_copy", "copies"
    )


def weighted_sum(value: str) -> str:
    """Return a SQL aggregate that sums non-null values weighted by ``copies``, or 0 if there are none."""
    return f"coalesce(sum(({value}) * copies), 0D)"


def weighted_count_if(condition: str) -> str:
    """Return a SQL aggregate that counts rows matching the condition, weighted by ``copies``."""
    return f"sum(IF({condition}, copies, 0))"
