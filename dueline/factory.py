"""The ``Factory`` container, which holds the cleaned input tables for every calculation."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dueline.operators.cleaning import clean_table
from dueline.operators.relational import union_by_name, aggregate_by
from dueline.operators.sieve import BloomFilter
from dueline.sources.folders import read_tables
from dueline.sources.schemas import ORDER_TABLES, TABLES

# Both limits apply to the combined row count of all order tables.
ORDER_ROWS_PER_TASK = 400_000
MOST_ROWS_OF_GATHERED_ORDER = 20_000
_ROWS_PER_SAMPLE = 200


@dataclass(frozen=True)
class Factory:
    """Cleaned tables, keyed by name.

    Many unrelated factories can share the same DataFrames. ``scope`` then lists the columns that
    identify a factory, and every join and grouping key includes them. ``origin`` is the factory
    that this one was derived from.
    """

    tables: Mapping[str, DataFrame]
    scope: tuple[str, ...] = ()
    origin: Factory | None = field(default=None, compare=False, repr=False)

    @classmethod
    def from_raw(
        cls, tables: Mapping[str, DataFrame], scope: Sequence[str] = ()
    ) -> Factory:
        return cls(
            {name: clean_table(df, TABLES[name], scope) for name, df in tables.items()},
            tuple(scope),
        )

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def key(self, *columns: str) -> list[str]:
        """Build a join or grouping key from the scope columns followed by ``columns``."""
        return [*self.scope, *columns]

    def select(self, name: str, *columns: str) -> DataFrame:
        """Select the scope columns and ``columns`` from a table. Columns may be aliased with ``AS``."""
        return self.tables[name].selectExpr(*self.key(*columns))

    def replace(self, **tables: DataFrame) -> Factory:
        return Factory({**self.tables, **tables}, self.scope, self.origin or self)

    @cached_property
    def order_tasks(self) -> int | None:
        """The partition count for repartitioning by order, or ``None`` if that partitioning is unsuitable.

        It is unsuitable if an order is too large for one task, or if multiple factories use shuffle joins for
        their master data. Sizes are estimated from a sample, which affects partitioning but never results.
        """
        if self.origin:
            return self.origin.order_tasks
        order_ids_df = union_by_name(
            self[name].select("order_id")
            for name in ORDER_TABLES
            if name in self.tables
        )
        if self.scope or order_ids_df is None:
            return None
        sample_df = order_ids_df.sample(1 / _ROWS_PER_SAMPLE, seed=0).dropna()
        sizes_df = aggregate_by(
            sample_df, ["order_id"], size=f"count(*) * {_ROWS_PER_SAMPLE}"
        )
        total_rows, max_order_rows = aggregate_by(
            sizes_df,
            [],
            total="coalesce(sum(size), 0)",
            largest="coalesce(max(size), 0)",
        ).first()
        if max_order_rows > MOST_ROWS_OF_GATHERED_ORDER:
            return None
        return max(
            -(-total_rows // ORDER_ROWS_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )

    def by_order(self, df: DataFrame) -> DataFrame:
        """Repartition by ``order_id`` where suitable, so that per-order operations need no further shuffle."""
        return df.repartition(self.order_tasks, "order_id") if self.order_tasks else df

    def for_lines(self, sequenced_df: DataFrame) -> Factory:
        """Restrict the factory to these sequenced rows, Bloom-filtering the large tables on their orders and items.

        A batch of any size then costs a scan of those tables, but shuffles little more than its own rows.
        The few false positives that remain match none of the batch's lines.
        """
        order_key = self.key("order_id")
        item_key = self.key("item_code")
        order_filter = BloomFilter(sequenced_df, order_key)
        other_order_tables = (
            name
            for name in ORDER_TABLES
            if name in self.tables and name != "sequenced_orders"
        )
        filtered_tables = {
            name: order_filter.sift(self[name], order_key)
            for name in other_order_tables
        }
        used_items_df = sequenced_df.selectExpr(*self.key("item_id AS item_code"))
        if "component_allocation" in filtered_tables:
            used_items_df = used_items_df.union(
                filtered_tables["component_allocation"].select(*item_key)
            )
        item_filter = BloomFilter(used_items_df, item_key)
        for name, item_column in {
            "master_item": "item_code",
            "item_master_plant": "item_number",
        }.items():
            if name in self.tables:
                filtered_tables[name] = item_filter.sift(
                    self[name], self.key(item_column)
                )
        return Factory(
            {**self.tables, **filtered_tables, "sequenced_orders": sequenced_df},
            self.scope,
        )


def load_factory(
    spark: SparkSession,
    folder: str,
    table_names: Iterable[str] = TABLES,
    expected: Iterable[str] = (),
    with_extras: Collection[str] = (),
) -> Factory:
    """Read and clean the given tables from an input folder. See :func:`read_tables` for the options."""
    return Factory(
        read_tables(
            spark,
            folder,
            table_names,
            expected=expected,
            clean=True,
            with_extras=with_extras,
        )
    )
