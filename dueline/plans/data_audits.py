"""Data quality audits that find problems in the input tables before they affect quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dueline.factory import load_factory
from dueline.operators.cleaning import clean_table
from dueline.operators.relational import (
    with_columns,
    flag_matches,
    union_by_name,
    aggregate_by,
)
from dueline.operators.routing import LINE, order_operations
from dueline.operators.slices import with_slices, with_preceding_totals
from dueline.sources.folders import read_tables
from dueline.sources.schemas import OPERATION_TABLES, TABLES, Table
from dueline.sources.workspace import run_concurrently

# Keys that the pipeline assumes are unique. Uniqueness is not enforced, and duplicates cause join fan-out.
ASSUMED_KEYS = {
    "master_item": ["item_code"],
    "master_ccr": ["ccr_code"],
    "map_ccr_itemtype": ["item_type_id", "ccr_id"],
    "fol_data": ["ccr_id"],
    "item_master_plant": ["org_code", "item_number"],
    "order_data": LINE,
    "sequenced_orders": LINE,
    "order_allocation": ["order_id", "item_code", "plant_code"],
}

# Maps each master column to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "master_item.item_code": (
        "sequenced_orders.item_id",
        "order_data.item_id",
        "order_allocation.item_code",
        "component_allocation.item_code",
        "item_master_plant.item_number",
    ),
    "master_ccr.ccr_id": (
        "route_details.ccr_id",
        "map_ccr_itemtype.ccr_id",
        "fol_data.ccr_id",
    ),
    "master_plant.plant_id": ("sequenced_orders.plant_id",),
    "master_plant.plant_code": (
        "order_allocation.plant_code",
        "component_allocation.plant_code",
    ),
    "route_details.route_id": ("order_data.route_id",),
    "order_data.order_id": (
        "sequenced_orders.order_id",
        "order_allocation.order_id",
        "component_allocation.order_id",
    ),
}

# Projects each data type onto a common schema for unpivoting. Equality is preserved in any time zone.
_COMPARABLE_EXPRS = {
    "string": "{0} AS text, NULL AS whole, NULL AS fraction",
    "int": "NULL AS text, bigint({0}) AS whole, NULL AS fraction",
    "bigint": "NULL AS text, {0} AS whole, NULL AS fraction",
    "date": "NULL AS text, bigint(unix_date({0})) AS whole, NULL AS fraction",
    "timestamp": "NULL AS text, unix_micros({0}) AS whole, NULL AS fraction",
    "double": "NULL AS text, NULL AS whole, {0} AS fraction",
}


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts before and after cleaning, and the exact distinct count, for every input column."""
    raw_tables = read_tables(spark, folder, TABLES)
    columns = [
        (table.name, name, len(table.types))
        for table in TABLES.values()
        for name in table.types
    ]
    column_ids = {
        (table, name): column_id for column_id, (table, name, _) in enumerate(columns)
    }

    def unpivot_table(table: Table) -> DataFrame:
        cleaned = clean_table(
            raw_tables[table.name],
            table,
            [f"{name} IS NULL AS raw_null_{name}" for name in table.types],
        )
        struct_exprs = (
            f"""struct({column_ids[table.name, name]} AS column_id, raw_null_{name} AS raw_null,
                       {_COMPARABLE_EXPRS[data_type].format(name)})"""
            for name, data_type in table.types.items()
        )
        return cleaned.selectExpr(f"inline(array({', '.join(struct_exprs)}))")

    value_counts = aggregate_by(
        union_by_name(map(unpivot_table, TABLES.values())),
        ["column_id", "text", "whole", "fraction"],
        cells="count(*)",
        raw_nulls="count_if(raw_null)",
    )
    column_stats = aggregate_by(
        with_columns(
            value_counts, is_null="text IS NULL AND whole IS NULL AND fraction IS NULL"
        ),
        ["column_id"],
        row_count="sum(cells)",
        raw_nulls="sum(raw_nulls)",
        clean_nulls="sum(IF(is_null, cells, 0))",
        distinct_values="count_if(NOT is_null)",
    )
    values_sql = ", ".join(
        str((column_id, *column)) for column_id, column in enumerate(columns)
    )
    declared_columns = spark.sql(
        f"VALUES {values_sql} AS declared (column_id, table_name, column_name, column_count)"
    )
    return (
        declared_columns.join(column_stats, "column_id", "left")
        .fillna(0)
        .select(
            "table_name",
            "column_name",
            "row_count",
            "column_count",
            "raw_nulls",
            "clean_nulls",
            "distinct_values",
        )
    )


def audit_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys. ``variants`` is 1 for exact duplicates and greater than 1 for conflicting rows."""
    factory = load_factory(spark, folder, ASSUMED_KEYS)

    def count_row_occurrences(table_name: str, key_columns: list[str]) -> DataFrame:
        df = factory[table_name].drop("row_no").dropna(subset=key_columns)
        padded_keys = [*(f"string({column})" for column in key_columns), "''", "''"]
        key_exprs = (
            f"{expr} AS key_{index}" for index, expr in enumerate(padded_keys[:3], 1)
        )
        return aggregate_by(df, df.columns, copies="count(*)").selectExpr(
            f"'{table_name}' AS table_name", *key_exprs, "copies"
        )

    distinct_rows = union_by_name(
        count_row_occurrences(table_name, key_columns)
        for table_name, key_columns in ASSUMED_KEYS.items()
    )
    group_keys = ["table_name", "key_1", "key_2", "key_3"]
    return aggregate_by(
        distinct_rows, group_keys, row_count="sum(copies)", variants="count(*)"
    ).filter("row_count > 1")


def audit_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values that are missing from their master tables, scanning each table once."""
    factory = load_factory(spark, folder)
    stack_args_by_table = {name: [] for name in TABLES}
    for domain, (master_key, foreign_keys) in enumerate(FOREIGN_KEYS.items()):
        for qualified_column in (master_key, *foreign_keys):
            table, column = qualified_column.split(".")
            stack_args_by_table[table].append(
                f"{domain}, {qualified_column == master_key}, '{column}', string({column})"
            )
    stack_aliases = "domain, is_master, column_name, missing_value"
    key_values = union_by_name(
        factory.select(
            table,
            f"'{table}' AS table_name",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({stack_aliases})",
        )
        for table, stack_args in stack_args_by_table.items()
    )
    key_counts = aggregate_by(
        key_values.filter("missing_value IS NOT NULL"),
        key_values.columns,
        row_count="count(*)",
    )
    flagged_keys = with_columns(
        key_counts,
        is_known="any(is_master) OVER (PARTITION BY hash(missing_value), domain, missing_value)",
    )
    return flagged_keys.filter("NOT is_known").select(
        "table_name", "column_name", "missing_value", "row_count"
    )


def find_touch_time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, null or zero touch times that affect open orders, and report the impact of each."""
    factory = load_factory(spark, folder, OPERATION_TABLES)
    key_columns = ["item_type_id", "ccr_id"]
    gaps = aggregate_by(
        order_operations(factory).filter(
            "item_type_id IS NOT NULL AND coalesce(touch_time_in_mins, 0) = 0"
        ),
        key_columns,
        is_zero="any(touch_time_in_mins IS NOT NULL)",
        operations="sum(copies)",
        orders="count(DISTINCT order_id)",
        items="count(DISTINCT item_id)",
        first_row_no="min(row_no)",
        earliest_request="min(cr_duedate)",
    )
    return flag_matches(
        gaps, factory["map_ccr_itemtype"], key_columns, "is_listed"
    ).selectExpr(
        *key_columns,
        "CASE WHEN NOT is_listed THEN 'absent' WHEN is_zero THEN 'zero' ELSE 'blank' END AS gap",
        *("operations", "orders", "items", "first_row_no", "earliest_request"),
    )


def find_sequence_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that the planner ranked ahead of an earlier row in the same plant. The queue ignores that rank."""
    orders = load_factory(spark, folder, ["sequenced_orders"])[
        "sequenced_orders"
    ].filter("seq IS NOT NULL")

    def count_preceding_rows(
        order_by: list[str], count_column: str, **max_exprs: str
    ) -> DataFrame:
        sliced = with_slices(orders, order_by)
        return with_preceding_totals(
            sliced, ["plant_id"], order_by, {count_column: "1"}, max_exprs
        )

    file_ranks, plan_ranks = run_concurrently(
        spark,
        lambda: count_preceding_rows(
            ["row_no"], "ahead_in_file", highest_seq_ahead="seq"
        ),
        lambda: count_preceding_rows(["seq", "row_no"], "ahead_in_plan").select(
            "row_no", "ahead_in_plan"
        ),
    )
    conflicts = file_ranks.filter("seq < highest_seq_ahead").join(plan_ranks, "row_no")
    rank_exprs = ("ahead_in_file + 1 AS file_rank", "ahead_in_plan + 1 AS seq_rank")
    return conflicts.selectExpr(
        "row_no", "plant_id", *LINE, "seq", *rank_exprs, "highest_seq_ahead"
    )


def reconcile_allocations(
    spark: SparkSession, folder: str, tolerance: float = 1e-6
) -> DataFrame:
    """Find lines whose pending quantity differs from their allocation batches, making the two load modes disagree."""
    factory = load_factory(spark, folder, ["order_data", "order_allocation"])
    pending = factory.select(
        "order_data", *LINE, "pending_ccr_qty", "false AS is_batch"
    )
    batches = with_columns(
        factory["order_allocation"], item_id="item_code", is_batch="true"
    )
    line_totals = aggregate_by(
        union_by_name([pending, batches]).dropna(subset=LINE),
        LINE,
        pending_qty="sum(pending_ccr_qty)",
        remaining_qty="sum(order_remaining)",
        batches="count_if(is_batch)",
        is_ordered="any(NOT is_batch)",
    )
    status_expr = f"""CASE WHEN batches = 0 THEN 'no_allocation'
                      WHEN NOT is_ordered THEN 'no_order'
                      WHEN pending_qty IS NULL OR remaining_qty IS NULL THEN 'unknown_qty'
                      WHEN remaining_qty - pending_qty > {tolerance} THEN 'over'
                      WHEN pending_qty - remaining_qty > {tolerance} THEN 'under' END"""
    return (
        with_columns(line_totals, status=status_expr)
        .filter("status IS NOT NULL")
        .drop("is_ordered")
    )
