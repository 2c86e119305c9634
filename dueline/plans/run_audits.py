"""Audits of a quoting run: dropped lines, null queue values, and undercounted or overcounted load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dueline.factory import load_factory
from dueline.operators.copies import join_by_order, weighted_sum
from dueline.operators.loads import (
    COMPONENT_LOAD,
    COMPONENT_TOTAL_KEY,
    FINISHED_GOOD_LOAD,
    LOAD,
    get_allocated_lines,
    bom_loads,
    compute_component_load_totals,
    compute_finished_good_loads,
)
from dueline.operators.queues import build_bom_queues, queue_behind_backlog
from dueline.operators.quoting import quoted_lines
from dueline.operators.relational import (
    with_columns,
    flag_matches,
    aggregate_for_join,
    union_by_name,
    aggregate_by,
)
from dueline.operators.routing import LINE, with_routes
from dueline.sources.schemas import BOM_LOAD_TABLES, QUEUE_TABLES
from dueline.sources.workspace import resolve_output_folder, write_table

# Maps each exception reason to its SQL predicate, evaluated on sequenced rows with non-null order and item IDs.
_REASONS = {
    "no_route": "is_routed IS NULL",
    "unknown_item": "lacks_item",
    "no_touch_time": "lacks_touch_time",
    "null_load": "lacks_load",
    "null_queue": "lacks_fol",
    "no_bottleneck": "is_routed AND NOT quoted",
    "no_buffer": "lacks_buffer",
}


def quote_exceptions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
) -> DataFrame:
    """Write and return the sequenced rows that are dropped or quoted with incomplete data, one row per reason."""
    factory = load_factory(spark, folder)
    missing_data_checks = {
        "lacks_item": "item_code IS NULL",
        "lacks_touch_time": "coalesce(touch_time_in_mins, 0) = 0",
    }
    queues = queue_behind_backlog(
        with_columns(bom_loads(factory), **missing_data_checks),
        factory,
        keep=list(missing_data_checks),
    )
    row_flags = aggregate_by(
        queues.rows,
        ["row_no"],
        is_routed="any(true)",
        lacks_load=f"any({LOAD} IS NULL)",
        lacks_fol="any(last_fol IS NULL)",
        **{flag: f"any({flag})" for flag in missing_data_checks},
    )
    lines = quoted_lines(queues, today).select(*LINE, "lacks_buffer")
    flagged_rows = (
        factory["sequenced_orders"]
        .join(row_flags, "row_no", "left")
        .join(lines, LINE, "left")
    )
    reason_checks_sql = ", ".join(
        f"IF({predicate}, '{reason}', NULL)" for reason, predicate in _REASONS.items()
    )
    reasons_expr = f"IF(order_id IS NULL OR item_id IS NULL, array('null_key'), array({reason_checks_sql}))"
    report = with_columns(flagged_rows, quoted="lacks_buffer IS NOT NULL").selectExpr(
        "row_no", f"explode({reasons_expr}) AS reason", *LINE, "quoted"
    )
    return write_table(
        report.filter("reason IS NOT NULL"),
        f"{resolve_output_folder(spark, output)}/quote_exceptions",
    )


def report_queue_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each queue whose values become null, report the row responsible and count affected and unquoted lines."""
    queue_rows = build_bom_queues(
        load_factory(spark, folder, QUEUE_TABLES), keep=LINE
    ).rows
    # At the head of a queue, the first copy of a null load still gets the backlog as its queue value.
    null_fol_lines = aggregate_by(
        queue_rows.filter("last_fol IS NULL"),
        ["ccr_id", *LINE],
        first_row_no="min(row_no)",
        blank_rows="sum(IF(first_fol IS NULL, copies, copies - 1))",
    )
    breaks = aggregate_by(
        flag_matches(
            null_fol_lines, queue_rows.filter("first_fol IS NOT NULL"), LINE, "has_fol"
        ),
        ["ccr_id"],
        breaking="min(struct(first_row_no AS row_no, order_id, item_id))",
        blank_rows="sum(blank_rows)",
        affected_lines="count(item_id)",
        lost_lines="count_if(item_id IS NOT NULL AND NOT has_fol)",
    )
    return breaks.join(
        aggregate_by(queue_rows, ["ccr_id"], length="sum(copies)"), "ccr_id"
    ).selectExpr(
        "ccr_id",
        "length - blank_rows + 1 AS position",
        "breaking.*",
        "IF(length = blank_rows, 'no_backlog', 'null_load') AS cause",
        *("blank_rows", "affected_lines", "lost_lines"),
    )


def audit_load_distortion(spark: SparkSession, folder: str) -> DataFrame:
    """Report dropped and double-counted component minutes, and minutes from sibling routes, per resource code."""
    factory = load_factory(spark, folder, BOM_LOAD_TABLES)
    routed_lines = with_routes(get_allocated_lines(factory), factory)
    join_keys = [*LINE, "route_id"]
    line_routes = with_columns(
        aggregate_for_join(factory.by_order(factory["order_data"]), join_keys),
        is_own="true",
    )
    loads = compute_finished_good_loads(
        join_by_order(routed_lines, line_routes, join_keys, factory, "left"), factory
    )
    loads = with_columns(
        loads, on_sibling_route=f"IF(is_own, 0D, {FINISHED_GOOD_LOAD})"
    )
    order_totals = aggregate_by(
        union_by_name([loads, compute_component_load_totals(factory)]).filter(
            "ccr_code IS NOT NULL"
        ),
        COMPONENT_TOTAL_KEY,
        minutes=f"coalesce(sum({COMPONENT_LOAD}), 0D)",
        times_counted="coalesce(sum(copies), 0)",
        sibling_minutes=weighted_sum("on_sibling_route"),
    )
    return aggregate_by(
        order_totals,
        ["ccr_code"],
        component_minutes="sum(minutes)",
        lost_minutes="sum(IF(times_counted = 0, minutes, 0D))",
        repeated_minutes="sum(IF(times_counted > 1, minutes * (times_counted - 1), 0D))",
        sibling_minutes="sum(sibling_minutes)",
    )
