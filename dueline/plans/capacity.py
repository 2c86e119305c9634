"""Capacity reports that compare bill of materials (BOM) load with resource capacity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dueline.factory import load_factory
from dueline.functions.dates import (
    MINUTES_PER_DAY,
    date_literal,
    add_days,
    to_utc_date,
    week_start,
    floor_days,
)
from dueline.operators.copies import weighted_count_if, weighted_sum
from dueline.operators.loads import COMPONENT_LOAD, FINISHED_GOOD_LOAD, LOAD, bom_loads
from dueline.operators.queues import build_bom_queues, opening_minutes
from dueline.operators.relational import with_columns, aggregate_by
from dueline.operators.routing import LINE
from dueline.operators.slices import over_preceding_rows
from dueline.sources.csv_tables import needs_compression, write_csv
from dueline.sources.schemas import BOM_LOAD_TABLES, QUEUE_TABLES
from dueline.sources.workspace import materialize, resolve_output_folder


def resource_capacity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days each resource needs to clear its backlog and new load, and whether that exceeds its horizon."""
    factory = load_factory(spark, folder, QUEUE_TABLES)
    load_aggs = {
        "load_rows": "sum(copies)",
        "unknown_rows": weighted_count_if(f"{LOAD} IS NULL"),
        "load_minutes": weighted_sum(LOAD),
    }
    load_totals = aggregate_by(bom_loads(factory), ["ccr_id"], **load_aggs)
    resources = with_columns(
        opening_minutes(factory)
        .join(load_totals, "ccr_id", "left")
        .fillna(0, list(load_aggs)),
        days_to_clear="IF(capacity_per_day > 0, try_divide(backlog_minutes + load_minutes, capacity_per_day), NULL)",
    )
    over_horizon_expr = "days_to_clear > fol_horizon AS over_horizon"
    return resources.selectExpr(
        "ccr_id",
        "ccr_code",
        *load_aggs,
        "backlog_minutes",
        "days_to_clear",
        over_horizon_expr,
    )


def weekly_capacity_plan(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Compare each resource's cumulative requested load with its capacity from today to the end of each week.

    Overdue and undated lines are treated as due today.
    """
    factory = load_factory(spark, folder, BOM_LOAD_TABLES)
    today_expr = date_literal(today)
    orders_with_week = with_columns(
        factory["sequenced_orders"],
        week_start=week_start(f"greatest(cr_duedate, {today_expr})"),
    )
    loads = bom_loads(factory.replace(sequenced_orders=orders_with_week)).filter(
        f"{LOAD} IS NOT NULL"
    )
    weekly_loads = with_columns(
        aggregate_by(
            loads,
            ["ccr_id", "week_start", "capacity_per_day"],
            load_minutes=weighted_sum(LOAD),
        ),
        cumulative_minutes="sum(load_minutes) OVER (PARTITION BY ccr_id ORDER BY week_start)",
        available_minutes=f"capacity_per_day * (datediff(week_start, {today_expr}) + 7)",
    )
    shortfall_expr = "IF(available_minutes IS NULL, NULL, greatest(cumulative_minutes - available_minutes, 0D))"
    return with_columns(weekly_loads, shortfall_minutes=shortfall_expr).drop(
        "capacity_per_day"
    )


def build_resource_dispatch_lists(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
) -> DataFrame:
    """Return each resource's sequenced rows in queue order, with the date the queue reaches each row.

    Also writes one folder of CSV part files per resource under ``dispatch_lists``, ordered by file name.
    """
    factory = load_factory(spark, folder, QUEUE_TABLES)
    partition_keys = ["slice", "ccr_id"]
    # Repartition once so that the aggregation and the row_number window share a single shuffle.
    jobs = aggregate_by(
        build_bom_queues(factory, keep=LINE)
        .rows.filter("first_fol IS NOT NULL")
        .repartition(*partition_keys),
        [*partition_keys, "row_no", *LINE],
        load_minutes=weighted_sum(LOAD),
        days_ahead=f"max(greatest(first_fol, last_fol)) / {MINUTES_PER_DAY}",
    )
    jobs = materialize(
        with_columns(
            jobs, place="row_number() OVER (PARTITION BY slice, ccr_id ORDER BY row_no)"
        ),
        "dispatch",
    )
    offsets = aggregate_by(
        jobs,
        partition_keys,
        jobs_ahead=f"coalesce(sum(count(*)) {over_preceding_rows(['ccr_id'], ['slice'])}, 0)",
    )
    jobs_with_offsets = jobs.join(materialize(offsets, "carried"), partition_keys)
    dispatch_lists = jobs_with_offsets.join(
        factory.select("master_ccr", "ccr_id", "schedule_horizon"), "ccr_id"
    ).selectExpr(
        "ccr_id",
        "row_no",
        "jobs_ahead + place AS position",
        *LINE,
        "load_minutes",
        f"{add_days(date_literal(today), 'days_ahead')} AS planned_date",
        f"{floor_days('days_ahead')} < schedule_horizon AS in_schedule_horizon",
    )
    path = f"{resolve_output_folder(spark, output)}/dispatch_lists"
    write_csv(
        dispatch_lists.orderBy("ccr_id", "position"),
        path,
        "ccr_id",
        compress=needs_compression(factory.tables.values()),
    )
    return dispatch_lists


def compute_load_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up finished-good and component minutes by resource plant, department and group, with subtotals."""
    factory = load_factory(spark, folder, BOM_LOAD_TABLES)
    rollup_keys = ["plant_id", "dept_id", "ccr_group_id"]
    loads = (
        bom_loads(factory)
        .drop("plant_id")
        .join(factory.select("master_ccr", "ccr_id", *rollup_keys), "ccr_id")
    )
    totals = loads.rollup(*rollup_keys).agg(
        expr(
            "get(array('group', 'dept', 'plant', 'total'), bit_count(grouping_id())) AS level"
        ),
        expr(f"{weighted_sum(FINISHED_GOOD_LOAD)} AS fg_minutes"),
        expr(f"{weighted_sum(COMPONENT_LOAD)} AS sfg_minutes"),
        expr("count(DISTINCT order_id) AS orders"),
    )
    return totals.select("level", *rollup_keys, "fg_minutes", "sfg_minutes", "orders")


def get_top_orders_per_resource(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` orders by load for each resource, with their share of its total load.

    Spark applies the rank limit in each task before the shuffle, so a busy resource does not cause skew.
    """
    loads = bom_loads(load_factory(spark, folder, BOM_LOAD_TABLES)).filter(
        f"{LOAD} IS NOT NULL"
    )
    order_loads = aggregate_by(
        loads, ["ccr_id", "order_id"], load_minutes=weighted_sum(LOAD)
    )
    rank_window = (
        "OVER (PARTITION BY ccr_id ORDER BY round(load_minutes, 6) DESC, order_id)"
    )
    top_orders = with_columns(
        order_loads, load_rank=f"row_number() {rank_window}"
    ).filter(f"load_rank <= {top_n:d}")
    resource_totals = aggregate_by(
        order_loads, ["ccr_id"], resource_minutes="sum(load_minutes)"
    )
    share_expr = "try_divide(load_minutes, resource_minutes) AS share"
    return top_orders.join(resource_totals, "ccr_id").selectExpr(
        "ccr_id", "load_rank", "order_id", "load_minutes", share_expr
    )


def compute_daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each resource's backlog for every day on which load was entered.

    The backlog drops by one day of work per day, floored at zero. This recurrence has a closed form:
    compute the unclamped running balance, then add back the largest deficit to date, which is idle
    time that cannot be carried forward.
    """
    factory = load_factory(spark, folder, QUEUE_TABLES)
    dated_orders = with_columns(
        factory["sequenced_orders"].filter("entry_timestamp IS NOT NULL"),
        day=to_utc_date("entry_timestamp"),
    )
    loads = bom_loads(factory.replace(sequenced_orders=dated_orders)).filter(
        f"{LOAD} IS NOT NULL"
    )
    daily_loads = aggregate_by(
        loads, ["ccr_id", "day"], added_minutes=weighted_sum(LOAD)
    )
    running_window = "OVER (PARTITION BY ccr_id ORDER BY day)"
    daily_loads = with_columns(
        daily_loads.join(
            opening_minutes(factory).select("ccr_id", "backlog_minutes"), "ccr_id"
        ),
        elapsed=f"datediff(day, min(day) {running_window})",
        added_before=f"coalesce(sum(added_minutes) {over_preceding_rows(['ccr_id'], ['day'])}, 0D)",
    )
    daily_loads = with_columns(
        daily_loads,
        balance=f"backlog_minutes + added_before - elapsed * {MINUTES_PER_DAY}D",
    )
    daily_loads = with_columns(
        daily_loads,
        opening_minutes=f"balance - least(min(IF(elapsed > 0, balance, NULL)) {running_window}, 0D)",
    )
    closing_expr = "opening_minutes + added_minutes AS closing_minutes"
    return daily_loads.selectExpr(
        "ccr_id", "day", "opening_minutes", "added_minutes", closing_expr
    )
