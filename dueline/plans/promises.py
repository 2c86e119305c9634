"""Reports on promised due dates from a quoting run that uses the bill of materials (BOM)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dueline.factory import load_factory
from dueline.functions.dates import date_literal, parse_today, week_start
from dueline.operators.queues import build_bom_queues
from dueline.operators.quoting import quoted_lines
from dueline.operators.relational import (
    with_columns,
    aggregate_for_join,
    union_by_name,
    aggregate_by,
)
from dueline.operators.routing import LINE


def get_promised_lines(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Return one row per quoted order line, with its plant, bottleneck and dates."""
    return quoted_lines(build_bom_queues(load_factory(spark, folder)), today)


def count_due_date_drivers(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Count lines per plant by what determines their due date: requested date, queue or standard lead time."""
    today = parse_today(today)
    lines = with_columns(
        get_promised_lines(spark, folder, today),
        driver="""CASE WHEN due_date IS NULL THEN 'none'
                       WHEN due_date = cr_duedate THEN 'request'
                       WHEN due_date = fol_duedate THEN 'queue'
                       ELSE 'buffer' END""",
    )
    return aggregate_by(
        lines,
        ["plant_code", "driver"],
        lines="count(*)",
        share="count(*) / sum(count(*)) OVER (PARTITION BY plant_code)",
        avg_lead_days=f"avg(datediff(due_date, {date_literal(today)}))",
    )


def summarise_promise_lateness(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Summarise how often and by how much promised dates miss requested dates, per plant and requested week."""
    lines = get_promised_lines(spark, folder, today).filter("cr_duedate IS NOT NULL")
    lines = with_columns(
        lines,
        request_week=week_start("cr_duedate"),
        days_late="datediff(due_date, cr_duedate)",
    )
    # Compute the exact median from a histogram, whose size is bounded by the date range.
    histogram = aggregate_by(
        lines, ["plant_code", "request_week", "days_late"], frequency="count(*)"
    )
    return aggregate_by(
        histogram,
        ["plant_code", "request_week"],
        lines="sum(frequency)",
        late_lines="sum(IF(days_late > 0, frequency, 0))",
        on_time_share="sum(IF(days_late > 0, 0, frequency)) / sum(frequency)",
        median_days_late="percentile(nullif(days_late, 0), 0.5, frequency)",
        max_days_late="max(days_late)",
    )


def compute_order_promise_dates(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Return each order's ship-complete date and latest-due item. The date is null if any line has no due date."""
    factory = load_factory(spark, folder)
    order_lines = aggregate_for_join(
        factory["sequenced_orders"].dropna(subset=LINE), LINE
    )
    dated_lines = (
        quoted_lines(build_bom_queues(factory), today)
        .filter("due_date IS NOT NULL")
        .select(*LINE, "due_date")
    )
    orders = aggregate_for_join(
        union_by_name([order_lines, dated_lines]),
        ["order_id"],
        lines="count_if(due_date IS NULL)",
        dated_lines="count(due_date)",
        first_due_date="min(due_date)",
        last_due_date="max(due_date)",
        holding_item="min(IF(due_date IS NULL, NULL, struct(-unix_date(due_date) AS earliness, item_id))).item_id",
    )
    return with_columns(
        orders, ship_complete_date="IF(dated_lines = lines, last_due_date, NULL)"
    )


def rank_bottlenecks(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Rank each plant's resources by the number of lines they bottleneck, and report the resulting delay."""
    lines = get_promised_lines(spark, folder, today).selectExpr(
        "plant_code",
        "ccr_code_with_max_fol AS ccr_code",
        "greatest(datediff(fol_duedate, cr_duedate), 0) AS delay",
    )
    resources = aggregate_by(
        lines,
        ["plant_code", "ccr_code"],
        lines="count(*)",
        delayed_lines="count_if(delay > 0)",
        delay_days="sum(delay)",
    )
    return with_columns(
        resources,
        plant_rank="rank() OVER (PARTITION BY plant_code ORDER BY lines DESC)",
    )


def compute_daily_work_in_progress(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Count the lines released, in production and due per plant and day, assuming promised dates are met.

    A line is in production from its due date minus its production buffer (today at the earliest) until
    its due date. Counts are a running sum of release and due events, to avoid exploding each line by day.
    """
    today = parse_today(today)
    today_literal = date_literal(today)
    lines = get_promised_lines(spark, folder, today).filter(
        f"production_buffer >= 0 AND due_date >= {today_literal}"
    )
    days_in_production = (
        f"int(least(floor(production_buffer), datediff(due_date, {today_literal})))"
    )
    lines = with_columns(lines, release=f"date_sub(due_date, {days_in_production})")
    events = lines.selectExpr(
        "plant_code", "stack(2, release, 1, 0, due_date, 0, 1) AS (day, released, due)"
    )
    plant_window = "OVER (PARTITION BY plant_code ORDER BY day)"
    changes = with_columns(
        aggregate_by(
            events, ["plant_code", "day"], released="sum(released)", due="sum(due)"
        ),
        open_overnight=f"sum(released - due) {plant_window}",
        days_to_next=f"datediff(lead(day) {plant_window}, day)",
    )
    daily_counts = with_columns(
        changes,
        later="explode(sequence(0, IF(open_overnight > 0, days_to_next - 1, 0)))",
    )
    return daily_counts.selectExpr(
        "plant_code",
        "date_add(day, later) AS day",
        "open_overnight + IF(later = 0, due, 0) AS lines_in_production",
        "IF(later = 0, released, 0) AS lines_released",
        "IF(later = 0, due, 0) AS lines_due",
    )


def compute_weekly_component_demand(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Sum remaining component quantities by the week of each order's earliest due date (null week if undated)."""
    factory = load_factory(spark, folder)
    order_weeks = aggregate_for_join(
        quoted_lines(build_bom_queues(factory), today),
        ["order_id"],
        week_start=week_start("min(due_date)"),
    )
    return aggregate_by(
        factory["component_allocation"]
        .filter("item_code IS NOT NULL")
        .join(order_weeks, "order_id", "left"),
        ["plant_code", "item_code", "week_start"],
        quantity="coalesce(sum(order_remaining), 0D)",
        orders="count(DISTINCT order_id)",
    )
