"""What-if scenarios that recompute quotes under different assumptions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dueline.factory import load_factory
from dueline.functions.dates import date_literal, parse_today
from dueline.operators.copies import weighted_sum
from dueline.operators.loads import LOAD, bom_loads, direct_loads
from dueline.operators.queues import (
    MAX_LISTED_VARIANTS,
    QUEUED_COLUMNS,
    combine_as_variants,
    build_bom_queues,
    opening_minutes,
    queue_behind_backlog,
)
from dueline.operators.quoting import (
    BUFFERS,
    DAYS_LATE,
    bottleneck,
    get_item_buffers,
    lead_time_date,
    queue_date,
    quoted_lines,
)
from dueline.operators.relational import (
    with_columns,
    flag_matches,
    aggregate_for_join,
    aggregate_by,
)
from dueline.operators.routing import LINE
from dueline.sources.workspace import materialize, run_concurrently


def compare_load_modes(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Return the lines whose due date or bottleneck changes when allocations and components are included."""
    today = parse_today(today)
    factory = load_factory(spark, folder)
    loads_by_mode = {"direct": direct_loads(factory), "bom": bom_loads(factory)}
    mode_queues = run_concurrently(
        spark,
        *(
            partial(queue_behind_backlog, loads, factory)
            for loads in loads_by_mode.values()
        ),
    )
    pivot_exprs = {
        f"{mode}_{suffix}": f"max(IF(variant = '{mode}', {column}, NULL))"
        for mode in loads_by_mode
        for suffix, column in {
            "due_date": "due_date",
            "bottleneck": "ccr_code_with_max_fol",
        }.items()
    }
    comparison = aggregate_by(
        quoted_lines(combine_as_variants(dict(zip(loads_by_mode, mode_queues))), today),
        LINE,
        **pivot_exprs,
    ).selectExpr(
        *LINE,
        """CASE WHEN bom_bottleneck IS NULL THEN 'direct_only'
                WHEN direct_bottleneck IS NULL THEN 'bom_only'
                WHEN direct_due_date IS DISTINCT FROM bom_due_date THEN 'date'
                WHEN direct_bottleneck != bom_bottleneck THEN 'bottleneck' END AS change""",
        *("direct_due_date", "bom_due_date", "direct_bottleneck", "bom_bottleneck"),
        "datediff(bom_due_date, direct_due_date) AS shift_days",
    )
    return comparison.filter("change IS NOT NULL")


def simulate_bottleneck_relief(
    spark: SparkSession,
    folder: str,
    speed_percents: Sequence[int] = (100, 125, 200),
    resources: int = 3,
    today: date | str | None = None,
) -> DataFrame:
    """Compute lateness per plant with the busiest resources running at each given speed. Backlogs are not scaled."""
    factory = load_factory(spark, folder)
    loads = materialize(bom_loads(factory).select(*QUEUED_COLUMNS), "loads")
    resource_totals = aggregate_by(
        loads.filter(f"{LOAD} IS NOT NULL"), ["ccr_id"], minutes=weighted_sum(LOAD)
    )
    busiest_resources = resource_totals.orderBy(
        ["minutes", "ccr_id"], ascending=[False, True]
    ).take(resources)
    is_scaled = (
        " OR ".join(f"ccr_id = {resource.ccr_id}" for resource in busiest_resources)
        or "false"
    )
    speeds = tuple(f"{speed:d}" for speed in sorted(set(speed_percents)))
    speeds_expr = f"array({', '.join(speeds)})"
    # Queues of unscaled resources are identical at every speed, so compute them for the first speed only.
    queues = queue_behind_backlog(
        loads,
        factory,
        variants=f"IF({is_scaled}, {speeds_expr}, slice({speeds_expr}, 1, 1))",
        load=f"IF({is_scaled}, {LOAD} * (100 / variant), {LOAD})",
    )
    variant_rows = with_columns(
        queues.rows, variant=f"explode(IF({is_scaled}, array(variant), {speeds_expr}))"
    )
    queues = replace(
        queues,
        rows=variant_rows,
        closing=None,
        variants=speeds if len(speeds) <= MAX_LISTED_VARIANTS else (),
    )
    lines = with_columns(
        quoted_lines(queues, today), speed_percent="variant", late=DAYS_LATE
    )
    return aggregate_by(
        lines,
        ["speed_percent", "plant_code"],
        lines="count(*)",
        late_lines="count_if(late > 0)",
        days_late="sum(late)",
        latest_fol_duedate="max(fol_duedate)",
    )


def simulate_expedite_impact(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Return the lines whose due date changes if overdue rows move to the front of every queue."""
    today = parse_today(today)
    factory = load_factory(spark, folder)
    sequenced_orders = with_columns(
        factory["sequenced_orders"],
        is_overdue=f"coalesce(cr_duedate < {date_literal(today)}, false)",
    )
    queues = build_bom_queues(
        factory.replace(sequenced_orders=sequenced_orders),
        variants="array('old', 'new')",
        urgent="variant = 'new' AND is_overdue",
    )
    due_date_exprs = {
        f"{variant}_due_date": f"max(IF(variant = '{variant}', due_date, NULL))"
        for variant in ("old", "new")
    }
    changed_lines = aggregate_by(
        quoted_lines(queues, today), LINE, **due_date_exprs
    ).filter("old_due_date IS DISTINCT FROM new_due_date")
    shift_expr = "datediff(new_due_date, old_due_date) AS shift_days"
    flagged_lines = flag_matches(
        changed_lines, sequenced_orders.filter("is_overdue"), LINE, "expedited"
    )
    return flagged_lines.selectExpr(*LINE, "expedited", *due_date_exprs, shift_expr)


def estimate_enquiry_lead_times(
    spark: SparkSession,
    folder: str,
    quantity: float = 100,
    today: date | str | None = None,
) -> DataFrame:
    """Estimate, per item and plant, the due date of a new order appended to the current queues.

    The order is routed through every plant resource that its item can use. Enquiries add no load to the queues.
    """
    today = parse_today(today)
    factory = load_factory(spark, folder)
    max_queued_minutes = aggregate_by(
        build_bom_queues(factory).rows,
        ["ccr_id"],
        queued="max(greatest(first_fol, last_fol))",
    )
    resources = (
        opening_minutes(factory)
        .join(max_queued_minutes, "ccr_id", "left")
        .join(factory["master_plant"], "plant_id")
    )
    steps = with_columns(
        factory["map_ccr_itemtype"]
        .filter("touch_time_in_mins > 0")
        .join(resources, "ccr_id"),
        minutes=f"{float(quantity)}D / touch_time_in_mins",
    )
    # Items of the same type share the same steps, so aggregate by type before joining to items.
    type_maxima = aggregate_for_join(
        steps,
        ["plant_code", "item_type_id"],
        minutes="max(minutes)",
        residual_buffer="max(residual_buffer)",
        bottleneck=bottleneck("minutes + coalesce(queued, backlog_minutes)"),
    )
    item_types = factory.select(
        "master_item", "item_code AS item_id", "item_type_id"
    ).distinct()
    enquiries = aggregate_for_join(
        get_item_buffers(factory)
        .join(item_types, "item_id")
        .join(type_maxima, ["plant_code", "item_type_id"]),
        ["plant_code", "item_id"],
        max_orderload_on_ccr="max(minutes)",
        max_fol_on_ccr="max(bottleneck).fol",
        bottleneck_ccr_id="max(bottleneck).ccr_id",
        **{buffer: f"max({buffer})" for buffer in ("residual_buffer", *BUFFERS)},
    )
    return with_columns(
        enquiries, fol_duedate=queue_date(today), buffer_duedate=lead_time_date(today)
    ).selectExpr(
        "plant_code AS org_code",
        "item_id AS item_number",
        *("bottleneck_ccr_id", "fol_duedate", "buffer_duedate"),
        "greatest(fol_duedate, buffer_duedate) AS earliest_date",
    )
