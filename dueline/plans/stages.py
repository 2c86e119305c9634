"""Entry points that return each stage of a quoting run as a separate DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dueline.factory import load_factory
from dueline.functions.dates import MINUTES_PER_DAY
from dueline.operators import loads, quoting, routing
from dueline.operators.copies import explode_copies
from dueline.operators.inference import clean_by_inference
from dueline.operators.loads import COMPONENT_LOAD, FINISHED_GOOD_LOAD, LOAD
from dueline.operators.queues import (
    build_bom_queues,
    queue_behind_backlog,
    explode_queue_copies,
)
from dueline.operators.quoting import BUFFERS, LINE_MAXIMA
from dueline.operators.relational import with_columns
from dueline.operators.routing import LINE, RESOURCE_ATTRIBUTES
from dueline.sources.folders import read_undeclared_table
from dueline.sources.schemas import (
    BOM_LOAD_TABLES,
    OPERATION_TABLES,
    QUEUE_TABLES,
    ROUTE_TABLES,
    TOUCH_TIME_TABLES,
)

SEQUENCED_COLUMNS = (
    "row_no",
    *LINE,
    "cr_duedate",
    "seq",
    "plant_id",
    "entry_timestamp",
)
TOUCH_TIME_COLUMNS = (
    "item_code",
    "ccr_code",
    "ccr_name",
    "ccr_id",
    "touch_time_in_mins",
    *RESOURCE_ATTRIBUTES,
)
ROUTE_COLUMNS = (*LINE, "ccr_code", "route_id", "ccr_id")
STEP_COLUMNS = ("row_no", *LINE, "route_id", "ccr_id", "ccr_code")
OPERATION_COLUMNS = (
    "row_no",
    *LINE,
    "cr_duedate",
    "seq",
    "route_id",
    "ccr_id",
    "ccr_code",
    "residual_buffer",
    "item_code",
    "item_type_id",
    "touch_time_in_mins",
    "plant_code",
)
DIRECT_LOAD_COLUMNS = (
    *STEP_COLUMNS,
    "plant_code",
    "touch_time_in_mins",
    "pending_ccr_qty",
    LOAD,
)
BOM_LOAD_COLUMNS = (
    *STEP_COLUMNS,
    "plant_code",
    "order_remaining",
    FINISHED_GOOD_LOAD,
    COMPONENT_LOAD,
    LOAD,
)
COMPONENT_COLUMNS = (
    "order_id",
    "item_code",
    "plant_code",
    "parent_code",
    "order_remaining",
    "ccr_id",
    "ccr_code",
    "touch_time_in_mins",
    "orderload_sfg",
)

_COMPONENT_TABLES = ("component_allocation", *TOUCH_TIME_TABLES)


def clean_sequenced_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return sequenced orders with strings trimmed, missing-value markers set to null and day-first dates parsed."""
    return load_factory(spark, folder, ["sequenced_orders"]).select(
        "sequenced_orders", *SEQUENCED_COLUMNS
    )


def clean_undeclared_table(
    spark: SparkSession, folder: str, stem: str = "sequenced_orders"
) -> DataFrame:
    """Read any table from an input folder and clean all of its columns using inferred types."""
    return clean_by_inference(read_undeclared_table(spark, folder, stem))


def item_touch_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resources that each item can use, with touch times and resource attributes."""
    return routing.get_item_touch_times(
        load_factory(spark, folder, TOUCH_TIME_TABLES)
    ).select(*TOUCH_TIME_COLUMNS)


def order_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per open order line and route step. Duplicate lines and steps are preserved."""
    return routing.get_order_routes(load_factory(spark, folder, ROUTE_TABLES)).select(
        *ROUTE_COLUMNS
    )


def order_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Join each sequenced row to every step of its order's routes, adding item type, touch time and plant."""
    return explode_copies(
        routing.order_operations(load_factory(spark, folder, OPERATION_TABLES))
    ).select(*OPERATION_COLUMNS)


def order_load_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each operation's load in minutes from its line's pending quantity."""
    return explode_copies(
        loads.direct_loads(load_factory(spark, folder, OPERATION_TABLES))
    ).select(*DIRECT_LOAD_COLUMNS)


def component_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each component batch's load in minutes on every resource that its item type can use."""
    return loads.compute_component_loads(
        load_factory(spark, folder, _COMPONENT_TABLES)
    ).select(*COMPONENT_COLUMNS)


def component_load_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum component load minutes by order, resource code and plant."""
    return loads.compute_component_load_totals(
        load_factory(spark, folder, _COMPONENT_TABLES)
    )


def order_load_bom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each operation's combined finished-good and component load in minutes, per allocation batch."""
    return explode_copies(
        loads.bom_loads(load_factory(spark, folder, BOM_LOAD_TABLES))
    ).select(*BOM_LOAD_COLUMNS)


def list_queued_loads(queued_loads: DataFrame) -> DataFrame:
    """Explode queued loads into one row per copy, each with its own queue value and its line's maxima."""
    # Exploding reads the rows twice. The two reads reuse a shuffle only if they select the same columns.
    projected_loads = queued_loads.select(
        *STEP_COLUMNS, LOAD, "copies", "first_fol", "fol_per_copy", *LINE_MAXIMA
    )
    return explode_queue_copies(projected_loads).select(
        *STEP_COLUMNS, LOAD, "fol_on_ccr", *LINE_MAXIMA
    )


def front_of_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each allocation-based load with the cumulative work queued on its resource and its line's bottleneck."""
    return list_queued_loads(
        quoting.with_line_maxima(
            build_bom_queues(load_factory(spark, folder, QUEUE_TABLES), keep=LINE)
        )
    )


def front_of_load_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`front_of_load`, but with loads computed from pending quantities (the default load mode)."""
    factory = load_factory(spark, folder, [*OPERATION_TABLES, "fol_data"])
    queues = queue_behind_backlog(loads.direct_loads(factory), factory, keep=LINE)
    return list_queued_loads(quoting.with_line_maxima(queues))


def explain_queue_dates(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Break down each line's queue date into waiting days, load days and residual buffer days.

    Return one row per quoted line and distinct buffer pair. The queue date is today plus these durations plus one day.
    """
    return quoting.dated_lines(
        build_bom_queues(load_factory(spark, folder)), today
    ).selectExpr(
        *(*LINE, "plant_code", "ccr_code_with_max_fol", *BUFFERS),
        f"max_fol_on_ccr / {MINUTES_PER_DAY} AS waiting_days",
        f"max_orderload_on_ccr / {MINUTES_PER_DAY} AS load_days",
        "residual_buffer * production_buffer AS residual_days",
        "fol_duedate",
    )


def compute_buffer_due_dates(
    spark: SparkSession, folder: str, today: date | str | None = None
) -> DataFrame:
    """Compute the standard lead-time date of every sequenced row, routed or not, and flag feasible requested dates."""
    factory = load_factory(
        spark, folder, ["sequenced_orders", "master_plant", "item_master_plant"]
    )
    lines = routing.get_sequenced_lines(factory).join(
        quoting.get_item_buffers(factory), ["plant_code", "item_id"], "left"
    )
    dated_lines = with_columns(lines, buffer_duedate=quoting.lead_time_date(today))
    feasible_expr = "buffer_duedate <= cr_duedate AS request_feasible"
    return dated_lines.selectExpr(
        "row_no",
        *LINE,
        "plant_code",
        "cr_duedate",
        *BUFFERS,
        "buffer_duedate",
        feasible_expr,
    )
