"""Rebuild the opening backlog from work that is already on the shop floor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dueline.factory import load_factory
from dueline.functions.dates import MINUTES_PER_DAY
from dueline.operators.relational import with_columns, aggregate_for_join, aggregate_by
from dueline.operators.routing import LINE, expand_to_operations, with_item_types
from dueline.sources.csv_tables import write_csv
from dueline.sources.schemas import ROUTE_TABLES, TABLES, TOUCH_TIME_TABLES
from dueline.sources.workspace import materialize, resolve_output_folder

TOLERANCE_DAYS = 1e-6


def backlog_from_open_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare each resource's stated backlog with its days of work from open lines never submitted for quoting.

    A line adds load only to its own route. Lines with a load that cannot be computed are counted as
    ``unknown_lines``. The rebuilt backlog is written to ``FOL_Data.csv``, which can be reused as input.
    """
    factory = load_factory(
        spark,
        folder,
        ["sequenced_orders", "fol_data", *ROUTE_TABLES, *TOUCH_TIME_TABLES],
    )
    open_lines = factory.select(
        "order_data", *LINE, "route_id", "pending_ccr_qty"
    ).dropna(subset=LINE)
    unsequenced_lines = open_lines.join(
        aggregate_for_join(factory["sequenced_orders"], LINE), LINE, "left_anti"
    )
    operations = expand_to_operations(
        with_item_types(unsequenced_lines, factory), factory
    )
    operations = with_columns(
        operations, minutes="try_divide(pending_ccr_qty, touch_time_in_mins)"
    )
    workload = aggregate_by(
        aggregate_by(
            operations,
            ["ccr_id", *LINE],
            minutes="sum(minutes)",
            is_unknown="any(minutes IS NULL)",
        ),
        ["ccr_id"],
        open_lines="count(*)",
        unknown_lines="count_if(is_unknown)",
        fol_in_days=f"sum(minutes) / {MINUTES_PER_DAY}",
    )
    stated_backlog = aggregate_by(
        factory["fol_data"], ["ccr_id"], stated_fol_in_days="max(fol_in_days)"
    )
    rebuilt_backlog = (
        factory.select("master_ccr", "ccr_id")
        .join(workload, "ccr_id", "left")
        .fillna(0)
    )
    report = rebuilt_backlog.join(stated_backlog, "ccr_id", "left")
    report = with_columns(
        report,
        understated=f"fol_in_days - coalesce(stated_fol_in_days, 0D) > {TOLERANCE_DAYS}",
    )
    report = materialize(report, "backlog")
    backlog_schema = TABLES["fol_data"]
    write_csv(
        report.select(*backlog_schema.columns),
        f"{resolve_output_folder(spark, output)}/{backlog_schema.stem}.csv",
    )
    return report
