"""Entry points that backfill each streaming job by replaying an input folder in several batches.

Rerunning with the same ``output`` resumes from the checkpoint and processes any rows added since.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dueline.factory import load_factory
from dueline.sources.folders import read_delivered_files, read_tables
from dueline.sources.schemas import (
    ARRIVING_ALLOCATIONS,
    ARRIVING_LINES,
    DELIVERED_FILES,
    OPERATION_TABLES,
    QUEUE_TABLES,
    ROUTE_TABLES,
)
from dueline.sources.workspace import resolve_output_folder
from dueline.streaming.intake import (
    AllocationMatcher,
    LateEntryMonitor,
    LatestLines,
    OrderIntake,
)
from dueline.streaming.loading import ArrivalQuotes, HorizonAlerts, LoadWindows
from dueline.streaming.replay import ReplaySource, replay
from dueline.streaming.sites import SiteRequotes


def _build_lines_source(spark: SparkSession, folder: str) -> ReplaySource:
    (orders_df,) = read_tables(spark, folder, ["sequenced_orders"]).values()
    return ReplaySource(ARRIVING_LINES, orders_df, "row_no")


def stream_order_intake(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each cleaned sequenced row with its status: the first failed validation, or 'accepted'."""
    factory = load_factory(
        spark, folder, [*ROUTE_TABLES, "master_item", "master_plant"]
    )
    return replay(
        OrderIntake(spark, resolve_output_folder(spark, output), factory),
        _build_lines_source(spark, folder),
    )


def stream_quotes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
) -> DataFrame:
    """Quote each sequenced row on arrival, with the bill of materials enabled."""
    job = ArrivalQuotes(
        spark, resolve_output_folder(spark, output), load_factory(spark, folder), today
    )
    return replay(job, _build_lines_source(spark, folder))


def stream_resource_load_windows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate incoming load per resource over 24-hour windows that slide every 6 hours."""
    job = LoadWindows(
        spark,
        resolve_output_folder(spark, output),
        load_factory(spark, folder, OPERATION_TABLES),
    )
    return replay(job, _build_lines_source(spark, folder))


def stream_late_entries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the row count, count of rows over a day late, and maximum lag per plant and entry day."""
    return replay(
        LateEntryMonitor(spark, resolve_output_folder(spark, output)),
        _build_lines_source(spark, folder),
    )


def stream_latest_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each order line's latest row by entry time, and the number of times the line was received."""
    return replay(
        LatestLines(spark, resolve_output_folder(spark, output)),
        _build_lines_source(spark, folder),
    )


def stream_horizon_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the rows at which each resource's queue first exceeds its scheduling horizon and its load horizon."""
    job = HorizonAlerts(
        spark,
        resolve_output_folder(spark, output),
        load_factory(spark, folder, QUEUE_TABLES),
    )
    return replay(job, _build_lines_source(spark, folder))


def stream_allocation_match(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each sequenced row with its allocation totals and status: waiting, incomplete or ready."""
    job = AllocationMatcher(
        spark,
        resolve_output_folder(spark, output),
        load_factory(spark, folder, ["master_plant"]),
    )
    (allocations_df,) = read_tables(spark, folder, ["order_allocation"]).values()
    return replay(
        job,
        _build_lines_source(spark, folder),
        ReplaySource(ARRIVING_ALLOCATIONS, allocations_df),
    )


def stream_site_requotes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
) -> DataFrame:
    """Return each site's received file count, status (quoted or blocked) and quote metrics."""
    files_source = ReplaySource(
        DELIVERED_FILES, read_delivered_files(spark, folder), "file_id"
    )
    return replay(
        SiteRequotes(spark, resolve_output_folder(spark, output), today), files_source
    )
