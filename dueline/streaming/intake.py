"""Streaming jobs that ingest order lines: validation, late data monitoring, deduplication and allocation status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dueline.factory import Factory
from dueline.functions.dates import SECONDS_PER_DAY, to_utc_date
from dueline.functions.text import clean_text
from dueline.operators.cleaning import clean_table
from dueline.operators.relational import (
    with_columns,
    flag_matches,
    aggregate_for_join,
    union_by_name,
    aggregate_by,
)
from dueline.operators.routing import LINE, get_routed_lines
from dueline.operators.slices import with_slices, with_preceding_totals
from dueline.sources.schemas import TABLES
from dueline.sources.stored import BatchTable, KeyedTable
from dueline.sources.workspace import materialize, run_concurrently
from dueline.streaming.job import StreamJob

_MICROS_PER_SECOND = 1_000_000


def clean_lines(df: DataFrame, *extra_columns: str) -> DataFrame:
    return clean_table(df, TABLES["sequenced_orders"], extra_columns)


class OrderIntake(StreamJob):
    """Validates each incoming row against the master data and appends it to ``accepted`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, factory: Factory):
        super().__init__(spark, folder)
        self.factory = factory
        self.accepted = BatchTable(spark, f"{folder}/accepted")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_lines(
            stream_df, f"{clean_text('cr_duedate')} IS NOT NULL AS has_request"
        )

    def store(self, df: DataFrame, batch: int) -> None:
        factory = self.factory.for_lines(df)
        df = flag_matches(df, factory["master_plant"], ["plant_id"], "has_plant")
        df = flag_matches(
            df,
            factory.select("master_item", "item_code AS item_id"),
            ["item_id"],
            "has_item",
        )
        df = flag_matches(df, get_routed_lines(factory), ["order_id"], "has_route")
        status = """CASE WHEN order_id IS NULL OR item_id IS NULL THEN 'null_key'
                         WHEN NOT has_plant THEN 'unknown_plant'
                         WHEN NOT has_item THEN 'unknown_item'
                         WHEN NOT has_route THEN 'no_route'
                         WHEN has_request AND cr_duedate IS NULL THEN 'bad_date'
                         ELSE 'accepted' END AS status"""
        validated_df = materialize(
            df.selectExpr("row_no", *LINE, "cr_duedate", "plant_id", status), "checked"
        )
        run_concurrently(
            self.spark,
            lambda: self.accepted.write(
                batch, validated_df.filter("status = 'accepted'")
            ),
            lambda: self.quarantine.write(
                batch, validated_df.filter("status != 'accepted'")
            ),
        )

    def result(self) -> DataFrame | None:
        return union_by_name([self.accepted.appended(), self.quarantine.appended()])


class LateEntryMonitor(StreamJob):
    """Counts ingested rows per plant and entry day, and appends late-arriving rows to ``late_rows``.

    Rows must arrive in ``row_no`` order. Lag is measured against the running maximum entry time at
    each row rather than a watermark, which only advances between micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lag_seconds: int = SECONDS_PER_DAY,
    ):
        super().__init__(spark, folder)
        self.is_late = f"lag_micros > {allowed_lag_seconds * _MICROS_PER_SECOND}"
        self.counts = BatchTable(spark, f"{folder}/counts")
        self.late_rows = BatchTable(spark, f"{folder}/late_rows")

    def store(self, df: DataFrame, batch: int) -> None:
        previous_df = self.counts.latest(batch)
        max_entry = (
            None
            if previous_df is None
            else aggregate_by(previous_df, [], micros="max(latest_entry)")
            .first()
            .micros
        )
        df = with_slices(
            with_columns(df, entry="unix_micros(entry_timestamp)"), ["row_no"]
        )
        lag_df = with_columns(
            with_preceding_totals(df, [], ["row_no"], maxima={"latest_ahead": "entry"}),
            lag_micros=f"greatest(entry, latest_ahead, {'NULL' if max_entry is None else max_entry}) - entry",
            entry_day=to_utc_date("entry_timestamp"),
        )
        lag_df = materialize(lag_df.drop("latest_ahead"), "lagged")
        row_metrics_df = with_columns(
            lag_df,
            row_count="1L",
            late_rows=f"IF({self.is_late}, 1L, 0L)",
            max_lag_seconds=f"lag_micros DIV {_MICROS_PER_SECOND}",
            latest_entry="entry",
        )
        counts_df = aggregate_by(
            union_by_name([row_metrics_df, previous_df]),
            ["plant_id", "entry_day"],
            row_count="sum(row_count)",
            late_rows="sum(late_rows)",
            max_lag_seconds="max(max_lag_seconds)",
            latest_entry="max(latest_entry)",
        )
        late_df = lag_df.filter(self.is_late).drop("entry")
        run_concurrently(
            self.spark,
            lambda: self.counts.write(batch, counts_df),
            lambda: self.late_rows.write(batch, late_df),
        )

    def result(self) -> DataFrame | None:
        counts_df = self.counts.latest()
        return None if counts_df is None else counts_df.drop("latest_entry")


class LatestLines(StreamJob):
    """Deduplicates order lines, keeping the latest row by entry time regardless of arrival order.

    A line can be amended at any time, so its state never expires. The recommended session
    config uses the RocksDB state store to keep this state off the executor heap.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = KeyedTable(spark, f"{folder}/lines", LINE)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lines_df = aggregate_for_join(
            clean_lines(stream_df).dropna(subset=LINE),
            LINE,
            latest="max(struct(entry_timestamp, row_no, cr_duedate, seq, plant_id))",
            times_received="count(*)",
        )
        latest_columns = (
            f"latest.{name}"
            for name in ("row_no", "cr_duedate", "seq", "plant_id", "entry_timestamp")
        )
        return lines_df.select(*LINE, *latest_columns, "times_received")

    def store(self, df: DataFrame, batch: int) -> None:
        self.lines.upsert(batch, df)

    def result(self) -> DataFrame | None:
        return self.lines.current()


class AllocationMatcher(StreamJob):
    """Maintains each sequenced row's allocation status from the order line and allocation streams.

    Either side may arrive first, with unbounded delay. Allocations are pre-aggregated per line and
    plant to avoid a many-to-many join when a line has many rows on both sides.
    """

    _MATCH = [*LINE, "plant_code"]
    _TOTALS = {
        "batches": "sum(batches)",
        "order_remaining": "sum(order_remaining)",
        "has_gap": "any(has_gap)",
    }

    def __init__(self, spark: SparkSession, folder: str, factory: Factory):
        super().__init__(spark, folder)
        self.plants = factory.select("master_plant", "plant_id", "plant_code")
        self.allocated = KeyedTable(spark, f"{folder}/allocated", self._MATCH)
        self.statuses = KeyedTable(
            spark, f"{folder}/statuses", ["row_no", *self._MATCH]
        )

    def transform(
        self, stream_df: DataFrame, allocation_stream_df: DataFrame
    ) -> DataFrame:
        lines_df = (
            clean_lines(stream_df)
            .join(self.plants, "plant_id", "left")
            .select("row_no", *self._MATCH)
        )
        allocations_df = clean_table(
            allocation_stream_df, TABLES["order_allocation"]
        ).withColumnRenamed("item_code", "item_id")
        return union_by_name(
            [lines_df, allocations_df.dropna(subset="plant_code")]
        ).dropna(subset=LINE)

    def store(self, df: DataFrame, batch: int) -> None:
        new_lines_df = df.filter("row_no IS NOT NULL").select("row_no", *self._MATCH)
        allocations_df = with_columns(
            df.filter("row_no IS NULL"), batches="1L", has_gap="order_remaining IS NULL"
        )
        changed_keys_df = aggregate_for_join(allocations_df, self._MATCH)
        totals_df = aggregate_for_join(
            union_by_name(
                [allocations_df, self.allocated.current(batch, changed_keys_df)]
            ),
            self._MATCH,
            **self._TOTALS,
        )
        self.allocated.upsert(batch, totals_df)
        lines_df = union_by_name(
            [new_lines_df, self.statuses.current(batch, changed_keys_df)]
        ).select("row_no", *self._MATCH)
        statuses_df = with_columns(
            lines_df.join(
                self.allocated.current(batch + 1, aggregate_for_join(df, self._MATCH)),
                self._MATCH,
                "left",
            ),
            batches="coalesce(batches, 0)",
            status="CASE WHEN batches IS NULL THEN 'waiting' WHEN has_gap THEN 'incomplete' ELSE 'ready' END",
        )
        self.statuses.upsert(batch, statuses_df.drop("has_gap"))

    def result(self) -> DataFrame | None:
        statuses_df = self.statuses.current()
        return (
            None
            if statuses_df is None
            else statuses_df.select(
                "row_no", *LINE, "batches", "order_remaining", "status"
            )
        )
