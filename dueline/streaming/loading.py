"""Streaming jobs that compute resource load from incoming order lines: quotes, horizon alerts and load windows.

A resource's state is a single number, but a batch may hold any number of its rows. Per-key state
would send a hot resource through a single task. To avoid that skew, each batch is queued in slices
like a full run, starting from the previous batch's closing values.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dueline.factory import Factory
from dueline.functions.dates import MINUTES_PER_DAY, parse_today
from dueline.operators.copies import weighted_count_if, weighted_sum
from dueline.operators.loads import LOAD, direct_loads
from dueline.operators.queues import Queues
from dueline.operators.quoting import quote_rows_independently
from dueline.operators.relational import with_columns, union_by_name, aggregate_by
from dueline.plans.stored_runs import QueueStateStore
from dueline.sources.stored import BatchTable, KeyedTable
from dueline.sources.workspace import materialize, run_concurrently
from dueline.streaming.intake import clean_lines
from dueline.streaming.job import StreamJob


class _QueueingJob(StreamJob):
    """Queues incoming rows and appends each batch's output to a table. Rows must arrive in ``row_no`` order."""

    table_name: str
    keep: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str, factory: Factory):
        super().__init__(spark, folder)
        self.factory = factory
        self.queues = QueueStateStore(spark, f"{folder}/queues")
        self.table = BatchTable(spark, f"{folder}/{self.table_name}")

    @abstractmethod
    def findings(self, queues: Queues, batch: int) -> DataFrame:
        """Return the output rows to append for one batch's queue entries."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_lines(stream_df)

    def store(self, df: DataFrame, batch: int) -> None:
        queues = self.queues.extend(batch, self.factory.for_lines(df), keep=self.keep)
        output_df = self.findings(queues, batch)
        run_concurrently(
            self.spark,
            lambda: self.table.write(batch, output_df),
            lambda: self.queues.save(batch, queues),
        )

    def result(self) -> DataFrame | None:
        return self.table.appended()


class ArrivalQuotes(_QueueingJob):
    """Quotes each row on arrival. Quotes are immutable; a resent line is queued and quoted again."""

    table_name = "quotes"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        factory: Factory,
        today: date | str | None = None,
    ):
        """If ``today`` is omitted, each batch is quoted as of its processing date."""
        super().__init__(spark, folder, factory)
        self.today = today

    def findings(self, queues: Queues, batch: int) -> DataFrame:
        return quote_rows_independently(queues, parse_today(self.today))


class HorizonAlerts(_QueueingJob):
    """Emits one alert per resource and horizon, at the first load that makes the queue exceed that horizon."""

    table_name = "alerts"
    keep = ("order_id", "schedule_horizon", "fol_horizon")

    def findings(self, queues: Queues, batch: int) -> DataFrame:
        unpivot_expr = "stack(2, 'schedule', schedule_horizon, 'fol', fol_horizon) AS (horizon, limit_days)"
        horizons_df = with_columns(
            queues.rows.selectExpr("*", unpivot_expr),
            minutes=f"limit_days * {MINUTES_PER_DAY}",
        )
        # If the limit falls between copies of the same load, alert on the first copy that exceeds it.
        nearest_fol = (
            "first_fol + round((minutes - first_fol) / fol_per_copy) * fol_per_copy"
        )
        breaches_df = with_columns(
            horizons_df.filter("greatest(first_fol, last_fol) > minutes"),
            fol_on_ccr=f"""CASE WHEN first_fol > minutes THEN first_fol
                                WHEN {nearest_fol} > minutes THEN {nearest_fol}
                                ELSE {nearest_fol} + fol_per_copy END""",
        )
        alert_key = ["ccr_id", "horizon", "limit_days"]
        alerts_df = aggregate_by(
            breaches_df,
            alert_key,
            first="min(struct(row_no, place, order_id, fol_on_ccr))",
        )
        alerts_df = alerts_df.select(
            *alert_key, "first.row_no", "first.order_id", "first.fol_on_ccr"
        )
        previous_df = self.table.appended(batch)
        return (
            alerts_df
            if previous_df is None
            else alerts_df.join(previous_df, ["ccr_id", "horizon"], "left_anti")
        )


class LoadWindows(StreamJob):
    """Aggregates each resource's incoming load from pending quantities over sliding windows of entry time.

    Windows never close, so a row counts toward its event-time windows however late it arrives.
    """

    _WINDOW = ["ccr_id", "window_start"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        factory: Factory,
        hours: int = 24,
        step_hours: int = 6,
    ):
        if hours % step_hours:
            raise ValueError("a window must last a whole number of steps")
        super().__init__(spark, folder)
        self.factory = factory
        self.step_seconds = step_hours * 3600
        self.steps = hours // step_hours
        self.totals = KeyedTable(spark, f"{folder}/totals", self._WINDOW)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        step_expr = f"floor(unix_seconds(entry_timestamp) / {self.step_seconds})"
        return with_columns(
            clean_lines(stream_df).filter("entry_timestamp IS NOT NULL"), step=step_expr
        )

    def store(self, df: DataFrame, batch: int) -> None:
        aggs = {
            "load_rows": "sum(copies)",
            "unknown_rows": weighted_count_if(f"{LOAD} IS NULL"),
            "load_minutes": weighted_sum(LOAD),
        }
        # Pre-aggregate loads per step so only the totals are exploded into overlapping windows.
        step_totals_df = materialize(
            aggregate_by(
                direct_loads(self.factory.for_lines(df)), ["ccr_id", "step"], **aggs
            ),
            "steps",
        )
        windows_df = with_columns(
            step_totals_df,
            first_step=f"explode(sequence(step - {self.steps - 1}, step))",
        )
        windows_df = with_columns(
            windows_df,
            window_start=f"timestamp_seconds(first_step * {self.step_seconds})",
        )
        previous_df = self.totals.current(batch, windows_df.select(*self._WINDOW))
        totals_df = aggregate_by(
            union_by_name([windows_df, previous_df]),
            self._WINDOW,
            **{name: f"sum({name})" for name in aggs},
        )
        self.totals.upsert(batch, totals_df)

    def result(self) -> DataFrame | None:
        return self.totals.current()
