"""Tables persisted across runs: backlogs, queue state, published quotes and quote history.

Each run is written atomically, keyed by run number or planning day. Reruns are idempotent,
including after an interruption.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dueline.factory import Factory, load_factory
from dueline.functions.dates import (
    MINUTES_PER_DAY,
    WEEK,
    date_literal,
    entered_before,
    parse_today,
)
from dueline.operators.queues import Queues, build_bom_queues
from dueline.operators.quoting import VARIANT_DAY, quoted_lines, quotes
from dueline.operators.relational import (
    with_columns,
    flag_matches,
    aggregate_for_join,
    union_by_name,
    aggregate_by,
)
from dueline.operators.routing import LINE
from dueline.sources.schemas import QUEUE_TABLES
from dueline.sources.stored import BatchTable, KeyedTable, BatchLedger
from dueline.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    run_concurrently,
)

_DATE_KEY_YEAR_MULTIPLIER = 10_000


def _to_date_key(day: date) -> int:
    return day.year * _DATE_KEY_YEAR_MULTIPLIER + day.month * 100 + day.day


def backlog_roll_forward(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
) -> DataFrame:
    """Store each resource's closing queue, minus one elapsed day, as the next day's opening backlog.

    A null closing value leaves the stored backlog unchanged. The first run reads its opening backlog
    from the input folder; later runs with the same ``output`` use the stored backlog.
    """
    factory = load_factory(spark, folder, QUEUE_TABLES)
    table = BatchTable(spark, f"{resolve_output_folder(spark, output)}/backlog")
    run_key = _to_date_key(parse_today(today))
    input_backlog = factory["fol_data"].filter("ccr_id IS NOT NULL")
    table.write(
        0, aggregate_by(input_backlog, ["ccr_id"], fol_in_days="max(fol_in_days)")
    )
    if not table.has(run_key):
        opening = table.latest(run_key).select("ccr_id", "fol_in_days")
        closing = build_bom_queues(
            factory.replace(fol_data=opening) if table.last_batch(run_key) else factory
        ).closing
        next_backlog = (
            with_columns(opening, is_stored="true")
            .join(closing, "ccr_id", "full")
            .selectExpr(
                "ccr_id",
                "fol_in_days AS previous_fol_in_days",
                f"IF(closing_fol IS NULL, fol_in_days, greatest(closing_fol / {MINUTES_PER_DAY} - 1, 0D)) AS fol_in_days",
                "CASE WHEN closing_fol IS NOT NULL THEN 'updated' WHEN is_stored THEN 'kept' ELSE 'inserted' END AS action",
            )
        )
        table.write(run_key, next_backlog)
    return table.batch(run_key)


class QueueStateStore:
    """Stores each queue's closing value, so new lines can be appended without reprocessing earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.closings = BatchTable(spark, path)

    def extend(self, batch_id: int, factory: Factory, **options) -> Queues:
        """Queue the factory's sequenced rows after those of all earlier batches."""
        return build_bom_queues(
            factory, resume_from=self.closings.latest(batch_id), **options
        )

    def save(self, batch_id: int, queues: Queues) -> None:
        previous = self.closings.latest(batch_id)
        unchanged = (
            None
            if previous is None
            else previous.join(queues.closing, "ccr_id", "left_anti")
        )
        self.closings.write(batch_id, union_by_name([queues.closing, unchanged]))


class QuoteBook:
    """An append-only store of quotes. Each run resumes from the queue state of the previous runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.queues = QueueStateStore(spark, f"{folder}/queues")
        self.table = BatchTable(spark, f"{folder}/quotes")

    def append(self, run_no: int, factory: Factory, today: date | str) -> None:
        if self.table.has(run_no) and self.queues.closings.has(run_no):
            return
        with scratch_scope():
            queues = self.queues.extend(
                run_no,
                factory.for_lines(materialize(factory["sequenced_orders"], "lines")),
            )
            run_quotes = quotes(queues, today).selectExpr(f"{run_no:d} AS run_no", "*")
            run_concurrently(
                self.spark,
                lambda: self.table.write(run_no, run_quotes),
                lambda: self.queues.save(run_no, queues),
            )

    def quotes(self) -> DataFrame:
        return self.table.appended()


def append_new_orders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
    new_since: date | str | None = None,
) -> DataFrame:
    """Quote unprocessed lines starting from the saved queue state, and return the quotes of all runs.

    The first call quotes the orders entered before ``new_since``, by default a week before ``today``, as
    run 1 and all others as run 2. Each later call with the same ``output`` appends a run for the new lines.
    """
    today, output, factory = (
        parse_today(today),
        resolve_output_folder(spark, output),
        load_factory(spark, folder),
    )

    def split_known_and_new(rows: DataFrame, _: int) -> list[DataFrame]:
        rows = flag_matches(
            rows,
            rows.filter(entered_before(new_since or today - WEEK)),
            ["order_id"],
            "is_known",
        )
        return [rows.filter("is_known"), rows.filter("NOT is_known")]

    quote_book = QuoteBook(spark, f"{output}/quote_book")
    ledger = BatchLedger(spark, f"{output}/quote_book/lines", LINE, 1)
    for run_no, lines in ledger.pending(
        factory["sequenced_orders"], split_known_and_new, 2
    ):
        quote_book.append(run_no, factory.replace(sequenced_orders=lines), today)
    return quote_book.quotes()


def _compute_promises_by_day(
    factory: Factory, filters_by_day: Mapping[date, str]
) -> dict[date, DataFrame]:
    """Compute due dates for all planning days in one pass, each over the sequenced rows matching its filter."""
    day_exprs = ", ".join(
        f"IF({condition}, {date_literal(day)}, NULL)"
        for day, condition in filters_by_day.items()
    )
    rows = with_columns(
        factory["sequenced_orders"], days=f"array_compact(array({day_exprs}))"
    )
    queues = build_bom_queues(factory.replace(sequenced_orders=rows), variants="days")
    lines = materialize(
        quoted_lines(queues, VARIANT_DAY).select("variant", *LINE, "due_date"), "runs"
    )
    return {
        day: lines.filter(f"variant = {date_literal(day)}").drop("variant")
        for day in filters_by_day
    }


class PublishedQuotes:
    """The current customer-facing due date for each line, with a change log for each run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(spark, f"{folder}/published_quotes")
        self.log = BatchTable(spark, f"{folder}/quote_changes")

    def merge(self, day: date, promises: DataFrame) -> DataFrame:
        """Publish a run's lines as the current snapshot, and return its change log."""
        run_key = _to_date_key(day)
        published = self.table.latest(run_key)
        old = promises.limit(0) if published is None else published
        old = old.selectExpr(*LINE, "due_date AS old_due_date", "true AS was_quoted")
        new = promises.selectExpr(
            *LINE, "due_date AS new_due_date", "true AS is_quoted"
        )
        action_expr = """CASE WHEN was_quoted IS NULL THEN 'inserted'
                         WHEN is_quoted IS NULL THEN 'deleted'
                         WHEN old_due_date <=> new_due_date THEN 'unchanged'
                         ELSE 'updated' END AS action"""
        self.log.write(
            run_key,
            old.join(new, LINE, "full").selectExpr(
                *LINE, action_expr, "old_due_date", "new_due_date"
            ),
        )
        changes = self.log.batch(run_key)
        self.table.write(
            run_key,
            changes.filter("action != 'deleted'").selectExpr(
                *LINE, "new_due_date AS due_date"
            ),
        )
        return changes


def quote_table_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
) -> DataFrame:
    """Publish last week's run, merge today's into it and return the changes. Finished lines are deleted."""
    today = parse_today(today)
    factory = load_factory(spark, folder)
    finished = aggregate_for_join(
        factory["order_data"], LINE, is_finished="every(pending_ccr_qty <=> 0)"
    ).filter("is_finished")
    # Slices, loads and dates all read these rows, so materialize them to run the join only once.
    rows = materialize(
        factory["sequenced_orders"].join(
            materialize(finished, "finished"), LINE, "left"
        ),
        "lines",
    )
    factory = factory.replace(sequenced_orders=rows)
    promises_by_day = _compute_promises_by_day(
        factory,
        {today - WEEK: entered_before(today - WEEK), today: "is_finished IS NULL"},
    )
    published = PublishedQuotes(spark, resolve_output_folder(spark, output))
    published.merge(today - WEEK, promises_by_day[today - WEEK])
    return published.merge(today, promises_by_day[today])


class QuoteHistory:
    """SCD Type 2 history of each line's promised due date, as numbered versions with validity periods."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, [*LINE, "version_no"], fold_every=_DATE_KEY_YEAR_MULTIPLIER
        )

    def apply(self, day: date, promises: DataFrame) -> None:
        """Close changed or removed versions and insert new ones. Days must be applied in chronological order."""
        run_key = _to_date_key(day)
        effective_date = date_literal(day)
        if self.table.has(run_key):
            return
        if (self.table.last_batch() or 0) > run_key:
            raise ValueError(f"the history already holds a run after {day}")
        versions = self.table.since_fold(run_key)
        if versions is None:
            initial_version = (
                "1 AS version_no",
                "due_date",
                f"{effective_date} AS valid_from",
                "date(NULL) AS valid_to",
            )
            self.table.upsert(run_key, promises.selectExpr(*LINE, *initial_version))
            return
        # A closed version sorts after the open row it replaced. Each line has only a few rows, spread across
        # files, so repartition first: partial aggregation before the shuffle would only widen the rows.
        lines = aggregate_by(
            union_by_name(
                [versions, promises.selectExpr(*LINE, "due_date AS promise")]
            ).repartition(*LINE),
            LINE,
            last="max(struct(version_no, due_date, valid_from, valid_to))",
            is_quoted="any(version_no IS NULL)",
            promise="max(promise)",
        )
        is_open = "last.version_no IS NOT NULL AND last.valid_to IS NULL"
        closed_version = f"struct(last.version_no, last.due_date, last.valid_from, {effective_date} AS valid_to)"
        new_version = f"""struct(coalesce(last.version_no, 0) + 1 AS version_no, promise AS due_date,
                           {effective_date} AS valid_from, date(NULL) AS valid_to)"""
        changes = lines.filter(
            f"NOT ({is_open} AND is_quoted AND last.due_date <=> promise)"
        ).selectExpr(
            *LINE,
            f"inline(array_compact(array(IF({is_open}, {closed_version}, NULL), IF(is_quoted, {new_version}, NULL))))",
        )
        self.table.upsert(run_key, changes)

    def versions(self) -> DataFrame:
        return self.table.current()


def quote_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
    weeks_back: int = 3,
) -> DataFrame:
    """Backfill the history with weekly runs up to today. Each past run uses the rows entered before its day."""
    today = parse_today(today)
    past_days = (today - WEEK * weeks for weeks in range(weeks_back, 0, -1))
    promises_by_day = _compute_promises_by_day(
        load_factory(spark, folder),
        {**{day: entered_before(day) for day in past_days}, today: "true"},
    )
    history = QuoteHistory(
        spark, f"{resolve_output_folder(spark, output)}/quote_history"
    )
    for day, promises in promises_by_day.items():
        history.apply(day, promises)
    return history.versions()
