"""Stored tables and streams that are stopped halfway and run again. The failures are staged by the tests."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from dueline.plain_sql import render_statement
from dueline.plans import stored_runs
from dueline.plans.order_deliveries import merge_order_deliveries
from dueline.sources.schemas import ORDER_TABLES
from dueline.sources.stored import BatchTable, KeyedTable
from dueline.sources.workspace import (
    frees_scratch,
    materialize,
    make_scratch_folder,
    scratch_scope,
    run_concurrently,
)
from dueline.streaming import backfills
from tests import factories
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.factories import october
from tests.files import write_deliveries
from tests.parallel import run_cases_concurrently


@pytest.fixture(scope="module")
def stopped_at():
    """A block that must stop while it writes the given batch of a table, leaving a part file behind."""
    write, stops = BatchTable.write, set()

    def write_or_stop(self, batch, rows):
        if (self.path, batch) in stops:
            folder = Path(self.path, f"batch={batch}")
            folder.mkdir(parents=True)
            (folder / "part-0.parquet").write_bytes(b"cut off")
            raise InterruptedError("stopped on purpose")
        write(self, batch, rows)

    @contextmanager
    def block(table, batch):
        stops.add((str(table), batch))
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
        stops.remove((str(table), batch))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write", write_or_stop)
        yield block


@pytest.fixture(scope="module")
def restarts(request, spark, awkward, stopped_at, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def stop_and_resume(job, table, batch):
        output = root / job.__name__
        with stopped_at(output / table, batch):
            job(spark, awkward, str(output))
        assert_matches_sql(
            job(spark, awkward, str(output)), render_statement(job.__name__), awkward
        )

    yield from run_cases_concurrently(request, stop_and_resume)


@pytest.mark.parametrize(
    ("job", "table", "batch"),
    [
        (stored_runs.backlog_roll_forward, "backlog", 20251017),
        (stored_runs.append_new_orders, "quote_book/quotes", 2),
        (stored_runs.quote_table_merge, "published_quotes", 20251017),
        (stored_runs.quote_history, "quote_history", 20251010),
        (backfills.stream_order_intake, "quarantine", 1),
        (backfills.stream_quotes, "quotes", 1),
        (backfills.stream_horizon_alerts, "queues", 1),
        (backfills.stream_resource_load_windows, "inbox_0", 1),
        (backfills.stream_late_entries, "late_rows", 1),
        (backfills.stream_latest_lines, "lines", 1),
        (backfills.stream_allocation_match, "statuses", 2),
    ],
)
def test_a_stopped_job_resumes_without_losing_or_doubling_rows(
    restarts, job, table, batch
):
    restarts(job=job, table=table, batch=batch)


def get_parquet_mtimes(folder):
    return {part: part.stat().st_mtime_ns for part in folder.rglob("*.parquet")}


def test_order_exports_that_arrive_after_a_stop_or_a_finished_run_are_merged(
    spark, stopped_at, tmp_path
):
    export = b"order_id,item_id,pending_ccr_qty\nSO%d,A,1\n"
    exports = [("north", "OrderData.csv", day, export % day) for day in (1, 2, 3, 4)]

    def merge(count):
        folder = write_deliveries(exports[:count], tmp_path / "input")
        return merge_order_deliveries(spark, folder, f"{tmp_path}/output").select(
            "order_id", "deliveries", "is_open"
        )

    with stopped_at(tmp_path / "output/order_book", 1):
        merge(2)
    for count in (3, 4):
        assert_same_rows(
            merge(count), [(f"SO{day}", 1, day == count) for day in range(1, count + 1)]
        )
    before = get_parquet_mtimes(tmp_path / "output")
    merge(4)
    assert get_parquet_mtimes(tmp_path / "output") == before


@pytest.fixture(scope="module")
def growing(request, spark, stopped_at, tmp_path_factory):
    root = tmp_path_factory.mktemp("growing")
    tables = factories.workshop()
    inputs = [
        factories.write_parquet(
            tables | {name: tables[name][:rows] for name in ORDER_TABLES},
            root / str(rows),
        )
        for rows in (1, 2, 4)
    ]

    def stop_and_grow(job, table, batch, columns):
        output = root / job.__name__
        with stopped_at(output / table, batch):
            job(spark, inputs[0], str(output))
        for folder in inputs[1:]:
            expected = f"SELECT {columns} FROM ({render_statement(job.__name__)})"
            assert_matches_sql(
                job(spark, folder, str(output)).select(*columns.split(", ")),
                expected,
                folder,
            )
        before = get_parquet_mtimes(output)
        job(spark, inputs[-1], str(output))
        assert get_parquet_mtimes(output) == before

    yield from run_cases_concurrently(request, stop_and_grow)


@pytest.mark.parametrize(
    ("job", "table", "batch", "columns"),
    [
        (
            stored_runs.append_new_orders,
            "quote_book/quotes",
            2,
            "order_id, fol_duedate, due_date",
        ),
        (backfills.stream_quotes, "quotes", 2, "*"),
        (backfills.stream_latest_lines, "inbox_0", 2, "*"),
        (backfills.stream_allocation_match, "inbox_1", 1, "*"),
    ],
)
def test_grown_input_is_taken_once_after_a_stop_or_a_finished_run(
    growing, job, table, batch, columns
):
    growing(job=job, table=table, batch=batch, columns=columns)


def test_cut_off_days_follow_today(spark, awkward):
    quoted = stored_runs.append_new_orders(spark, awkward, today="01-01-2025")
    assert collect_rows(quoted.select("run_no").distinct()) == [(2,)]


def test_the_backlog_rolls_once_per_day(spark, workshop, tmp_path):
    def roll(day):
        return stored_runs.backlog_roll_forward(
            spark, workshop, str(tmp_path), october(day)
        )

    for _ in range(2):
        assert_same_rows(roll(17), [(1, 1.0, 4.5, "updated"), (2, 3.0, 5.0, "updated")])
    assert_same_rows(roll(18), [(1, 4.5, 8.0, "updated"), (2, 5.0, 7.0, "updated")])


def make_promises_df(spark, *lines):
    rows = [(order, "A", due) for order, due in lines]
    return spark.createDataFrame(rows, "order_id string, item_id string, due_date date")


def test_the_published_table_is_the_old_run_or_the_new_one(spark, stopped_at, tmp_path):
    published = stored_runs.PublishedQuotes(spark, str(tmp_path))
    old = make_promises_df(
        spark, ("gone", october(20)), ("moved", october(20)), ("undated", None)
    )
    new = make_promises_df(
        spark, ("added", october(21)), ("moved", None), ("undated", None)
    )
    published.merge(october(1), old)
    with stopped_at(tmp_path / "published_quotes", 20251002):
        published.merge(october(2), new)
    assert_same_rows(published.table.latest(), collect_rows(old))
    for _ in range(2):
        actions = dict(
            collect_rows(published.merge(october(2), new).select("order_id", "action"))
        )
        assert actions == {
            "gone": "deleted",
            "moved": "updated",
            "undated": "unchanged",
            "added": "inserted",
        }
        assert_same_rows(published.table.latest(), collect_rows(new))


def test_a_line_that_returns_starts_a_new_version(spark, tmp_path):
    history = stored_runs.QuoteHistory(spark, str(tmp_path))
    for day, lines in {
        1: [("SO1", None)],
        2: [("SO1", None)],
        3: [],
        5: [("SO1", None)],
    }.items():
        history.apply(october(day), make_promises_df(spark, *lines))
    expected = [
        ("SO1", "A", 1, None, october(1), october(3)),
        ("SO1", "A", 2, None, october(5), None),
    ]
    assert_same_rows(history.versions(), expected)
    with pytest.raises(ValueError, match="already holds"):
        history.apply(october(4), make_promises_df(spark))


def test_a_fold_lets_reads_ignore_all_earlier_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], fold_every=4)
    for batch in (0, 1, 5, 6):
        table.upsert(
            batch, spark.range(batch, batch + 2).selectExpr("id", f"{batch} AS value")
        )
    assert_same_rows(table.current(), [(0, 0), (1, 1), (2, 1), (5, 5), (6, 6), (7, 6)])
    assert_same_rows(table.current(before=5), [(0, 0), (1, 1), (2, 1)])
    assert {Path(file).parent.name for file in table.current().inputFiles()} == {
        "batch=5",
        "batch=6",
    }


def test_scratch_lies_in_the_shared_folder_and_goes_with_its_scope(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    lasting = Path(make_scratch_folder(session, "lasting"))
    with scratch_scope():
        (passing,) = run_concurrently(
            session, lambda: Path(make_scratch_folder(session, "passing"))
        )
        assert passing.parent == tmp_path and passing.is_dir()
    assert list(tmp_path.iterdir()) == [lasting]

    job = frees_scratch(
        lambda: materialize(materialize(session.range(3), "step"), "result")
    )
    assert job().count() == 3
    assert sorted(path.name.split("-")[0] for path in tmp_path.iterdir()) == [
        "lasting",
        "result",
    ]
