"""Requote a site whenever a delivered file completes or changes its set of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dueline.functions.dates import parse_today
from dueline.operators.relational import with_columns, union_by_name, aggregate_by
from dueline.operators.site_tables import SITE_KEY, SITE_TABLE_KEY, select_table_files
from dueline.plans.site_files import find_unreadable_files
from dueline.plans.site_quotes import SiteResults, quote_sites
from dueline.sources.decoding import decode_files, get_file_summaries
from dueline.sources.stored import BatchTable, KeyedTable
from dueline.sources.workspace import materialize, run_concurrently
from dueline.streaming.job import StreamJob


class SiteRequotes(StreamJob):
    """Maintains each site's current files, quotes and summary. Each file is decoded once, on arrival."""

    def __init__(
        self, spark: SparkSession, folder: str, today: date | str | None = None
    ):
        """If ``today`` is omitted, each batch is quoted as of its processing date."""
        super().__init__(spark, folder)
        self.today = today
        self.decoded = BatchTable(spark, f"{folder}/decoded")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self.current_files = KeyedTable(
            spark, f"{folder}/current_files", SITE_TABLE_KEY
        )
        self.results = SiteResults(spark, f"{folder}/sites")
        self.summaries = KeyedTable(spark, f"{folder}/summaries", SITE_KEY)

    def store(self, df: DataFrame, batch: int) -> None:
        sites_df = aggregate_by(df, SITE_KEY)
        new_files_df = with_columns(df.drop("content"), decoded_in=f"{batch}L")
        selected_files_df = select_table_files(
            union_by_name([new_files_df, self.current_files.current(batch, sites_df)]),
            keep=["decoded_in"],
        )
        run_concurrently(
            self.spark,
            lambda: self.decoded.write(batch, decode_files(df)),
            lambda: self.current_files.upsert(batch, selected_files_df),
        )
        blocks_df = materialize(
            self._current_blocks(sites_df, batch), "blocks", "table_name"
        )
        quotes_df, problems_df = quote_sites(
            sites_df, blocks_df, parse_today(self.today)
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.write(
                batch, find_unreadable_files(self.decoded.batch(batch))
            ),
            lambda: self.results.replace(sites_df, quotes_df, problems_df),
            lambda: self.summaries.upsert(
                batch, self._summarise(df, blocks_df, quotes_df, problems_df, batch)
            ),
        )

    def _current_blocks(self, sites_df: DataFrame, batch: int) -> DataFrame:
        """Read the decoded blocks of the sites' current files, scanning only the batches that contain them."""
        current_files_df = self.current_files.current(batch + 1, sites_df)
        batch_ids = [
            batch_id
            for (batch_id,) in aggregate_by(current_files_df, ["decoded_in"]).collect()
        ] or [batch]
        return (
            self.decoded.read(batch_ids)
            .drop("batch")
            .join(current_files_df.select("file_id", "table_name"), "file_id")
        )

    def _summarise(
        self,
        files_df: DataFrame,
        blocks_df: DataFrame,
        quotes_df: DataFrame,
        problems_df: DataFrame,
        batch: int,
    ) -> DataFrame:
        previous_df = self.summaries.current(batch, aggregate_by(files_df, SITE_KEY))
        summary_inputs = [
            files_df.selectExpr(*SITE_KEY, "1L AS files_received"),
            (
                None
                if previous_df is None
                else previous_df.select(*SITE_KEY, "files_received")
            ),
            get_file_summaries(blocks_df).selectExpr(
                *SITE_KEY, "fault IS NULL AS is_loaded"
            ),
            problems_df.select(*SITE_KEY, "problem"),
            quotes_df.select(*SITE_KEY, "order_id", "cr_duedate", "due_date"),
        ]
        return aggregate_by(
            union_by_name(summary_inputs),
            SITE_KEY,
            files_received="sum(files_received)",
            tables_loaded="int(count_if(is_loaded))",
            status="IF(count(problem) > 0, 'blocked', 'quoted')",
            quote_rows="count(order_id)",
            late_rows="count_if(due_date > cr_duedate)",
            latest_due_date="max(due_date)",
        )

    def result(self) -> DataFrame | None:
        return self.summaries.current()
