"""Maintain a current order table for each site by incrementally merging its full exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dueline.operators.cleaning import clean_table
from dueline.operators.relational import with_columns, aggregate_for_join, union_by_name
from dueline.operators.routing import LINE
from dueline.operators.site_tables import (
    SITE_KEY,
    select_named_fields,
    has_unique_column,
)
from dueline.sources.decoding import decode_files, get_file_summaries
from dueline.sources.folders import read_delivered_files
from dueline.sources.schemas import Table
from dueline.sources.stored import KeyedTable, BatchLedger
from dueline.sources.workspace import materialize, resolve_output_folder, scratch_scope
from dueline.streaming.replay import split_by_arrival_order

_EXPORT = Table(
    "order_data",
    "OrderData",
    {"order_id": "string", "item_id": "string", "pending_ccr_qty": "double"},
)
_IS_EXPORT = f"file_name IN ('{_EXPORT.stem}.csv', '{_EXPORT.stem}.xlsx')"
_KEY = [*SITE_KEY, *LINE]


class OrderBook:
    """Stores every order line a site has exported, with values from the latest export that contains it.

    Each site also has a sentinel row with a null line key, emitted for every export, even an empty one.
    It is merged like any other line, so it always identifies the site's latest export.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _KEY)

    def apply(self, batch_id: int, files: DataFrame) -> None:
        """Upsert the lines from a batch of files, which may arrive out of order. Already applied batches are skipped."""
        if self.table.has(batch_id):
            return
        with scratch_scope():
            exports = materialize(_filter_valid_exports(files), "exports")
            existing_lines = self.table.current(
                batch_id, matching=exports.select(*SITE_KEY)
            )
            merged = aggregate_for_join(
                union_by_name([_extract_delivered_lines(exports), existing_lines]),
                _KEY,
                newest="max(struct(modified_at, file_id, pending_ccr_qty))",
                deliveries="sum(deliveries)",
            ).select(*_KEY, "newest.*", "deliveries")
            merged = materialize(merged, "lines")
            latest_exports = merged.filter("order_id IS NULL").selectExpr(
                *SITE_KEY, "file_id AS newest_file_id"
            )
            lines = with_columns(
                merged.join(latest_exports, SITE_KEY),
                is_open="file_id = newest_file_id",
            )
            self.table.upsert(batch_id, lines.drop("newest_file_id"))

    def lines(self) -> DataFrame:
        lines = self.table.current().filter("order_id IS NOT NULL")
        return lines.select(
            *_KEY, "pending_ccr_qty", "file_id", "deliveries", "is_open"
        )


def _filter_valid_exports(files: DataFrame) -> DataFrame:
    blocks = decode_files(files.filter(_IS_EXPORT))
    return blocks.filter(
        " AND ".join(has_unique_column(f"'{column}'") for column in _EXPORT.columns)
    )


def _extract_delivered_lines(exports: DataFrame) -> DataFrame:
    """Return each export's sentinel row and deduplicated lines, keeping the quantity from each line's last record."""
    export_keys = [*SITE_KEY, "file_id", "modified_at"]
    fields = select_named_fields(exports, _EXPORT.columns, keep=export_keys)
    records = clean_table(fields, _EXPORT, [*export_keys, "row_no"]).dropna(subset=LINE)
    lines = aggregate_for_join(
        records,
        [*export_keys, *LINE],
        pending_ccr_qty="max_by(pending_ccr_qty, row_no)",
    )
    return with_columns(
        union_by_name([lines, get_file_summaries(exports).select(*export_keys)]),
        deliveries="1L",
    )


def merge_order_deliveries(
    spark: SparkSession, folder: str, output: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Merge unprocessed order exports in arrival order. A line is open while it appears in its site's latest export.

    The initial load is split into ``num_batches`` batches. Each later call with the same ``output`` adds one batch.
    """
    output = resolve_output_folder(spark, output)
    order_book = OrderBook(spark, f"{output}/order_book")
    ledger = BatchLedger(spark, f"{output}/merged_files", ["file_id"])
    exports = read_delivered_files(spark, folder).filter(_IS_EXPORT)
    for batch_id, files in ledger.pending(
        exports,
        lambda new_files, num_splits: split_by_arrival_order(
            new_files, "file_id", num_splits
        ),
        num_batches,
    ):
        order_book.apply(batch_id, files)
    return order_book.lines()
