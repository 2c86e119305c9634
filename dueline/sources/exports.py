"""Write factory tables as a folder of CSV exports, the interchange format used by planning systems."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from dueline.sources.csv_tables import needs_compression, write_csv
from dueline.sources.schemas import TABLES
from dueline.sources.workspace import run_concurrently


def export_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table under its file stem. Sequenced rows are sorted by ``row_no``, which is then dropped.

    The part files of a large export are gzipped.
    """
    compress = needs_compression(tables.values())

    def export_table(name: str, rows: DataFrame) -> None:
        records = (
            rows.orderBy("row_no").drop("row_no") if "row_no" in rows.columns else rows
        )
        write_csv(records, f"{folder}/{TABLES[name].stem}.csv", compress=compress)

    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark, *(partial(export_table, name, rows) for name, rows in tables.items())
    )
