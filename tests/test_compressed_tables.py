"""Tests that CSV output for large inputs is gzip-compressed and contains the same records."""

import csv
import gzip

import pytest

from dueline.factory import load_factory
from dueline.plain_sql import render_statement
from dueline.plans.capacity import build_resource_dispatch_lists
from dueline.plans.route_checks import split_route_mismatches
from dueline.sources import csv_tables
from dueline.sources.exports import export_tables
from dueline.sources.folders import read_tables
from tests.compare import collect_rows
from tests.test_quote_run import records


@pytest.fixture(autouse=True)
def large_input(monkeypatch):
    monkeypatch.setattr(csv_tables, "MOST_ROWS_FOR_PLAIN_TEXT", 10)


def read_gzipped_records(folder):
    """Assert that all part files are gzipped and return their records in file name order."""
    part_files = sorted(folder.glob("part-*"))
    assert {part.suffix for part in part_files} == {".gz"}, folder.name
    texts = (gzip.decompress(part.read_bytes()).decode() for part in part_files)
    return [
        record
        for text in texts
        for record in csv.DictReader(text.splitlines(keepends=True))
    ]


def test_gzipped_export_round_trip_preserves_queue_order(spark, awkward, tmp_path):
    export_tables(read_tables(spark, awkward, ["sequenced_orders"]), str(tmp_path))
    before, after = (
        collect_rows(
            load_factory(spark, folder, ["sequenced_orders"])["sequenced_orders"]
            .orderBy("row_no")
            .drop("row_no")
        )
        for folder in (awkward, str(tmp_path))
    )
    assert before == after and len(
        read_gzipped_records(tmp_path / "Sequenced_Orders.csv")
    ) == len(before)


def test_gzipped_dispatch_lists_are_sorted_by_position(spark, workshop, tmp_path):
    build_resource_dispatch_lists(spark, workshop, str(tmp_path))
    written = [
        (record["position"], record["order_id"])
        for record in read_gzipped_records(tmp_path / "dispatch_lists/ccr_id=1")
    ]
    assert written == [("1", "SO1"), ("2", "SO2"), ("3", "SO3")]


def test_mismatched_loads_are_gzipped(spark, workshop, tmp_path):
    split_route_mismatches(spark, workshop, str(tmp_path))
    written = [
        record["order_id"]
        for record in read_gzipped_records(tmp_path / "df_route_mismatch.csv")
    ]
    assert sorted(written) == ["SO1", "SO1", "SO3", "SO3"]
