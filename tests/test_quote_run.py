"""End-to-end tests from input files to output files. The malformed exports are synthetic."""

import csv
import logging
import random
from contextlib import suppress

import duckdb
import pytest

from dueline.__main__ import main
from dueline.factory import load_factory
from dueline.plain_sql import render_statement
from dueline.plans.capacity import build_resource_dispatch_lists
from dueline.plans.route_checks import split_route_mismatches, quarantine_unmapped_items
from dueline.sources import csv_tables
from dueline.sources.decoding import iter_csv_rows
from dueline.sources.exports import export_tables
from dueline.sources.folders import read_tables
from dueline.sources.schemas import TABLES
from tests.compare import assert_same_rows, connect, collect_rows
from tests.files import csv_bytes, workbook_bytes, write_files

TODAY = "17-10-2025"
SEQUENCED_HEADER = ["order_id", "item_id", "cr_duedate", "seq", "plant_id"]


def records(folder):
    """Read the records from a folder of CSV part files in file name order."""
    texts = (
        part.read_text(encoding="utf-8") for part in sorted(folder.glob("part-*.csv"))
    )
    return [
        record
        for text in texts
        for record in csv.DictReader(text.splitlines(keepends=True))
    ]


def read_output_files(pattern):
    """Read output files with DuckDB, as an external consumer would."""
    if pattern.endswith(".parquet"):
        return duckdb.read_parquet(pattern, union_by_name=True)
    return duckdb.read_csv(
        pattern, header=True, all_varchar=True, sep=",", quotechar='"', escapechar='"'
    )


def assert_files_match_sql(pattern, sql, folder):
    expected = connect(folder).sql(sql)
    cast_exprs = ", ".join(
        f"{name}::{data_type}"
        for name, data_type in zip(expected.columns, expected.types)
    )
    assert_same_rows(
        read_output_files(pattern).select(cast_exprs).fetchall(), expected.fetchall()
    )


def test_cli_runs_quote_job(spark, workshop, tmp_path, monkeypatch):
    monkeypatch.setattr("dueline.__main__.build_session", lambda: spark)
    main([workshop, str(tmp_path), "--today", TODAY, "--mode", "bom", "--check-routes"])
    assert [record["due_date"] for record in records(tmp_path / "df_duedate.csv")] == [
        "30-11-2025"
    ]
    assert {
        record["order_id"] for record in records(tmp_path / "df_route_mismatch.csv")
    } == {"SO1", "SO3"}
    with pytest.raises(SystemExit):
        main([workshop, str(tmp_path), "--today", "2025-10-17"])


@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        ("FOL_Data.csv", b"ccr_id,CCR ID,fol_in_days\n", "colliding"),
        ("FOL_Data.csv", b"", "no header"),
        ("FOL_Data.csv", b"ccr_id,fol_in_days\n1,2,5\n", "longer than"),
        (
            "FOL_Data.xlsx",
            workbook_bytes([["ccr_id", "fol_in_days"]])[:-30],
            "unreadable",
        ),
    ],
    ids=["colliding", "empty", "overlong", "cut"],
)
def test_malformed_table_error_includes_file_name(
    spark, tmp_path, name, content, message
):
    with pytest.raises(Exception, match=f"{name}.*{message}"):
        read_tables(spark, write_files({name: content}, tmp_path), ["fol_data"])


@pytest.fixture
def reader(spark, monkeypatch):
    """Return a Spark session that reads files in very small splits and chunks."""
    monkeypatch.setattr(csv_tables, "LINES_PER_CHUNK", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def assert_matches_small_file_reader(session, content, folder):
    header, *expected = iter_csv_rows(content)
    column_names, actual_df = csv_tables.read_export(
        session, write_files({"a.csv": content}, folder)
    )
    assert column_names == header
    padded = [
        tuple(field or None for field in fields + [""] * (len(header) - len(fields)))
        for fields in expected
    ]
    assert [
        row[:-2] for row in collect_rows(actual_df.orderBy("source_offset"))
    ] == padded


@pytest.mark.parametrize("session", ["spark", "reader"])
@pytest.mark.parametrize("seed", range(2))
def test_random_valid_csv_matches_small_file_reader(request, tmp_path, session, seed):
    rng = random.Random(seed)
    header = b"\n\r\n" * seed + b'a,"b\n",c,d\n'
    valid_records = []
    for _ in range(3_000):
        tokens = rng.choices(
            ['"', '""', ",", ',"', "\n", "\r", "\r\n", "x", "é", " "], k=9
        )
        record = "".join(tokens).encode() + b"\n"
        with suppress(ValueError):
            list(iter_csv_rows(header + record))
            valid_records.append(record)
    content = header + b"".join(valid_records) + b'"NA\r",1\nlast' + b"\r" * seed
    assert_matches_small_file_reader(
        request.getfixturevalue(session), content, tmp_path
    )


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        (b"A,2,", "record longer than header"),
        (b"A,,5", "record longer than header"),
        (b"A,2,,9", "record longer than header"),
        (b'"A,2', "unclosed quote"),
        ("Aé,2".encode("latin-1"), "invalid UTF-8"),
    ],
)
def test_malformed_record_raises_same_error_for_any_file_or_split_size(
    spark, reader, tmp_path, record, fault
):
    for session, padding in ((spark, b"B,1\n"), (reader, b"B,1\n" * 900)):
        content = b"item_code,item_type_id\n" + padding + record + b"\n" + padding
        with pytest.raises(ValueError, match=fault):
            list(iter_csv_rows(content))
        with pytest.raises(Exception, match=f"Master_Item.csv is unreadable: {fault}"):
            read_tables(
                session,
                write_files({"Master_Item.csv": content}, tmp_path),
                ["master_item"],
            )


def test_quotes_in_unquoted_fields_are_literal(reader, tmp_path):
    folder = write_files(
        {"Master_Item.csv": b'item_code,item_type_id\npipe 5",1\nrod,2\npipe 7",3\n'},
        tmp_path,
    )
    items_df = load_factory(reader, folder, ["master_item"])["master_item"]
    assert_same_rows(items_df, [('pipe 5"', 1), ("rod", 2), ('pipe 7"', 3)])


def test_rejects_part_files_that_do_not_match_header(reader, tmp_path):
    header = b"ccr_id,fol_in_days\n"
    for case, part in enumerate([header + b"1,2,5\n", b"fol_in_days,ccr_id\n1,2\n"]):
        write_files(
            {"a.csv": header + b"1,2\n", "b.csv": part},
            tmp_path / f"{case}/FOL_Data.csv",
        )
        with pytest.raises(Exception, match="header"):
            read_tables(reader, f"{tmp_path}/{case}", ["fol_data"])


def test_export_dialects(reader, tmp_path):
    header = b'\xef\xbb\xbf" Item \ncode ",Item-Type-Id,note\r\n'
    content = header + b'"a\r\n\nb",1,"x"\r\n\r\n"c""\\",2\r\n#d\r\n 007 ,"4"\nNA,5.5,'
    factory = load_factory(
        reader, write_files({"Master_Item.csv": content}, tmp_path), ["master_item"]
    )
    assert_same_rows(
        factory["master_item"],
        [("a\r\n\nb", 1), ('c"\\', 2), ("#d", None), ("007", 4), (None, None)],
    )


def test_records_are_numbered_by_file_name_then_offset(reader, tmp_path):
    item_id = 'A,\n"B"\n\nC'
    seq_ranges = {
        "a part.csv": range(5),
        "b.csv": range(5, 900),
        "c.csv": range(0),
        "d.csv": range(900, 1000),
    }
    part_files = {
        name: csv_bytes(
            [SEQUENCED_HEADER, *(("SO", item_id, "", seq, 1) for seq in seq_range)]
        )
        for name, seq_range in seq_ranges.items()
    }
    write_files(part_files, tmp_path / "Sequenced_Orders.csv")
    factory = load_factory(reader, str(tmp_path), ["sequenced_orders"])
    by_row_no = {
        row[0]: row[1:]
        for row in collect_rows(
            factory.select("sequenced_orders", "row_no", "item_id", "seq")
        )
    }
    assert [by_row_no[row_no] for row_no in sorted(by_row_no)] == [
        (item_id, seq) for seq in range(1000)
    ]


def test_exported_tables_round_trip(spark, awkward, tmp_path):
    export_tables(read_tables(spark, awkward, TABLES), str(tmp_path))
    before = load_factory(spark, awkward)
    after = load_factory(spark, str(tmp_path))
    for name in TABLES.keys() - {"sequenced_orders"}:
        assert_same_rows(after[name], collect_rows(before[name]))
    sorted_rows = (
        collect_rows(factory["sequenced_orders"].orderBy("row_no").drop("row_no"))
        for factory in (before, after)
    )
    assert next(sorted_rows) == next(sorted_rows)


def test_mismatched_loads_are_written_with_remarks(spark, workshop, tmp_path):
    split_route_mismatches(spark, workshop, str(tmp_path))
    written = [
        (record["order_id"], record["remarks"])
        for record in records(tmp_path / "df_route_mismatch.csv")
    ]
    assert sorted(written) == [
        (order_id, "Parent Child route mismatch")
        for order_id in ("SO1", "SO1", "SO3", "SO3")
    ]


def test_quarantined_and_mapped_outputs_cover_all_operations(spark, awkward, tmp_path):
    quarantine_unmapped_items(spark, awkward, str(tmp_path))
    assert_files_match_sql(
        f"{tmp_path}/*_operations/*.parquet",
        render_statement("order_operations"),
        awkward,
    )


def test_dispatch_lists_are_sorted_by_position(spark, awkward, tmp_path):
    dispatch_df = build_resource_dispatch_lists(spark, awkward, str(tmp_path))
    for resource, row_count in collect_rows(dispatch_df.groupBy("ccr_id").count()):
        written = records(tmp_path / f"dispatch_lists/ccr_id={resource}")
        assert [int(record["position"]) for record in written] == list(
            range(1, row_count + 1)
        )
