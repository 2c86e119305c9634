"""Test decoding, selection, validation and type inference of delivered files. The malformed files are synthetic."""

from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dueline.plans import site_files
from dueline.plans.order_deliveries import OrderBook, merge_order_deliveries
from dueline.sources.decoding import RECORDS_PER_BLOCK, iter_csv_rows
from dueline.sources.folders import read_delivered_files
from dueline.sources.schemas import TABLES
from dueline.sources.workbooks import iter_sheet_rows
from tests import factories
from tests.compare import assert_same_rows, collect_rows
from tests.files import (
    csv_bytes,
    build_export_files,
    raw_workbook,
    site,
    workbook_bytes,
    write_deliveries,
)


def table_strategy(alphabet, min_size=0):
    return st.lists(
        st.lists(st.text(alphabet, min_size=min_size), min_size=3, max_size=3),
        min_size=1,
    )


def write_single_site(tmp_path, files):
    return write_deliveries(site("north", files), tmp_path / "input")


@given(table_strategy('a,"\\\r\n é\u2028'))
def test_csv_round_trip(rows):
    assert list(iter_csv_rows(csv_bytes(rows))) == rows


@given(table_strategy('a<&"\n é', min_size=1))
def test_workbook_round_trip(rows):
    assert list(iter_sheet_rows(workbook_bytes(rows))) == rows


def test_csv_ingestion_parses_cells_and_quarantines_malformed_files(spark, tmp_path):
    files = {
        "good.csv": b'\xef\xbb\xbf a ,"b\nc"\r\n\r\n"x,""y""", NA\n"NA"\n1\r2,\\',
        "header.csv": b"a,b\n",
        "empty.csv": b"\n",
        "latin.csv": "a\né\n".encode("latin-1"),
        "cut.csv": b'a,b\n1,"open\n',
        "long.csv": b"a,b\n1,2\n1,2,\n",
        "shouted.CSV": b"a\n1\n",
    }
    cells_df = site_files.ingest_csv_files(
        spark, write_single_site(tmp_path, files), str(tmp_path)
    )
    records = [('x,"y"', " NA"), (None, None), ("1\r2", "\\")]
    expected = [
        (1, record_no, column_no, header, value)
        for record_no, record in enumerate(records, 1)
        for column_no, (header, value) in enumerate(zip([" a ", "b\nc"], record), 1)
    ]
    assert_same_rows(cells_df, expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantined_csv_files").select(
            "file_id", "reason"
        ),
        [
            (3, "no header"),
            (4, "invalid UTF-8"),
            (5, "unclosed quote"),
            (6, "record longer than header"),
        ],
    )


def test_record_numbers_are_preserved_across_blocks(spark, tmp_path):
    numbers = range(1, 2 * RECORDS_PER_BLOCK + 2)
    folder = write_single_site(
        tmp_path, {"long.csv": csv_bytes([["no"], *([number] for number in numbers)])}
    )
    cells_df = site_files.ingest_csv_files(spark, folder).select("record_no", "value")
    assert sorted(collect_rows(cells_df)) == [
        (number, str(number)) for number in numbers
    ]


def test_workbook_ingestion_parses_cells_and_quarantines_malformed_files(
    spark, tmp_path
):
    shared_strings = "<si><t> a </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t>NULL</t></si>"
    sheet = """
        <row><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" s="1"/></row>
        <row><c r="B2" s="1"><v>45947.499999</v></c><c r="D2"><v>9</v></c></row>
        <row><c r="A3" s="2"/></row>
        <row><c r="A5" t="b"><v>0</v></c><c r="B5" s="3"><f>1+1</f><v>2.50</v></c></row>
        <row><c r="A6" t="e"><v>#DIV/0!</v></c></row>
        <row><c r="A7" t="s"><v>2</v></c><c r="B7" s="2"><v>1</v></c></row>"""
    workbook = raw_workbook(sheet, shared_strings)
    files = {
        "good.xlsx": workbook,
        "cut.xlsx": workbook[:-40],
        "empty.xlsx": raw_workbook(""),
        "text.xlsx": b"a,b\n",
    }
    cells_df = site_files.ingest_workbooks(
        spark, write_single_site(tmp_path, files), str(tmp_path)
    )
    assert [row[1:] for row in sorted(collect_rows(cells_df))] == [
        (1, 1, " a ", None),
        (1, 2, "rich", "2025-10-17 12:00:00"),
        (2, 1, " a ", "False"),
        (2, 2, "rich", "2.50"),
        (3, 1, " a ", None),
        (3, 2, "rich", None),
        (4, 1, " a ", None),
        (4, 2, "rich", "1899-12-31 00:00:00"),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantined_xlsx_files").select("file_id"),
        [(2,), (3,), (4,)],
    )


def test_types_are_inferred_from_all_values_and_then_applied(spark, tmp_path):
    noon = datetime(2025, 4, 3, 12)
    columns = {
        " Lot-No ": ("lot_no", "bigint", [" 007", "-8", " "], [7, -8, None]),
        "Weight": ("weight", "double", ["1", "2.5e0", "N/A"], [1.0, 2.5, None]),
        "Huge": (
            "huge",
            "double",
            ["1", "9223372036854775808", ""],
            [1.0, 2.0**63, None],
        ),
        "Unused": ("unused", "double", ["", " ", "null"], [None, None, None]),
        "Grade": ("grade", "string", ["1", "12D", "none"], ["1", "12D", "none"]),
        "GRADE": ("grade", "string", ["1", "NaT", " nan"], ["1", None, None]),
        "Updated \nby": (
            "updated_by",
            "timestamp",
            ["desk", "45750", "3/4/2025 12:00"],
            [None, None, noon],
        ),
    }
    content = csv_bytes(
        [list(columns), *zip(*(raw for _, _, raw, _ in columns.values()))]
    )
    folder = write_single_site(
        tmp_path, {"FOL_Data.csv": content, "bare.xlsx": workbook_bytes([["Qty"]])}
    )
    expected_types = [
        (1, column_no, name, dtype)
        for column_no, (name, dtype, _, _) in enumerate(columns.values(), 1)
    ]
    assert_same_rows(
        site_files.infer_column_types(spark, folder),
        [*expected_types, (2, 1, "qty", "double")],
    )

    field_types = ["string", "bigint", "double", "timestamp"]
    expected = [
        (
            "north",
            "FOL_Data",
            record_no,
            column_no,
            name,
            *(value if dtype == t else None for t in field_types),
        )
        for column_no, (name, dtype, _, values) in enumerate(columns.values(), 1)
        for record_no, value in enumerate(values, 1)
    ]
    assert_same_rows(
        site_files.clean_exported_tables(spark, folder, str(tmp_path)), expected
    )
    assert (tmp_path / "cleaned_tables/table_name=FOL_Data").is_dir()


def test_numeric_conversion_requires_ratio_strictly_above_threshold(spark, tmp_path):
    columns = [
        ["1", "2", "3", "4", "x"],
        ["1", " 2.5", "-3", "4-", "5", "NaT"],
        ["1.2.3", "--1", "-", "+1", "1e3", ""],
    ]
    files = {
        f"{number}.csv": csv_bytes([["lot", "n"], *([value, 1] for value in values)])
        for number, values in enumerate(columns)
    }
    folder = write_single_site(tmp_path, files)
    assert_same_rows(
        site_files.infer_majority_numeric(spark, folder, str(tmp_path)),
        [
            (1, 1, "lot", 5, 4, False, 0),
            (2, 1, "lot", 6, 5, True, 1),
            (3, 1, "lot", 6, 0, False, 0),
        ],
    )
    converted_df = spark.read.parquet(f"{tmp_path}/converted_columns").orderBy(
        "record_no"
    )
    assert [value for (value,) in collect_rows(converted_df.select("value"))] == [
        1,
        2.5,
        -3,
        None,
        5,
        None,
    ]
    low_threshold_df = site_files.infer_majority_numeric(spark, folder, threshold=0.5)
    assert sorted(
        collect_rows(low_threshold_df.filter("converted").select("file_id"))
    ) == [(1,), (2,)]


@pytest.fixture
def untidy_sites(tmp_path):
    valid_files = build_export_files(factories.workshop())
    deliveries = [
        ("south", "FOL_Data.csv", 1, b""),
        ("south", "FOL_Data.xlsx", 9, workbook_bytes([["ccr_id", "fol_in_days"]])),
        ("south", "Master_Item.csv", 9, b"item_code\n"),
        ("south", "Master_Item.csv", 9, b"Item Code,item-code,x,X,x\nA\n"),
        ("south", "Master_Item.csv", 2, valid_files["Master_Item.csv"]),
        ("south", "route_details.csv", 9, valid_files["Route_Details.csv"]),
        ("west", "notes.txt", 1, b"nothing yet"),
        *site(
            "south",
            {
                name: valid_files[name]
                for name in valid_files
                if not name.startswith(("FOL", "Master_Item", "Route"))
            },
        ),
        *site("north", valid_files),
    ]
    return write_deliveries(deliveries, tmp_path / "input")


def test_file_selection_prefers_csv_then_latest_timestamp_then_last_arrival(
    spark, untidy_sites, tmp_path
):
    tables = {
        row[:2]: row[2:]
        for row in collect_rows(
            site_files.load_table_sets(spark, untidy_sites, str(tmp_path))
        )
    }
    assert len(tables) == 3 * len(TABLES)
    assert tables["south", "FOL_Data"] == ("unreadable", 1, "FOL_Data.csv", None, None)
    assert tables["south", "Master_Item"] == ("loaded", 4, "Master_Item.csv", 1, 5)
    assert tables["south", "Route_Details"] == ("missing", None, None, None, None)
    findings_df = spark.read.parquet(f"{tmp_path}/load_findings").select(
        "folder", "severity"
    )
    assert_same_rows(findings_df, [("south", "warning"), ("west", "error")])


def test_schema_validation_checks_only_selected_files(spark, untidy_sites):
    assert_same_rows(
        site_files.check_required_columns(spark, untidy_sites),
        [
            ("south", "FOL_Data", "unreadable_file", ""),
            ("south", "Route_Details", "missing_file", ""),
            ("south", "Master_Item", "missing_column", "item_type_id"),
            ("south", "Master_Item", "repeated_column", "item_code"),
            ("south", "Master_Item", "repeated_column", "x"),
            *(("west", table.stem, "missing_file", "") for table in TABLES.values()),
        ],
    )


def test_order_export_merge_is_idempotent_and_independent_of_batch_order(
    spark, tmp_path
):
    header = ["Order Id", "Item Id", "pending_ccr_qty"]
    deliveries = [
        (
            "north",
            "OrderData.csv",
            2,
            csv_bytes([header, ["1", "A", 10], ["2", "A", 20], [None, "A", 1]]),
        ),
        ("south", "OrderData.csv", 2, csv_bytes([header, ["1", "A", 77]])),
        (
            "north",
            "OrderData.xlsx",
            3,
            workbook_bytes(
                [header, [" 1", "A", 9], ["1", "A", 8], ["03", "B", "some"]]
            ),
        ),
        (
            "north",
            "OrderData.csv",
            1,
            csv_bytes([header, ["1", "A", 11], ["0", "A", 5]]),
        ),
        (
            "north",
            "OrderData.csv",
            9,
            csv_bytes([[*header, "order-id"], ["1", "A", 0, "1"]]),
        ),
        ("south", "OrderData.csv", 3, csv_bytes([header])),
    ]
    expected = [
        ("north", "0", "A", 5.0, 4, 1, False),
        ("north", "1", "A", 8.0, 3, 3, True),
        ("north", "2", "A", 20.0, 1, 1, False),
        ("north", "03", "B", None, 3, 1, True),
        ("south", "1", "A", 77.0, 2, 1, False),
    ]
    folder = write_deliveries(deliveries, tmp_path / "input")
    for _ in range(2):
        assert_same_rows(merge_order_deliveries(spark, folder, str(tmp_path)), expected)
    files_df = read_delivered_files(spark, folder)
    reversed_order_book = OrderBook(spark, f"{tmp_path}/backwards")
    reversed_order_book.apply(0, files_df.filter("file_id > 2"))
    reversed_order_book.apply(1, files_df.filter("file_id <= 2"))
    assert_same_rows(reversed_order_book.lines(), expected)


def test_failed_casts_to_declared_types_are_reported(spark, tmp_path, caplog):
    files = {
        "Master_Plant.csv": b"plant_id,is_valid,plant_code,Plant Code,more\n007,1\n 100.0 ,3000000000\nx,N/A\n NaT \n",
        "FOL_Data.csv": b"ccr_id\n",
        "OrderData.csv": b'"cut',
    }
    assert_same_rows(
        site_files.lost_value_report(spark, write_single_site(tmp_path, files)).drop(
            "folder"
        ),
        [
            ("Master_Plant", "plant_id", 4, 1, 2, 2, "100.0"),
            ("Master_Plant", "is_valid", 4, 2, 1, 2, "3000000000"),
            ("FOL_Data", "ccr_id", 0, 0, 0, None, None),
        ],
    )
    assert "3 delivered values" in caplog.text
