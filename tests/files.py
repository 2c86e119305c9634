"""Test helpers for building CSV files, Excel workbooks and file delivery tables."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from dueline.sources.schemas import TABLES
from tests.factories import Tables

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Cell styles 1 and 2 are date formats; style 3 is a number format that could be mistaken for one.
_STYLES = """<numFmts><numFmt numFmtId="164" formatCode="dd\\-mm\\-yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def csv_bytes(rows: Iterable[Sequence], line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode()


def raw_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook from XML fragments. Its first tab is stored in sheet2.xml rather than sheet1.xml."""
    parts = {
        "workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>'
        '<sheet name="Data" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN}"><sheetData/></worksheet>',
        "worksheets/sheet2.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "sharedStrings.xml": f'<sst xmlns="{_MAIN}">{shared_strings_xml}</sst>',
        "styles.xml": f'<styleSheet xmlns="{_MAIN}">{_STYLES}</styleSheet>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def workbook_bytes(rows: Iterable[Sequence]) -> bytes:
    def render_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return raw_workbook(
        "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
    )


def build_export_files(
    tables: Tables, xlsx_tables: Sequence[str] = ()
) -> dict[str, bytes]:
    """Serialize tables as site export files, keyed by file name.

    Headers are unnormalized, and ``row_no`` is implied by record order.
    """
    files = {}
    for name, rows in tables.items():
        table = TABLES[name]
        rows = (
            sorted(rows, key=lambda row: row[5]) if name == "sequenced_orders" else rows
        )
        headers = [
            f" {column.upper().replace('_', ' ', 1)}\n" for column in table.columns
        ]
        records = [headers[::-1], *(row[: len(headers)][::-1] for row in rows)]
        if name in xlsx_tables:
            files[f"{table.stem}.xlsx"] = workbook_bytes(records)
        else:
            files[f"{table.stem}.csv"] = csv_bytes(records)
    return files


def write_files(files: dict[str, bytes], output_dir: Path) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def write_deliveries(
    deliveries: Iterable[tuple[str, str, int, bytes]],
    output_dir: Path,
    table_name: str = "export_files",
) -> str:
    """Write (site, file name, day of October, content) tuples to Parquet, with sequential file IDs starting at 1."""
    sites, file_names, days, contents = zip(*deliveries)
    columns = {
        "file_id": range(1, len(sites) + 1),
        "folder": sites,
        "file_name": file_names,
        "modified_at": [datetime(2025, 10, day, tzinfo=timezone.utc) for day in days],
        "content": contents,
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def site(
    name: str, files: dict[str, bytes], day: int = 5
) -> list[tuple[str, str, int, bytes]]:
    return [(name, file_name, day, content) for file_name, content in files.items()]
