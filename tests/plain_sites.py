"""Pure-Python reference implementation of the file ingestion jobs, computing expected results file by file."""

from __future__ import annotations

import io
import re
from datetime import datetime, timedelta
from html import unescape
from pathlib import Path
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from dueline.functions.text import NULL_STRINGS, MISSING_MARKERS
from dueline.plain_sql import render_statement
from tests.compare import connect
from tests.factories import write_parquet

_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|((?!")[^,\n]*?))(,|\r?\n)')
_INTEGER = re.compile(r"[+-]?[0-9]+").fullmatch
_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?").fullmatch


def _parse_csv(content: bytes) -> list[list[str]]:
    text, rows, offset = content.decode("utf-8-sig") + "\n", [[]], 0
    while offset < len(text):
        if not (field := _FIELD_PATTERN.match(text, offset)):
            return []
        rows[-1].append(field[2] if field[1] is None else field[1].replace('""', '"'))
        rows += [] if field[3] == "," else [[]]
        offset = field.end()
    rows = [row for row in rows if row not in ([], [""])]
    return rows if all(len(row) <= len(rows[0]) for row in rows) else []


def _parse_workbook(content: bytes) -> list[list[str]]:
    with ZipFile(io.BytesIO(content)) as archive:
        parts = {
            Path(name).name: archive.read(name).decode() for name in archive.namelist()
        }

    def find_elements(tag: str, xml: str) -> list[tuple[dict, str]]:
        matches = re.findall(rf"<{tag}\b([^>]*?)(?:/>|>(.*?)</{tag}>)", xml, re.S)
        return [
            (dict(re.findall(r'(\S+)="(.*?)"', attributes)), inner)
            for attributes, inner in matches
        ]

    def extract_text(xml: str, tag: str = "t") -> str:
        return unescape("".join(inner for _, inner in find_elements(tag, xml)))

    def parse_cell(attributes: dict, xml: str) -> str:
        raw_value = extract_text(xml, "v")
        cell_type = attributes.get("t", "n")
        if (
            cell_type == "n"
            and raw_value
            and formats[int(attributes.get("s", 0))] in ("14", "22", "164")
        ):
            return str(
                datetime(1899, 12, 30)
                + timedelta(seconds=round(float(raw_value) * 86_400))
            )
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        return {
            "inlineStr": extract_text(xml),
            "b": str(raw_value == "1"),
            "e": "#N/A",
        }.get(cell_type, raw_value)

    shared_strings = [
        extract_text(inner)
        for _, inner in find_elements("si", parts.get("sharedStrings.xml", ""))
    ]
    formats = [
        style["numFmtId"]
        for style, _ in find_elements(
            "xf", find_elements("cellXfs", parts["styles.xml"])[0][1]
        )
    ]
    relationships = find_elements("Relationship", parts["workbook.xml.rels"])
    targets = {rel["Id"]: Path(rel["Target"]).name for rel, _ in relationships}
    sheet = parts[targets[find_elements("sheet", parts["workbook.xml"])[0][0]["r:id"]]]
    rows = [
        {cell["r"][0]: parse_cell(cell, xml) for cell, xml in find_elements("c", row)}
        for _, row in find_elements("row", sheet)
    ]
    return [
        [row.get(letter, "") for letter in rows[0]] for row in rows if any(row.values())
    ]


def _parse_timestamp(text: str) -> datetime | None:
    for date_format in ("%d-%m-%Y", "%d/%m/%Y", "%Y-%m-%d"):
        for time_format in ("", " %H:%M", " %H:%M:%S"):
            try:
                return datetime.strptime(text, date_format + time_format)
            except ValueError:
                continue
    return None


def _clean(value: str | None) -> str | None:
    return None if value is None or value.strip() in NULL_STRINGS else value.strip()


def _parse_number(value: str | None, data_type: str) -> float | None:
    is_number, convert = (_DECIMAL, float) if data_type == "double" else (_INTEGER, int)
    return convert(value) if is_number(_clean(value) or "") else None


class File:
    def __init__(self, file_id, folder, file_name, modified_at, content):
        self.id = file_id
        self.site = folder
        self.name = file_name
        self.age = (modified_at, file_id)
        try:
            rows = {".csv": _parse_csv, ".xlsx": _parse_workbook}.get(
                Path(file_name).suffix, lambda _: []
            )(content)
        except (UnicodeDecodeError, BadZipFile):
            rows = []
        self.headers, *records = rows or [[]]
        self.names = [
            re.sub("[ -]", "_", header.strip().lower()).replace("\n", "")
            for header in self.headers
        ]
        self.length = len(records)
        self.columns = [
            [
                (
                    row[index]
                    if index < len(row) and row[index] not in MISSING_MARKERS
                    else None
                )
                for row in records
            ]
            for index in range(len(self.headers))
        ]
        self.types = list(map(self._type, self.names, self.columns))

    @staticmethod
    def _type(name: str, values: list) -> str:
        non_blank_values = [
            value.strip() for value in values if value and value.strip()
        ]
        if "date" in name or "timestamp" in name:
            return "timestamp"
        if non_blank_values and all(
            _INTEGER(value) and -(2**63) <= int(value) < 2**63
            for value in non_blank_values
        ):
            return "bigint"
        return "double" if all(map(_DECIMAL, non_blank_values)) else "string"

    def column(self, name: str) -> list:
        return self.columns[self.names.index(name)]

    def cells(self) -> list[tuple]:
        return [
            (row_no, index, value)
            for index, values in enumerate(self.columns)
            for row_no, value in enumerate(values, 1)
        ]
