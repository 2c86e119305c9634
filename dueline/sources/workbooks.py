"""Read a workbook's first sheet as rows of strings. Called from tasks, since Spark has no .xlsx reader."""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

# Exceptions raised by the zip and XML readers on a corrupt or truncated workbook.
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ERROR_MARKER = "#N/A"


def iter_sheet_rows(content: bytes) -> Iterator[list[str]]:
    """Yield the header, then each non-empty data row. Missing cells become empty strings."""
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            rows = _Workbook(archive).filled_cells()
            header = next(rows, None)
            if not header:
                return
            columns = range(max(header) + 1)
            yield [header.get(column, "") for column in columns]
            yield from (
                [cells.get(column, "") for column in columns] for cells in rows if cells
            )
    except _CORRUPT_WORKBOOK_ERRORS as exc:
        raise ValueError("not a complete workbook") from exc


class _Workbook:
    def __init__(self, archive: ZipFile):
        self.archive = archive
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        part_paths = {}
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            path = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            part_paths[rel.get("Id")] = part_paths[
                posixpath.basename(rel.get("Type", ""))
            ] = path
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self.sheet = part_paths[
            {name.split("}")[-1]: value for name, value in first_sheet.items()}["id"]
        ]
        self.strings = [
            _extract_rich_text(item)
            for item in self._optional(part_paths, "sharedStrings")
        ]
        self.date_styles = _find_date_styles(self._optional(part_paths, "styles"))
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def _optional(
        self, part_paths: dict[str, str], part_type: str
    ) -> ElementTree.Element:
        path = part_paths.get(part_type, f"xl/{part_type}.xml")
        return ElementTree.fromstring(
            self.archive.read(path) if path in self.archive.namelist() else "<empty/>"
        )

    def filled_cells(self) -> Iterator[dict[int, str]]:
        """Yield the non-empty cell values of each stored row, keyed by column index."""
        for _, row in ElementTree.iterparse(self.archive.open(self.sheet)):
            if row.tag.rpartition("}")[2] != "row":
                continue
            cells, column = {}, -1
            for cell in row:
                column = (
                    _parse_column_index(cell.attrib["r"])
                    if "r" in cell.attrib
                    else column + 1
                )
                if text := self._text(cell):
                    cells[column] = text
            row.clear()
            yield cells

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(_extract_rich_text(item) for item in cell.findall("{*}is"))
        raw_value = cell.findtext("{*}v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "e":
            return _ERROR_MARKER
        if cell_type == "d":
            return raw_value.replace("T", " ")[:19]
        if cell_type == "n" and int(cell.get("s", 0)) in self.date_styles:
            return self._date_text(float(raw_value))
        return raw_value

    def _date_text(self, serial: float) -> str:
        try:
            return (self.epoch + timedelta(seconds=round(serial * 86_400))).isoformat(
                " "
            )
        except OverflowError:
            return _ERROR_MARKER


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        is_date[int(custom_format.attrib["numFmtId"])] = any(
            symbol in symbols for symbol in "dmyhs"
        )
    cell_formats = styles.findall("{*}cellXfs/{*}xf")
    return {
        index
        for index, style in enumerate(cell_formats)
        if is_date.get(int(style.get("numFmtId", 0)))
    }


def _parse_column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1
