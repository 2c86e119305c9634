"""Decode many small CSV files and workbooks, each with its own header, in one Spark pass.

Each file is decoded into *blocks*: rows that hold a bounded number of records plus the file's header.
This keeps row size independent of file size, and maps cells to their headers without a join.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from dueline.functions.text import normalize_column_name, nullify_missing_markers
from dueline.session import get_shuffle_partitions
from dueline.sources.workbooks import iter_sheet_rows

RECORDS_PER_BLOCK = 2_000
_RECORDS_PER_BATCH = 50_000

_STRING_LIST_TYPE = pa.list_(pa.string())
_FILE_FIELDS = pa.struct(
    {
        "fault": pa.string(),
        "headers": _STRING_LIST_TYPE,
        "column_names": _STRING_LIST_TYPE,
        "record_count": pa.int64(),
        "skipped": pa.int64(),
    }
)
_RECORDS_FIELD = pa.field("records", pa.list_(_STRING_LIST_TYPE))

# Valid UTF-8 never decodes to lone surrogates, so they are safe to use as sentinels while parsing.
_LONE_CR, _END_OF_FILE = chr(0xD800), chr(0xD801)


def iter_csv_rows(content: bytes) -> Iterator[list[str]]:
    """Yield the header, then each record. Records are terminated by LF, CRLF or a CR at the end of the file.

    Blank lines are skipped, and a quote is special only at the start of a field.
    """
    try:
        text, lone_cr_count = re.subn(
            r"\r(?!\n|\Z)", _LONE_CR, content.decode("utf-8-sig")
        )
    except UnicodeDecodeError:
        raise ValueError("invalid UTF-8") from None
    csv.field_size_limit(max(len(text) + 1, csv.field_size_limit()))
    num_columns = 0
    # Append a sentinel line to detect an unclosed quote, which turns its comma into field content.
    lines = itertools.chain(io.StringIO(text, newline="\n"), [f",{_END_OF_FILE}"])
    for fields in filter(None, csv.reader(lines)):
        if fields[-1] == _END_OF_FILE:
            return
        if fields[-1].endswith(_END_OF_FILE):
            raise ValueError("unclosed quote")
        num_columns = num_columns or len(fields)
        if len(fields) > num_columns:
            raise ValueError("record longer than header")
        yield (
            [field.replace(_LONE_CR, "\r") for field in fields]
            if lone_cr_count
            else fields
        )


def _decode_file_blocks(file_name: str, content: bytes) -> list[tuple[dict, pa.Array]]:
    """Decode a file into one or more blocks. A parse error anywhere in the file discards all its records."""
    rows = (
        iter_csv_rows(content)
        if file_name.endswith(".csv")
        else iter_sheet_rows(content)
    )
    empty_block = pa.array([[]], _RECORDS_FIELD.type)
    try:
        headers = next(rows, None)
        blocks = [
            pa.array([block], _RECORDS_FIELD.type)
            for block in itertools.batched(rows, RECORDS_PER_BLOCK)
        ]
    except ValueError as error:
        return [({"fault": str(error), "skipped": 0}, empty_block)]
    if headers is None:
        return [({"fault": "no header", "skipped": 0}, empty_block)]
    metadata = {
        "headers": headers,
        "column_names": [normalize_column_name(header) for header in headers],
        "record_count": sum(len(block.values) for block in blocks),
    }
    return [
        ({**metadata, "skipped": index * RECORDS_PER_BLOCK}, block)
        for index, block in enumerate(blocks or [empty_block])
    ]


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns("content")
        buffer = []
        record_count = 0
        for index, (name, content) in enumerate(
            zip(batch["file_name"], batch["content"])
        ):
            for metadata, block in _decode_file_blocks(name.as_py(), content.as_py()):
                buffer.append((index, metadata, block))
                record_count += len(block.values)
                if record_count >= _RECORDS_PER_BATCH:
                    yield _build_record_batch(passthrough, buffer)
                    buffer, record_count = [], 0
        if buffer:
            yield _build_record_batch(passthrough, buffer)


def _build_record_batch(
    passthrough: pa.RecordBatch, blocks: list[tuple[int, dict, pa.Array]]
) -> pa.RecordBatch:
    indexes, metadata, record_arrays = zip(*blocks)
    columns = [
        *passthrough.take(list(indexes)).columns,
        *pa.array(metadata, _FILE_FIELDS).flatten(),
        pa.concat_arrays(record_arrays),
    ]
    return pa.record_batch(
        columns,
        names=[*passthrough.schema.names, *_FILE_FIELDS.names, _RECORDS_FIELD.name],
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Decode the .csv and .xlsx files in a DataFrame of ``file_name`` and ``content`` into blocks.

    All other columns are passed through. Each block adds its file's ``fault`` (null if readable),
    ``headers``, normalized ``column_names`` and ``record_count``, plus its own ``records`` and their
    offset in the file, ``skipped``. Decoding costs far more than shuffling the bytes, so the files are
    always repartitioned evenly first.
    """
    schema = StructType(
        [
            *files.drop("content").schema,
            *from_arrow_schema(pa.schema([*_FILE_FIELDS, _RECORDS_FIELD])),
        ]
    )
    tabular_files = files.where(
        "endswith(file_name, '.csv') OR endswith(file_name, '.xlsx')"
    )
    repartitioned = tabular_files.repartition(
        get_shuffle_partitions(files.sparkSession), *files.drop("content").columns
    )
    return repartitioned.mapInArrow(_decode_batches, schema)


def get_file_summaries(blocks: DataFrame) -> DataFrame:
    """Return one row per decoded file, without its records."""
    return blocks.where("skipped = 0").drop("skipped", "records")


def explode_file_records(blocks: DataFrame) -> DataFrame:
    """Return one row per record, with its 1-based ``record_no`` and its ``fields``."""
    records = blocks.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (index, fields)"
    )
    return records.selectExpr(
        "* EXCEPT (skipped, index)", "skipped + index + 1 AS record_no"
    )


def explode_file_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per record and header column. ``value`` is null if absent or a missing-value marker."""
    cells = explode_file_records(blocks).selectExpr(
        "* EXCEPT (headers)", "posexplode(headers) AS (index, header)"
    )
    return cells.selectExpr(
        "* EXCEPT (column_names, fields, index)",
        "index + 1 AS column_no",
        "column_names[index] AS column_name",
        f"{nullify_missing_markers('get(fields, index)')} AS value",
    )
