"""Discover and read the exported factory tables in an input folder."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterable
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from dueline.functions.text import normalize_column_name
from dueline.operators.cleaning import clean_table
from dueline.session import enable_skew_join_optimization, tune_partitions
from dueline.sources.csv_tables import read_export
from dueline.sources.decoding import (
    decode_files,
    explode_file_records,
    get_file_summaries,
)
from dueline.sources.filesystem import exists, list_names, get_size_bytes
from dueline.sources.schemas import DELIVERED_FILES, TABLES, Table
from dueline.sources.workspace import frees_scratch, materialize, run_concurrently

log = logging.getLogger(__name__)

# Size of the row number range reserved for each file of a table.
_ROW_NUMBERS_PER_FILE = 1 << 40


def read_tables(
    spark: SparkSession,
    folder: str,
    required: Iterable[str],
    *,
    expected: Iterable[str] = (),
    clean: bool = False,
    with_extras: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Return the required tables by name: declared columns with normalized names, and raw values unless ``clean``.

    The lookup order is ``STEM.csv``, ``STEM.xlsx``, ``STEM.parquet``, then ``name.parquet``; each may be
    one file or a folder of part files. A missing folder, required table or required column raises an error.
    A missing table that is only ``expected`` logs a warning. The tables named in ``with_extras`` keep any
    undeclared columns, uncleaned, in an ``extras`` struct.
    """
    enable_skew_join_optimization(spark)
    if not exists(spark, folder):
        raise FileNotFoundError(f"input folder not found: {folder}")
    entries = set(list_names(spark, folder))
    entry_by_table = {
        name: _choose_entry(entries, table.stem, name) for name, table in TABLES.items()
    }
    required = list(dict.fromkeys(required))
    if missing := [TABLES[name].stem for name in required if not entry_by_table[name]]:
        raise FileNotFoundError(f"tables missing from {folder}: {', '.join(missing)}")
    for name in expected:
        if not entry_by_table[name]:
            log.warning(
                "%s is missing from %s; this run does not need it",
                TABLES[name].stem,
                folder,
            )
    tune_partitions(
        spark,
        sum(
            get_size_bytes(spark, f"{folder}/{entry_by_table[name]}")
            for name in required
        ),
    )
    readers = (
        partial(
            _read_table,
            spark,
            f"{folder}/{entry_by_table[name]}",
            TABLES[name],
            clean,
            name in with_extras,
        )
        for name in required
    )
    return dict(zip(required, run_concurrently(spark, *readers)))


def read_undeclared_table(spark: SparkSession, folder: str, stem: str) -> DataFrame:
    """Read all columns of a table with any schema, normalizing the column names but not cleaning the values."""
    name = _choose_entry(set(list_names(spark, folder)), stem, stem)
    if not name:
        raise FileNotFoundError(f"{stem} is missing from {folder}")
    headers, records = _read_fields(spark, f"{folder}/{name}")
    return records.select(*records.columns[: len(headers)]).toDF(
        *_standardise_headers(headers, f"{folder}/{name}")
    )


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw files delivered by many small sites, one row per file.

    Uses ``export_files.parquet`` if the folder has one. Otherwise each subfolder is a site,
    and ``file_id`` is a hash of the site, file name, modification time and size, so that a
    resent file counts as a new delivery.
    """
    enable_skew_join_optimization(spark)
    path = f"{folder}/export_files.parquet"
    if exists(spark, path):
        return spark.read.schema(DELIVERED_FILES).parquet(path)
    return (
        spark.read.format("binaryFile")
        .load(f"{folder}/*/*")
        .selectExpr(
            "xxhash64(substring_index(path, '/', -2), modificationTime, length) AS file_id",
            "split_part(path, '/', -2) AS folder",
            "split_part(path, '/', -1) AS file_name",
            "modificationTime AS modified_at",
            "content",
        )
    )


def _choose_entry(entries: set[str], stem: str, name: str) -> str | None:
    candidates = f"{stem}.csv", f"{stem}.xlsx", f"{stem}.parquet", f"{name}.parquet"
    return next((entry for entry in candidates if entry in entries), None)


def _read_table(
    spark: SparkSession, path: str, table: Table, clean: bool, with_extras: bool
) -> DataFrame:
    rows = spark.read.parquet(path) if path.endswith(".parquet") else None
    if path.endswith(".csv"):
        rows = _materialize_table(spark, path, table, with_extras)
    elif rows is None or sorted(rows.columns) != sorted(table.types):
        rows = _read_declared_columns(spark, path, table, with_extras)
    return (
        clean_table(
            rows, table, [name for name in rows.columns if name not in table.types]
        )
        if clean
        else rows
    )


@frees_scratch
def _materialize_table(
    spark: SparkSession, path: str, table: Table, with_extras: bool
) -> DataFrame:
    """Read and materialize a table, because a run scans it several times and text is slow to parse."""
    return materialize(
        _read_declared_columns(spark, path, table, with_extras), table.name
    )


def _read_fields(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the headers, and the records as ``field_0``, ``field_1`` and so on with their source position."""
    if path.endswith(".csv"):
        return read_export(spark, path)
    return (
        _read_workbooks(spark, path)
        if path.endswith(".xlsx")
        else _read_parquet(spark, path)
    )


def _standardise_headers(headers: list[str], path: str) -> list[str]:
    names = [normalize_column_name(header) for header in headers]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"{path} has colliding columns: {', '.join(duplicates)}")
    return names


def _read_declared_columns(
    spark: SparkSession, path: str, table: Table, with_extras: bool
) -> DataFrame:
    headers, records = _read_fields(spark, path)
    names = _standardise_headers(headers, path)
    if missing := [name for name in table.columns if name not in names]:
        raise ValueError(f"{path} lacks compulsory columns: {', '.join(missing)}")
    column_exprs = {
        name: f"field_{names.index(name)}" for name in table.types if name in names
    }
    if "row_no" in table.types and "row_no" not in names:
        records = records.join(
            _compute_file_row_offsets(records.sparkSession, path), "source_file"
        )
        column_exprs["row_no"] = "first_row_no + source_offset"
    null_defaults = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in table.types.items()
    }
    declared_columns = [
        F.expr(f"{expr} AS {name}")
        for name, expr in (null_defaults | column_exprs).items()
    ]
    extras = [
        col(f"field_{index}").alias(name)
        for index, name in enumerate(names)
        if name not in table.types
    ]
    return records.select(
        *declared_columns,
        *([struct(*extras).alias("extras")] if with_extras and extras else []),
    )


def _compute_file_row_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's first row number, so that rows are numbered by file name, then by position."""
    files = spark.read.format("binaryFile").load(path).inputFiles()
    names = sorted((file.rpartition("/")[2] for file in files), key=unquote)
    if len(set(names)) < len(names):
        raise ValueError(
            f"{path} needs a row_no column, as its file names give no order"
        )
    offsets = [1 + index * _ROW_NUMBERS_PER_FILE for index in range(len(names))]
    return spark.createDataFrame(
        pa.table({"source_file": names, "first_row_no": offsets})
    )


def _read_parquet(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    rows = spark.read.parquet(path)
    fields = [f"field_{index}" for index in range(len(rows.columns))]
    rows_with_position = rows.select("*", "_metadata.file_name", "_metadata.row_index")
    return rows.columns, rows_with_position.toDF(
        *fields, "source_file", "source_offset"
    )


def _read_workbooks(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_name", "content")
    )
    blocks = materialize(decode_files(files), "workbooks")
    # Two distinct schemas are enough to detect a mismatch.
    schemas = (
        get_file_summaries(blocks).select("fault", "column_names").distinct().take(2)
    )
    if len(schemas) != 1 or schemas[0].fault:
        raise ValueError(
            f"{path} is unreadable, or its workbooks have different headers"
        )
    headers = schemas[0].column_names
    field_exprs = (
        f"get(fields, {index}) AS field_{index}" for index in range(len(headers))
    )
    position_exprs = ("file_name AS source_file", "record_no - 1 AS source_offset")
    return headers, explode_file_records(blocks).selectExpr(
        *field_exprs, *position_exprs
    )
