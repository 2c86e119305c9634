"""Ingestion, validation and type inference for raw files delivered by many small sites.

The input folder holds one subfolder per site, or ``export_files.parquet`` with one row per delivered file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from dueline.functions.text import clean_text
from dueline.operators.cleaning import parse_as
from dueline.operators.inference import (
    COLUMN,
    TYPED_VALUES,
    file_columns,
    numeric_evidence,
    stripped_cells,
    typed_cells,
    with_column_types,
)
from dueline.operators.relational import with_columns, union_by_name, aggregate_by
from dueline.operators.site_tables import (
    SITE_KEY,
    SITE_TABLE_KEY,
    read_selected_blocks,
    has_unique_column,
    find_table_problems,
    get_table_statuses,
)
from dueline.sources.decoding import (
    decode_files,
    explode_file_cells,
    get_file_summaries,
)
from dueline.sources.folders import read_delivered_files
from dueline.sources.schemas import TABLES
from dueline.sources.workspace import (
    frees_scratch,
    materialize,
    resolve_output_folder,
    write_table,
)

log = logging.getLogger(__name__)


def find_unreadable_files(blocks: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with the failure reason."""
    unreadable = get_file_summaries(blocks).filter("fault IS NOT NULL")
    return unreadable.selectExpr("file_id", "folder", "file_name", "fault AS reason")


def _ingest(
    spark: SparkSession, folder: str, extension: str, output: str | None
) -> DataFrame:
    files = read_delivered_files(spark, folder).filter(
        f"endswith(file_name, '.{extension}')"
    )
    blocks = materialize(decode_files(files), "blocks")
    write_table(
        find_unreadable_files(blocks),
        f"{resolve_output_folder(spark, output)}/quarantined_{extension}_files",
    )
    return explode_file_cells(blocks).select(
        "file_id", "record_no", "column_no", "header", "value"
    )


def ingest_csv_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read the delivered CSV files into one row per cell, numbered in file order. Unreadable files are quarantined."""
    return _ingest(spark, folder, "csv", output)


def ingest_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read each delivered workbook's first sheet as text, one row per cell. Unreadable files are quarantined."""
    return _ingest(spark, folder, "xlsx", output)


def load_table_sets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the selected file, load status, and row and column counts for each site and required table.

    Incomplete sites are written to ``load_findings``: a warning if some tables are missing or
    unreadable, an error if none could be loaded. Neither blocks the other sites.
    """
    files = read_delivered_files(spark, folder)
    table_statuses = get_table_statuses(
        aggregate_by(files, SITE_KEY), read_selected_blocks(files)
    ).selectExpr(
        *(*SITE_TABLE_KEY, "status", "file_id", "file_name"),
        "record_count AS row_count",
        "array_size(headers) AS column_count",
    )
    table_statuses = materialize(table_statuses, "tables")
    findings = aggregate_by(
        table_statuses,
        SITE_KEY,
        severity="IF(any(status = 'loaded'), 'warning', 'error')",
        tables_not_loaded="sort_array(collect_list(table_name) FILTER (WHERE status != 'loaded'))",
    )
    path = f"{resolve_output_folder(spark, output)}/load_findings"
    findings = write_table(findings.filter("size(tables_not_loaded) > 0"), path)
    for severity, site_count in aggregate_by(
        findings, ["severity"], sites="count(*)"
    ).collect():
        level, quantifier = (
            (logging.ERROR, "all") if severity == "error" else (logging.WARNING, "some")
        )
        log.log(
            level,
            "%d sites lack %s of their tables; see %s",
            site_count,
            quantifier,
            path,
        )
    return table_statuses


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing or unreadable tables and missing or duplicate columns. Valid sites produce no rows."""
    files = read_delivered_files(spark, folder)
    return find_table_problems(
        get_table_statuses(aggregate_by(files, SITE_KEY), read_selected_blocks(files))
    )


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalised name and inferred type of each column in every readable file."""
    blocks = materialize(decode_files(read_delivered_files(spark, folder)), "blocks")
    return file_columns(with_column_types(blocks)).drop("records")


@frees_scratch
def clean_exported_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean each site's selected tables, cast cells to their inferred types and write them partitioned by table name."""
    blocks = materialize(
        read_selected_blocks(read_delivered_files(spark, folder)), "blocks"
    )
    cells = typed_cells(stripped_cells(with_column_types(blocks)))
    cells = cells.select(
        *SITE_TABLE_KEY, "record_no", "column_no", "column_name", *TYPED_VALUES
    )
    return write_table(
        cells, f"{resolve_output_folder(spark, output)}/cleaned_tables", "table_name"
    )


@frees_scratch
def infer_majority_numeric(
    spark: SparkSession, folder: str, output: str | None = None, threshold: float = 0.8
) -> DataFrame:
    """Report whether each string column's numeric-like share exceeds ``threshold``, and how many values casting loses.

    Cells of converted columns are written to ``converted_columns`` as doubles, or as nulls if they fail to parse.
    """
    if not 0 <= threshold <= 1:
        raise ValueError(f"threshold must be a share between 0 and 1, not {threshold}")
    blocks = materialize(decode_files(read_delivered_files(spark, folder)), "blocks")
    blocks = materialize(with_column_types(blocks), "typed")
    string_columns, string_cells = (
        df.filter("column_type = 'string'")
        for df in (file_columns(blocks), stripped_cells(blocks))
    )
    report = (
        string_columns.join(numeric_evidence(string_cells), COLUMN, "left")
        .fillna(0)
        .selectExpr(
            *(*COLUMN, "column_name", "records", "numeric_like"),
            f"numeric_like > records * {threshold}BD AS converted",
            "IF(converted, texts, 0) AS values_lost",
        )
    )
    report = materialize(report, "columns")
    numeric_cells = typed_cells(
        with_columns(
            string_cells.join(report.filter("converted"), COLUMN, "left_semi"),
            column_type="'double'",
        )
    )
    numeric_cells = numeric_cells.selectExpr(
        *COLUMN, "column_name", "record_no", "double_value AS value"
    )
    write_table(
        numeric_cells, f"{resolve_output_folder(spark, output)}/converted_columns"
    )
    return report


@frees_scratch
def lost_value_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count missing values and parse failures for each required column of each loaded table.

    For example, an ID exported as ``100.0`` fails integer parsing and becomes null, so its line is not quoted.
    Failures are logged as a warning, and the first example per column is included in the ``lost_values`` table.
    Duplicate columns in a file are skipped here and reported by :func:`check_required_columns`.
    """
    blocks = materialize(
        read_selected_blocks(read_delivered_files(spark, folder)).filter(
            "fault IS NULL"
        ),
        "blocks",
    )
    declared_types = {
        f"{table.stem}.{name}": data_type
        for table in TABLES.values()
        for name, data_type in table.columns.items()
    }
    type_lookup_expr = f"map({', '.join(f'{name!r}, {data_type!r}' for name, data_type in declared_types.items())})[table_name || '.' || name]"
    blocks = with_columns(
        blocks,
        types=f"transform(column_names, name -> IF({has_unique_column('name')}, {type_lookup_expr}, NULL))",
    )
    parse_failure_cases = (
        f"WHEN '{data_type}' THEN {parse_as('value', data_type)} IS NULL"
        for data_type in ("int", "bigint", "double", "date")
    )
    cells = with_columns(
        explode_file_cells(blocks),
        value=clean_text("value"),
        type="types[column_no - 1]",
    )
    cells = with_columns(
        cells,
        is_lost=f"value IS NOT NULL AND CASE type {' '.join(parse_failure_cases)} END",
    )
    # Add a placeholder row per column, so that the columns of empty tables are also reported.
    placeholder_rows = get_file_summaries(blocks).selectExpr(
        *SITE_TABLE_KEY,
        "inline(arrays_zip(column_names, types)) AS (column_name, type)",
    )
    report = aggregate_by(
        union_by_name([cells, placeholder_rows]).filter("type IS NOT NULL"),
        [*SITE_TABLE_KEY, "column_name"],
        records="count(record_no)",
        missing_values="count(record_no) - count(value)",
        lost_values="count_if(is_lost)",
        first_lost_record="min(record_no) FILTER (WHERE is_lost)",
        first_lost_value="min_by(value, record_no) FILTER (WHERE is_lost)",
    )
    path = f"{resolve_output_folder(spark, output)}/lost_values"
    report = write_table(report, path)
    if (
        parse_failure_count := aggregate_by(report, [], lost="sum(lost_values)")
        .first()
        .lost
    ):
        log.warning(
            "%d delivered values do not fit their column's type; see %s",
            parse_failure_count,
            path,
        )
    return report
