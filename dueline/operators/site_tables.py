"""Load the input files of many small sites into shared DataFrames, with one logical factory per site."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from dueline.factory import Factory
from dueline.functions.text import sql_in_list
from dueline.operators.relational import with_columns, aggregate_for_join
from dueline.sources.decoding import (
    decode_files,
    explode_file_records,
    get_file_summaries,
)
from dueline.sources.schemas import TABLES

SITE_KEY = ["folder"]
SITE_TABLE_KEY = ["folder", "table_name"]

_STEMS = [table.stem for table in TABLES.values()]


def select_table_files(files: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Select one file per site and table, preferring CSV over Excel, then the most recently modified."""
    file_names = sql_in_list(
        f"{stem}.{extension}" for stem in _STEMS for extension in ("csv", "xlsx")
    )
    candidates = with_columns(
        files.filter(f"file_name IN {file_names}"),
        table_name="substring_index(file_name, '.', 1)",
    )
    columns = ", ".join(["modified_at", "file_id", "file_name", *keep])
    preferred_file = f"max(struct(endswith(file_name, '.csv') AS is_csv, {columns}))"
    return (
        aggregate_for_join(candidates, SITE_TABLE_KEY, winner=preferred_file)
        .select(*SITE_TABLE_KEY, "winner.*")
        .drop("is_csv")
    )


def read_selected_blocks(files: DataFrame) -> DataFrame:
    """Decode the selected files into blocks with their ``table_name``. Superseded files are never opened."""
    return decode_files(
        files.join(select_table_files(files).select("file_id", "table_name"), "file_id")
    )


def get_table_statuses(sites: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the status (missing, unreadable or loaded) and file summary for each site and required table."""
    required_tables = with_columns(
        sites, table_name=f"explode(array{sql_in_list(_STEMS)})"
    )
    status = "CASE WHEN file_id IS NULL THEN 'missing' WHEN fault IS NOT NULL THEN 'unreadable' ELSE 'loaded' END"
    return with_columns(
        required_tables.join(get_file_summaries(blocks), SITE_TABLE_KEY, "left"),
        status=status,
    )


def find_table_problems(statuses: DataFrame) -> DataFrame:
    """Find the problems that block quoting for a site: missing or unreadable tables, missing or duplicate columns."""
    required_column_cases = " ".join(
        f"WHEN '{table.stem}' THEN array{sql_in_list(table.columns)}"
        for table in TABLES.values()
    )
    missing = f"array_except(CASE table_name {required_column_cases} END, column_names)"
    duplicates = "array_distinct(filter(column_names, (name, index) -> array_position(column_names, name) <= index))"
    problems = f"""
        IF(status = 'loaded',
           concat(transform({missing}, name -> struct('missing_column' AS problem, name AS column_name)),
                  transform({duplicates}, name -> struct('repeated_column' AS problem, name AS column_name))),
           array(struct(concat(status, '_file') AS problem, '' AS column_name)))"""
    return statuses.selectExpr(*SITE_TABLE_KEY, f"inline({problems})")


def has_unique_column(name_expr: str) -> str:
    """Return a SQL predicate that checks whether exactly one of a file's column names equals ``name_expr``."""
    return f"(array_size(array_remove(column_names, {name_expr})) = array_size(column_names) - 1)"


def select_named_fields(
    blocks: DataFrame, names: Iterable[str], keep: Iterable[str] = SITE_KEY
) -> DataFrame:
    """Select each record's file-level ``keep`` columns, its number as ``row_no`` and its fields by standardized name."""
    positions = {
        f"place_of_{name}": f"int(array_position(column_names, '{name}')) - 1"
        for name in names
    }
    fields = (
        f"get(fields, {position_column}) AS {position_column.removeprefix('place_of_')}"
        for position_column in positions
    )
    return explode_file_records(with_columns(blocks, **positions)).selectExpr(
        *keep, "record_no AS row_no", *fields
    )


def build_site_factory(blocks: DataFrame, problems: DataFrame) -> Factory:
    """Build a factory of all sites' cleaned tables, scoped by ``folder``. Sites with problems have no sequenced rows."""
    raw_tables = {
        name: select_named_fields(
            blocks.filter(f"table_name = '{table.stem}'"), table.columns
        )
        for name, table in TABLES.items()
    }
    valid_orders = raw_tables["sequenced_orders"].join(problems, SITE_KEY, "left_anti")
    return Factory.from_raw(
        {
            **raw_tables,
            "sequenced_orders": with_columns(
                valid_orders, entry_timestamp="timestamp(NULL)"
            ),
        },
        SITE_KEY,
    )
