"""Clean factory tables and cast them to their declared schemas. Rows are never dropped or merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dueline.functions.dates import parse_date, parse_timestamp
from dueline.functions.text import (
    clean_text,
    nullify_non_finite,
    parse_double,
    parse_integer,
    strip,
)
from dueline.sources.schemas import Table

_NUMBERS = ("int", "bigint", "double")


def clean_table(
    df: DataFrame, table: Table, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select any ``passthrough`` columns or SQL expressions, followed by the table's cleaned declared columns."""
    source_types = dict(df.dtypes)
    if cols_to_parse := [
        name
        for name, dtype in table.types.items()
        if dtype in _NUMBERS and source_types[name] == "string"
    ]:
        df = df.selectExpr(
            "*", *(f"{strip(name)} AS stripped_{name}" for name in cols_to_parse)
        )
    cleaned_exprs = (
        f"{_clean_column(name, source_types[name], dtype)} AS {name}"
        for name, dtype in table.types.items()
    )
    return df.selectExpr(*passthrough, *cleaned_exprs)


def _clean_column(name: str, source_type: str, declared_type: str) -> str:
    """Return SQL that converts a column to its declared type. Missing or invalid values become null."""
    if declared_type == "string":
        return clean_text(name if source_type == "string" else f"string({name})")
    if (source_type, declared_type) == ("timestamp_ntz", "timestamp"):
        return f"try_cast(concat(string({name}), 'Z') AS timestamp)"
    if source_type != "string":
        cast_expr = (
            name
            if source_type == declared_type
            else f"try_cast({name} AS {declared_type})"
        )
        return nullify_non_finite(cast_expr) if declared_type == "double" else cast_expr
    if declared_type == "timestamp":
        return f"try_cast(coalesce(concat(string({parse_timestamp(name)}), 'Z'), {clean_text(name)}) AS timestamp)"
    return parse_as(
        f"stripped_{name}" if declared_type in _NUMBERS else name, declared_type
    )


def parse_as(stripped_expr: str, declared_type: str) -> str:
    """Return SQL that parses stripped text as the declared date or numeric type. Invalid values become null."""
    if declared_type == "date":
        return parse_date(stripped_expr)
    return (
        parse_double(stripped_expr)
        if declared_type == "double"
        else parse_integer(stripped_expr, declared_type)
    )
