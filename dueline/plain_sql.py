"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables, for tests to compare against.

The statements are in the ``sql`` folder next to each job's code. They expand every duplicate row
and use no slices, so they share none of the jobs' optimizations. ``{name}`` in a statement is a
placeholder for another statement or a cleaned factory table.
"""

from __future__ import annotations

import re
from pathlib import Path

from dueline.functions.text import NULL_STRINGS, MISSING_MARKERS, sql_in_list
from dueline.sources.schemas import TABLES

STRIPPED_TEXT_SQL = (
    r"regexp_replace(@, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')"
)
CLEAN_TEXT_SQL = (
    f"CASE WHEN @ NOT IN {sql_in_list(MISSING_MARKERS)} AND {STRIPPED_TEXT_SQL} NOT IN {sql_in_list(NULL_STRINGS)}"
    f" THEN {STRIPPED_TEXT_SQL} END"
)
CLEAN_NUMBER_SQL = "CASE WHEN isfinite(@) THEN @ END"
CLEAN_DATE_SQL = (
    f"CASE WHEN regexp_full_match({STRIPPED_TEXT_SQL},"
    r" '(\d\d?-\d\d?-\d{4}|\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')"
    " AND NOT contains(@, '0000')"
    f" THEN try_strptime(split_part({STRIPPED_TEXT_SQL}, ' ', 1), ['%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d'])::DATE END"
)
UTC_TIMESTAMP_SQL = "make_timestamp(epoch_us(@))"

_CLEANING_SQL_BY_TYPE = {
    "string": CLEAN_TEXT_SQL,
    "double": CLEAN_NUMBER_SQL,
    "date": CLEAN_DATE_SQL,
    "timestamp": UTC_TIMESTAMP_SQL,
}
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Return the named statement with its placeholders recursively expanded into subqueries."""
    if name in TABLES:
        types = TABLES[name].types
        columns = (
            f"{_CLEANING_SQL_BY_TYPE.get(dtype, '@')} AS @".replace("@", column)
            for column, dtype in types.items()
        )
        return f"SELECT {', '.join(columns)} FROM {name}"
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({render_statement(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
