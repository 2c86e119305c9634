"""Day-first date parsing and date arithmetic relative to the planning date."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86_400
WEEK = timedelta(days=7)

# Environment variable that pins the planning date of every job, for a backfill or a replay.
TODAY_ENV_VAR = "DUELINE_TODAY"

# Added before flooring, so that floating-point error in a sum cannot make the result a whole day short.
DAY_TOLERANCE = 1e-9

_YEAR = r"(?!0000)[0-9]{4}"
_DAY_FIRST = rf"([0-9]{{1,2}})([-/])([0-9]{{1,2}})\2({_YEAR})"
_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
DATE_PATTERN = (
    rf"(?U)\A\s*+(?:{_DAY_FIRST}|({_YEAR})-([0-9]{{2}})-([0-9]{{2}}))( {_TIME})?\s*+\z"
)
_ISO_REPLACEMENT = "$4$5-$3$6-$1$7$8"


def parse_today(today: date | str | None) -> date:
    """Parse the planning date from a date or dd-MM-yyyy string. Default to ``$DUELINE_TODAY``, then the system date."""
    if today is None:
        today = os.environ.get(TODAY_ENV_VAR) or date.today()
    if isinstance(today, date):
        return date(today.year, today.month, today.day)
    try:
        return datetime.strptime(today, "%d-%m-%Y").date()
    except ValueError:
        raise ValueError(
            f"today must be a date written dd-MM-yyyy, not {today!r}"
        ) from None


def date_literal(day: date | str | None) -> str:
    return f"DATE '{parse_today(day).isoformat()}'"


def _to_iso_format(text: str) -> str:
    """Rewrite a date in ISO order. Non-dates match the fallback branch with no captures, giving ``--`` and so null."""
    return rf"nullif(regexp_replace({text}, r'{DATE_PATTERN}|(?s)\A.*', '{_ISO_REPLACEMENT}'), '--')"


def parse_timestamp(text: str) -> str:
    """Parse d-M-yyyy, d/M/yyyy or yyyy-MM-dd with an optional H:mm[:ss], padded or not. Other input gives null."""
    return f"try_cast({_to_iso_format(text)} AS timestamp_ntz)"


def parse_date(text: str) -> str:
    """Parse the same formats as :func:`parse_timestamp`, dropping the time."""
    return f"try_cast({_to_iso_format(text)} AS date)"


def floor_days(days: str) -> str:
    """Floor a fractional number of days, allowing for floating-point error."""
    return f"floor({days} + {DAY_TOLERANCE})"


def add_days(today: str, days: str) -> str:
    """Add the floor of ``days`` to ``today``. Return null if the result falls outside the years 1 to 9999."""
    offset = floor_days(days)
    min_offset, max_offset = (
        f"datediff({date_literal(bound)}, {today})" for bound in (date.min, date.max)
    )
    return f"IF({offset} >= {min_offset} AND {offset} <= {max_offset}, date_add({today}, try_cast({offset} AS int)), NULL)"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def entered_before(day: date | str) -> str:
    """Check whether a sequenced row's ``entry_timestamp`` is before 00:00 UTC on ``day``. Null gives false."""
    return f"coalesce(entry_timestamp < TIMESTAMP '{parse_today(day).isoformat()} 00:00:00Z', false)"


def week_start(day: str) -> str:
    """Return the Monday on or before ``day``."""
    return f"trunc({day}, 'week')"
