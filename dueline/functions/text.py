"""Cleaning exported text and reading numbers from it."""

from __future__ import annotations

from collections.abc import Iterable

# Field values that spreadsheets and database exports use for "no value". They count only unpadded.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Texts that mean "no value" even when they were padded.
NULL_STRINGS = ("", "nan", "NaN", "None", "NaT")

# The characters with the Unicode White_Space property.
WHITESPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def normalize_column_name(header: str) -> str:
    """Turn a header such as ``" CR-DueDate "`` into the column name ``cr_duedate``."""
    return header.strip(WHITESPACE).lower().translate(str.maketrans(" -", "__", "\n"))


def sql_in_list(words: Iterable[str]) -> str:
    """A bracketed list of text literals. The words must hold no quote or backslash."""
    return "(" + ", ".join(f"'{word}'" for word in words) + ")"


def _is_unpadded(text: str) -> str:
    """A test for unpadded ASCII that spares nearly all values the Unicode trim, which costs ten times as much."""
    return f"{text} >= '!' AND length({text}) = octet_length({text}) AND substring(binary({text}), -1) >= X'21'"


def strip(text: str) -> str:
    """The text without white space of any kind at its ends; ``trim`` removes only spaces."""
    return f"IF({_is_unpadded(text)}, {text}, btrim({text}, '{WHITESPACE}'))"


def clean_text(text: str) -> str:
    """The text stripped, or null where it stands for a missing value."""
    stripped = f"btrim({text}, '{WHITESPACE}')"
    missing = dict.fromkeys(MISSING_MARKERS + NULL_STRINGS)
    return f"""CASE WHEN octet_length({text}) <= {max(map(len, missing))} AND {text} IN {sql_in_list(missing)} THEN NULL
                    WHEN {_is_unpadded(text)} THEN {text}
                    WHEN {stripped} NOT IN {sql_in_list(NULL_STRINGS)} THEN {stripped} END"""


def nullify_missing_markers(text: str) -> str:
    """The text as it is, or null where it is a missing-value marker."""
    return f"IF({text} IN {sql_in_list(MISSING_MARKERS)}, NULL, {text})"


def nullify_blanks(stripped: str) -> str:
    """Already stripped text as it is, or null where it is empty or a word for "no value"."""
    return f"IF({stripped} IN {sql_in_list(NULL_STRINGS)}, NULL, {stripped})"


def nullify_non_finite(number: str) -> str:
    """Null for NaN and infinity, which would otherwise win every maximum."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def is_decimal(text: str) -> str:
    """Whether the text is a decimal number. A cast is no test, as it also accepts ``12D``."""
    return f"({text} RLIKE r'{DECIMAL_PATTERN}')"


def parse_integer(text: str, data_type: str = "bigint") -> str:
    """The integer that the text spells, or null if it spells none that fits the type."""
    return (
        f"IF({text} RLIKE r'{INTEGER_PATTERN}', try_cast({text} AS {data_type}), NULL)"
    )


def parse_double(text: str) -> str:
    """The finite decimal number that the text spells, or null."""
    return f"IF({is_decimal(text)}, {nullify_non_finite(f'try_cast({text} AS double)')}, NULL)"
