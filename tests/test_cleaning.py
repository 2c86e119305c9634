"""Tests for text, number and date cleaning. The malformed values are synthetic."""

from datetime import date, datetime

import pytest

from dueline.functions.dates import (
    add_days,
    parse_date,
    parse_timestamp,
    parse_today,
    to_utc_date,
    week_start,
)
from dueline.functions.text import (
    clean_text,
    nullify_non_finite,
    parse_double,
    parse_integer,
    normalize_column_name,
)
from dueline.plain_sql import render_statement
from dueline.plans.data_audits import profile_tables
from dueline.plans.stages import clean_undeclared_table
from dueline.sources.schemas import TABLES
from tests import factories
from tests.compare import assert_same_rows, connect, collect_rows


def evaluate(spark, expression, cases, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    return dict(
        zip(
            cases,
            (
                result
                for (result,) in collect_rows(
                    input_df.selectExpr(f"{expression} AS result")
                )
            ),
        )
    )


@pytest.mark.parametrize(
    ("header", "name"),
    [
        (" Order ID ", "order_id"),
        ("CR-DueDate", "cr_duedate"),
        ("Touch\nTime", "touchtime"),
        ("a  b\u3000", "a__b"),
    ],
)
def test_normalizes_column_names(header, name):
    assert normalize_column_name(header) == name


def test_clean_text_matches_missing_markers_before_trim_and_null_strings_after(spark):
    cases = {
        "\t x \n": "x",
        "\u3000a b\xa0": "a b",
        "é": "é",
        "~": "~",
        "\x1fx": "\x1fx",
        "none": "none",
        "N/A": None,
        " N/A": "N/A",
        " None ": None,
        "NaT": None,
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, clean_text("value"), cases) == cases


def test_malformed_and_non_finite_numbers_become_null(spark):
    integers = {
        "007": 7,
        "+8": 8,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "1L": None,
    }
    doubles = {"1.": 1.0, ".5": 0.5, "-2E3": -2000.0} | dict.fromkeys(
        ["12D", "1,5", "Infinity", "1e999", "."]
    )
    assert evaluate(spark, parse_integer("value"), integers) == integers
    assert evaluate(spark, parse_double("value"), doubles) == doubles
    typed_doubles = [1.5, float("nan"), float("-inf")]
    assert list(
        evaluate(spark, nullify_non_finite("value"), typed_doubles, "double").values()
    ) == [1.5, None, None]


def test_dates_are_day_first_unless_iso(spark):
    april_third = date(2025, 4, 3)
    cases = {
        **dict.fromkeys(
            ["03-04-2025", "3/4/2025", "2025-04-03", "\xa03-4-2025 7:05\n"], april_third
        ),
        "31-02-2025": None,
        "3-4/2025": None,
        "3-4-25": None,
        "2025-4-3": None,
        "3-4-2025 24:00": None,
        "3-4-2025T07:05": None,
        "1-1-0000": None,
        "2025": None,
        "45750": None,
        "3-4-2025\nsoon": None,
        "": None,
    }
    assert evaluate(spark, parse_date("value"), cases) == cases
    timestamp_cases = {
        "3/4/2025 7:05:09": datetime(2025, 4, 3, 7, 5, 9),
        "2025-04-03": datetime(2025, 4, 3),
    }
    assert evaluate(spark, parse_timestamp("value"), timestamp_cases) == timestamp_cases


def test_add_days_floors_with_tolerance_and_returns_null_out_of_range(spark):
    cases = {
        2.9: factories.october(19),
        3 - 1e-12: factories.october(20),
        -0.5: factories.october(16),
        2_912_518.0: date.max,
        2_912_519.0: None,
        -1e300: None,
        float("inf"): None,
        None: None,
    }
    assert (
        evaluate(spark, add_days("DATE '2025-10-17'", "value"), cases, "double")
        == cases
    )


def test_dates_and_week_starts_use_utc(spark):
    late_on_sunday = to_utc_date("TIMESTAMP '2025-10-19 23:59:59Z'")
    assert collect_rows(
        spark.sql(f"SELECT {late_on_sunday}, {week_start(late_on_sunday)}")
    ) == [(factories.october(19), factories.october(13))]


@pytest.mark.parametrize("text", ["2025-10-17", "31-02-2025", "17/10/2025", ""])
def test_parse_today_rejects_malformed_dates(text):
    with pytest.raises(ValueError, match="dd-MM-yyyy"):
        parse_today(text)


def test_table_profile_counts_nulls_and_distinct_values_per_column(spark, tmp_path):
    tables = factories.awkward() | {
        "route_details": [],
        "fol_data": [(1, 0.0), (2, -0.0), (3, float("nan"))],
    }
    folder = factories.write_parquet(tables, tmp_path)
    connection, expected = connect(folder), []
    for name, table in TABLES.items():
        for column in table.types:
            ((row_count, raw_nulls),) = connection.sql(
                f"SELECT count(*), count(*) - count({column}) FROM {name}"
            ).fetchall()
            counts_sql = f"SELECT count(*) - count({column}), count(DISTINCT {column}) FROM ({render_statement(name)})"
            expected.append(
                (
                    name,
                    column,
                    row_count,
                    len(table.types),
                    raw_nulls,
                    *connection.sql(counts_sql).fetchall()[0],
                )
            )
    assert ("fol_data", "fol_in_days", 3, 2, 0, 1, 1) in expected
    assert_same_rows(profile_tables(spark, folder), expected)


def test_parse_today_prefers_argument_then_env_var_then_system_date(monkeypatch):
    monkeypatch.setenv("DUELINE_TODAY", "02-01-2031")
    assert (parse_today("03-01-2031"), parse_today(None)) == (
        date(2031, 1, 3),
        date(2031, 1, 2),
    )
    monkeypatch.delenv("DUELINE_TODAY")
    assert date.today() <= parse_today(None) <= date.today()
