"""Tests for load, queue and date rules against hand-computed values and a row-by-row reference queue."""

from datetime import date

import pytest

from dueline.factory import load_factory
from dueline.operators.copies import explode_copies
from dueline.operators.slices import with_slices, with_preceding_totals
from dueline.plain_sql import render_statement
from tests import factories
from tests.compare import assert_same_rows, connect, collect_rows
from tests.factories import october


@pytest.fixture
def changed(spark, tmp_path):
    """Return a function that loads the workshop dataset with the given table overrides."""
    return lambda **overrides: load_factory(
        spark, factories.write_parquet(factories.workshop() | overrides, tmp_path)
    )


def rows(name, *extra_rows, without=()):
    return [
        row
        for index, row in enumerate(factories.workshop()[name])
        if index not in without
    ] + list(extra_rows)


def test_preceding_totals_support_custom_ordering_and_null_partition_keys(spark):
    df = spark.range(300).selectExpr(
        "id", "nullif(id % 3, 0) AS team", "nullif(string(id * 7 % 5), '2') AS grade"
    )
    order_by = ["grade", "id"]
    sliced_df = with_slices(df, order_by)
    totals_df = with_preceding_totals(
        sliced_df, ["team"], order_by, sums={"ahead": "id"}, maxima={"highest": "id"}
    )
    window = "OVER (PARTITION BY team ORDER BY grade NULLS LAST, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = df.selectExpr(
        "id", f"coalesce(sum(id) {window}, 0)", f"max(id) {window}"
    )
    assert_same_rows(
        totals_df.select("id", "ahead", "highest"), collect_rows(expected_df)
    )


def test_slices_are_balanced_with_skewed_keys(spark):
    keys_df = spark.range(20_000).selectExpr(
        "IF(id < 19990, id, id * 1000000000) AS row_no"
    )
    sizes = [
        size
        for _, size in collect_rows(
            with_slices(keys_df, ["row_no"]).groupBy("slice").count()
        )
    ]
    assert len(sizes) >= 32 and max(sizes) < 1_500


def test_explode_copies_emits_one_row_per_copy(spark):
    counts = [1, 2, 4_096, 4_097, 10_000]
    exploded_df = explode_copies(
        spark.createDataFrame(
            [(count, count) for count in counts], "name bigint, copies bigint"
        )
    )
    assert sorted(collect_rows(exploded_df)) == [
        (count, copy_no) for count in counts for copy_no in range(count)
    ]
