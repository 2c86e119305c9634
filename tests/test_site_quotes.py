"""Test single-pass processing of multiple sites against a separate reference run for each site."""

import pytest
from dueline.plain_sql import render_statement
from dueline.plans.client_quotes import quote_with_client_sequencing
from dueline.plans.site_audits import site_audit_trail
from dueline.plans.site_quotes import quote_site_folders
from tests import factories
from tests.compare import assert_same_rows, connect, collect_rows
from tests.files import build_export_files, site, write_deliveries


def make_sequenced_tables(*order_ids):
    tables = factories.workshop()
    return tables | {
        "sequenced_orders": [
            (*row[:5], order_ids.index(row[0]), None)
            for row in tables["sequenced_orders"]
        ]
    }


def test_audit_trail_preserves_extra_columns_in_every_snapshot(spark, tmp_path):
    orders_csv = b"Row No,order_id,item_id,cr_duedate,seq,plant_id,Note\n07,SO2,B,,1,1, rush \n8,SO4,B,,2,1,\n"
    files = build_export_files(factories.workshop())
    deliveries = [
        *site("wide", files | {"Sequenced_Orders.csv": orders_csv}),
        *site("bare", files),
        ("empty", "a", 1, b""),
    ]
    site_audit_trail(
        spark, write_deliveries(deliveries, tmp_path / "input"), str(tmp_path)
    )
    audit_df = spark.read.parquet(f"{tmp_path}/audit_trail")
    wide_site_df = audit_df.filter("folder = 'wide' AND kind != 'site'")
    extra_fields = ("extras.column_name", "extras.integer_value", "extras.text_value")
    first_row_extras = (["row_no", "note"], [7, None], [None, "rush"])
    assert_same_rows(
        wide_site_df.select(
            "kind",
            "row_no",
            "plant_name",
            "orderload_on_ccr",
            "fol_on_ccr",
            *extra_fields,
        ),
        [
            ("sequenced", 1, "Plant One", None, None, *first_row_extras),
            (
                "sequenced",
                2,
                "Plant One",
                None,
                None,
                ["row_no", "note"],
                [8, None],
                [None, None],
            ),
            ("load", 1, "Plant One", 3600.0, None, *first_row_extras),
            ("queue", 1, "Plant One", 3600.0, 1440.0, *first_row_extras),
        ],
    )
    assert (
        collect_rows(
            audit_df.filter("folder = 'bare' AND kind = 'queue'").select("extras")
        )
        == [([],)] * 5
    )
    assert audit_df.filter("folder = 'empty' AND kind = 'problem'").count() == 11
