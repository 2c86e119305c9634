"""Test load balancing, order acceptance and sequence search against sequential reference implementations."""

from collections import Counter, defaultdict

import pytest
from dueline.operators import admission
from dueline.operators.queues import build_bom_queues
from dueline.operators.quoting import quotes
from dueline.plain_sql import render_statement
from tests.compare import assert_same_rows, connect
from tests.factories import october


def fetch(folder, columns, statement_name, clauses=""):
    return (
        connect(folder)
        .sql(f"SELECT {columns} FROM ({render_statement(statement_name)}) {clauses}")
        .fetchall()
    )


def reference_load_balancing(folder):
    groups = dict(fetch(folder, "ccr_id, ccr_group_id", "opening_minutes"))
    load_before = dict(fetch(folder, "ccr_id, backlog_minutes", "opening_minutes"))
    load_after = dict(load_before)
    assignment_counts = Counter()
    clauses = (
        "WHERE orderload_on_ccr > 0 ORDER BY row_no, route_id, ccr_id, orderload_on_ccr"
    )
    for routed_ccr, load in fetch(
        folder, "ccr_id, orderload_on_ccr", "direct_loads", clauses
    ):
        candidates = (
            [routed_ccr]
            if groups[routed_ccr] is None
            else [ccr for ccr in groups if groups[ccr] == groups[routed_ccr]]
        )
        least_loaded_ccr = min(candidates, key=lambda ccr: (load_after[ccr], ccr))
        load_before[routed_ccr] += load
        load_after[least_loaded_ccr] += load
        assignment_counts[least_loaded_ccr] += 1
    return [
        (ccr, group, load_before[ccr], load_after[ccr], assignment_counts[ccr])
        for ccr, group in groups.items()
    ]


def reference_acceptance(folder):
    backlog = dict(fetch(folder, "ccr_id, backlog_minutes", "opening_minutes"))
    capacity = dict(
        fetch(folder, "ccr_id, coalesce(fol_horizon * 1440, 'inf')", "opening_minutes")
    )
    first_row_nos = {}
    demands = defaultdict(Counter)
    decisions = []
    loads = fetch(
        folder,
        "order_id, row_no, ccr_id, orderload_on_ccr",
        "bom_loads",
        "ORDER BY row_no",
    )
    for order_id, row_no, ccr, load in loads:
        first_row_nos.setdefault(order_id, row_no)
        if load and load > 0:
            demands[order_id][ccr] += load
    for order_id, row_no in first_row_nos.items():
        order_demands = demands[order_id].items()
        blocking_ccrs = [
            ccr
            for ccr, demand in order_demands
            if backlog[ccr] + demand - capacity[ccr] > 1e-6
        ]
        if not blocking_ccrs:
            backlog |= {ccr: backlog[ccr] + demand for ccr, demand in order_demands}
        decisions.append(
            (order_id, row_no, not blocking_ccrs, min(blocking_ccrs, default=None))
        )
    return decisions


def test_deferred_order_frees_capacity_for_next_order_in_chain(spark):
    demands_df = spark.range(7).selectExpr(
        "string(id) AS order_id",
        "id AS first_row_no",
        "explode(array(id, id + 1)) AS ccr_id",
        "6D AS demand",
    )
    decisions_df = admission.admit_orders(
        demands_df, spark.range(8).selectExpr("id AS ccr_id", "10D AS room")
    )
    assert_same_rows(
        decisions_df,
        [(str(order), order, order if order % 2 else None) for order in range(7)],
    )
