"""First-come, first-served admission of whole orders, subject to resource capacity.

Each decision can depend on every earlier order, but no task has to scan them all sequentially. Two
rules decide orders in parallel, each using one sliced running total per resource:

* Accept an order if it fits even when all earlier undecided orders are accepted.
* Defer an order if it does not fit even when only earlier accepted orders are counted.

The rules alternate until every order is decided, which matches the sequential result exactly. When a
resource fills up, all later orders that exceed its remaining capacity are deferred in one pass. The
number of passes therefore depends on the dependencies between resources, not on the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dueline.operators.relational import (
    with_columns,
    flag_matches,
    union_by_name,
    aggregate_by,
)
from dueline.operators.slices import with_slices, with_preceding_totals
from dueline.sources.workspace import frees_scratch, materialize

TOLERANCE = 1e-6

# An order has at most one demand row per resource, and all of its rows are in the same slice.
_OVER_ORDER = "OVER (PARTITION BY slice, first_row_no)"
_FITS_CAPACITY = f"demand - room <= {TOLERANCE}"


def admit_orders(demands: DataFrame, resources: DataFrame) -> DataFrame:
    """Return each order with ``blocking_ccr_id``: its lowest blocking resource ID, or null if accepted.

    ``demands`` has one row per ``order_id`` and ``ccr_id``, with the order's unique ``first_row_no``
    and a positive or null ``demand``. ``resources`` gives available capacity in ``room``, null if unlimited.
    """
    fits_expr = f"every(isnan(demand) OR isnan(room) OR {_FITS_CAPACITY}) OVER (PARTITION BY order_id)"
    materialized = materialize(
        with_columns(demands.join(resources, "ccr_id"), fits=fits_expr), "demands"
    )
    demands = with_slices(materialized, ["first_row_no"])
    passes = [
        _accept_guaranteed_orders(
            demands.filter("fits")
            .select("slice", "first_row_no", "demand", "ccr_id", "room")
            .dropna()
        )
    ]
    while not passes[-1].filter("NOT is_accepted").isEmpty():
        passes.append(_prune_undecided_orders(passes[-1]))
    accepted = materialize(
        aggregate_by(union_by_name(passes).filter("is_accepted"), ["first_row_no"]),
        "accepted",
    )
    flagged = flag_matches(demands, accepted, ["first_row_no"], "is_accepted")
    running_totals = _with_preceding_demand(flagged, "IF(is_accepted, demand, NULL)")
    blocking_expr = f"min(IF(NOT is_accepted AND ahead + demand - room > {TOLERANCE}, ccr_id, NULL))"
    return aggregate_by(
        running_totals,
        ["slice", "order_id", "first_row_no"],
        blocking_ccr_id=blocking_expr,
    ).drop("slice")


@frees_scratch
def _prune_undecided_orders(last_pass: DataFrame) -> DataFrame:
    """Drop undecided orders that exceed the remaining capacity, then accept those guaranteed to fit."""
    running_totals = _with_preceding_demand(last_pass, "IF(is_accepted, demand, NULL)")
    undecided = with_columns(
        running_totals.filter("NOT is_accepted"), room="room - ahead"
    ).drop("ahead", "is_accepted")
    candidates = (
        with_columns(undecided, fits=f"every({_FITS_CAPACITY}) {_OVER_ORDER}")
        .filter("fits")
        .drop("fits")
    )
    return _accept_guaranteed_orders(materialize(candidates, "hopeful"))


def _accept_guaranteed_orders(candidates: DataFrame) -> DataFrame:
    running_totals = _with_preceding_demand(candidates, "demand")
    is_accepted = f"every(ahead + demand - room <= {TOLERANCE}) {_OVER_ORDER}"
    return materialize(
        with_columns(running_totals, is_accepted=is_accepted).drop("ahead"), "settled"
    )


def _with_preceding_demand(demands: DataFrame, demand_expr: str) -> DataFrame:
    return with_preceding_totals(
        demands, ["ccr_id"], ["first_row_no"], {"ahead": demand_expr}, whole_slices=True
    )
