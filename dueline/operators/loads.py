"""Compute each operation's load on its resource, in minutes.

Load is quantity *divided* by ``touch_time_in_mins``: despite its name, that column holds the
resource's production rate in units per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dueline.factory import Factory
from dueline.operators.copies import join_with_copy_counts
from dueline.operators.relational import with_columns, aggregate_for_join, aggregate_by
from dueline.operators.routing import (
    LINE,
    expand_to_operations,
    get_lines_with_item_types,
    with_resources,
    with_routes,
)

LOAD = "orderload_on_ccr"
FINISHED_GOOD_LOAD = "orderload_on_ccr_due_to_fg"
COMPONENT_LOAD = "orderload_on_ccr_due_to_sfg"
COMPONENT_TOTAL_KEY = ["order_id", "ccr_code", "plant_code"]
_PLANT_RESOURCE_KEY = "struct(plant_code, ccr_code)"


def direct_loads(factory: Factory, own_routes: bool = False) -> DataFrame:
    """Compute loads from pending quantities. The load is null without a quantity or a usable touch time."""
    pending = factory.select("order_data", *LINE, "pending_ccr_qty")
    lines = join_with_copy_counts(
        get_lines_with_item_types(factory), pending, factory.key(*LINE), factory, "left"
    )
    operations = expand_to_operations(with_routes(lines, factory, own_routes), factory)
    return with_columns(
        operations, orderload_on_ccr="try_divide(pending_ccr_qty, touch_time_in_mins)"
    )


def get_known_components(factory: Factory) -> DataFrame:
    """Return the component batches whose item is in the item master, with their item type."""
    return factory["component_allocation"].join(
        factory["master_item"], factory.key("item_code")
    )


def get_components_by_order(
    factory: Factory, known_components: DataFrame | None = None
) -> DataFrame:
    """Return the known components partitioned by order. Pass ``known_components`` if already computed.

    Partitioning before the fan-out lets most of each total be aggregated locally. If an order is too
    large for one task, a rebalance hint is used so that Spark can split the skewed partition.
    """
    components = (
        get_known_components(factory) if known_components is None else known_components
    )
    return (
        factory.by_order(components)
        if factory.order_tasks
        else components.hint("rebalance", *factory.key("order_id"))
    )


def join_usable_resources(quantities: DataFrame, factory: Factory) -> DataFrame:
    """Join each item type's resources, excluding zero touch times, and compute the load of ``order_remaining``."""
    usable_resources = factory["map_ccr_itemtype"].filter(
        "touch_time_in_mins IS DISTINCT FROM 0"
    )
    joined = with_resources(
        quantities.join(usable_resources, factory.key("item_type_id")), factory
    )
    return with_columns(
        joined, orderload_sfg="try_divide(order_remaining, touch_time_in_mins)"
    )


def compute_component_loads(
    factory: Factory, components: DataFrame | None = None
) -> DataFrame:
    """Compute each component batch's load on every resource its item type can use.

    Pass ``components`` if already computed.
    """
    if components is None:
        # Purchased items add no load, so filter out their batches before the shuffle.
        manufactured_items = factory["master_item"].join(
            factory["map_ccr_itemtype"], factory.key("item_type_id"), "left_semi"
        )
        components = get_components_by_order(
            factory.replace(master_item=manufactured_items)
        )
    return join_usable_resources(components, factory)


def compute_component_load_totals(
    factory: Factory, loads: DataFrame | None = None
) -> DataFrame:
    """Sum component loads by order, resource code and plant. Pass ``loads`` if already computed."""
    key = factory.key(*COMPONENT_TOTAL_KEY)
    loads = compute_component_loads(factory) if loads is None else loads
    valid_loads = loads.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
    return aggregate_for_join(
        valid_loads, key, orderload_on_ccr_due_to_sfg="coalesce(sum(orderload_sfg), 0D)"
    )


def get_allocated_lines(factory: Factory) -> DataFrame:
    """Left-join order lines, with item types, to allocation batches. Unmatched lines have a null ``order_remaining``."""
    batch_key = factory.key("order_id", "item_code", "plant_code")
    return join_with_copy_counts(
        get_lines_with_item_types(factory),
        factory["order_allocation"],
        batch_key,
        factory,
        "left",
    )


def compute_finished_good_loads(routed_lines: DataFrame, factory: Factory) -> DataFrame:
    """Compute finished-good loads for allocated, routed lines.

    The load is 0 without a usable touch time, and otherwise null if the quantity is missing.
    """
    load_expr = "IF(touch_time_in_mins != 0, try_divide(order_remaining, touch_time_in_mins), 0D)"
    return with_columns(
        expand_to_operations(routed_lines, factory),
        orderload_on_ccr_due_to_fg=load_expr,
    )


def bom_loads(
    factory: Factory,
    own_routes: bool = False,
    component_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute loads from allocation batches: the finished-good load plus the order's total component load.

    Pass ``component_totals`` if already computed.
    """
    totals = (
        compute_component_load_totals(factory)
        if component_totals is None
        else factory.by_order(component_totals)
    )
    routed_lines = with_routes(get_allocated_lines(factory), factory, own_routes)
    if factory.scope:
        # Multi-factory master data needs shuffle joins, so join the totals afterwards to keep them out of those shuffles.
        loads = compute_finished_good_loads(routed_lines, factory).join(
            totals, factory.key(*COMPONENT_TOTAL_KEY), "left"
        )
    else:
        loads = compute_finished_good_loads(
            routed_lines.join(
                _collect_totals_by_order(totals, factory), "order_id", "left"
            ),
            factory,
        )
        loads = with_columns(
            loads,
            orderload_on_ccr_due_to_sfg=f"try_element_at(totals, {_PLANT_RESOURCE_KEY})",
        ).drop("totals")
    component_load_expr = f"coalesce({COMPONENT_LOAD}, 0D)"
    return with_columns(
        loads,
        orderload_on_ccr_due_to_sfg=component_load_expr,
        orderload_on_ccr=f"{FINISHED_GOOD_LOAD} + {component_load_expr}",
    )


def _collect_totals_by_order(
    component_totals: DataFrame, factory: Factory
) -> DataFrame:
    """Collect each order's ``totals`` into a map keyed by plant and resource code, to join before lines fan out.

    If an order is too large for one task, ``order_id`` is derived from an aggregate. This forces a
    shuffle for the downstream join, which lets Spark split the skewed partition.
    """
    totals_expr = f"map_from_entries(collect_list(struct({_PLANT_RESOURCE_KEY}, {COMPONENT_LOAD})))"
    if factory.order_tasks:
        return aggregate_by(component_totals, ["order_id"], totals=totals_expr)
    renamed = component_totals.withColumnRenamed("order_id", "of_order")
    return aggregate_by(
        renamed, ["of_order"], order_id="first(of_order)", totals=totals_expr
    ).drop("of_order")
