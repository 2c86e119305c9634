"""Expand order lines into operations, each with its resource and touch time.

Line-level joins run before routes fan out into steps, so that shuffles move lines rather than
the more numerous operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dueline.factory import Factory
from dueline.operators.copies import join_with_copy_counts
from dueline.operators.relational import with_columns, aggregate_for_join

LINE = ["order_id", "item_id"]
RESOURCE_ATTRIBUTES = (
    "capacity_per_day",
    "working_hours_per_day",
    "schedule_horizon",
    "fol_horizon",
    "residual_buffer",
)


def with_resources(rows: DataFrame, factory: Factory) -> DataFrame:
    """Join resource attributes on ``ccr_id``, dropping rows with an unknown resource."""
    resources = factory.select(
        "master_ccr", "ccr_id", "ccr_code", "ccr_name", *RESOURCE_ATTRIBUTES
    )
    return rows.join(resources, factory.key("ccr_id"))


def get_type_touch_times(factory: Factory) -> DataFrame:
    """Return each item type's touch time on each known resource."""
    return with_resources(factory["map_ccr_itemtype"], factory)


def get_item_touch_times(factory: Factory) -> DataFrame:
    """Return each item's touch time on every resource it can use."""
    touch_times = factory["master_item"].join(
        factory["map_ccr_itemtype"], factory.key("item_type_id")
    )
    return with_resources(touch_times, factory)


def get_route_steps(factory: Factory) -> DataFrame:
    """Return the route steps that reference a known resource."""
    return with_resources(factory["route_details"], factory)


def with_steps(routed_lines: DataFrame, factory: Factory) -> DataFrame:
    """Expand each row into one row per step of its ``route_id``."""
    return with_resources(
        routed_lines.join(factory["route_details"], factory.key("route_id")), factory
    )


def get_order_routes(factory: Factory) -> DataFrame:
    """Return one row per open order line and step of its own route."""
    return with_steps(factory.select("order_data", *LINE, "route_id"), factory)


def get_routed_lines(factory: Factory) -> DataFrame:
    """Return the open order lines whose route has at least one step."""
    return factory["order_data"].join(
        get_route_steps(factory), factory.key("route_id"), "left_semi"
    )


def get_sequenced_lines(factory: Factory) -> DataFrame:
    """Return the sequenced rows with their plant code and ``copies`` set to 1."""
    plants = factory.select("master_plant", "plant_id", "plant_code")
    return with_columns(
        factory["sequenced_orders"].join(plants, factory.key("plant_id"), "left"),
        copies="1L",
    )


def with_item_types(lines: DataFrame, factory: Factory) -> DataFrame:
    """Add each line's item type. ``item_code`` is null for unknown items."""
    items = factory.select(
        "master_item", "item_code AS item_id", "item_code", "item_type_id"
    )
    return lines.join(items, factory.key("item_id"), "left")


def get_lines_with_item_types(factory: Factory) -> DataFrame:
    return with_item_types(get_sequenced_lines(factory), factory)


def _route_key(factory: Factory, own_routes: bool) -> list[str]:
    return factory.key(*LINE) if own_routes else factory.key("order_id")


def with_routes(
    lines: DataFrame, factory: Factory, own_routes: bool = False
) -> DataFrame:
    """Join each line to all routes of its order, or only to those of its own item if ``own_routes`` is set."""
    key = _route_key(factory, own_routes)
    # Use a sort-merge join: both sides scale together, so a broadcast saves little, and the shuffle distributes the later fan-out.
    return join_with_copy_counts(
        lines.hint("merge"),
        factory["order_data"].select(*key, "route_id"),
        key,
        factory,
        "inner",
    )


def filter_unrouted_lines(
    lines: DataFrame, factory: Factory, own_routes: bool = False
) -> DataFrame:
    """Return the lines that have no route steps."""
    key = _route_key(factory, own_routes)
    return lines.join(
        aggregate_for_join(get_routed_lines(factory), key), key, "left_anti"
    )


def expand_to_operations(routed_lines: DataFrame, factory: Factory) -> DataFrame:
    """Expand lines with an item type and route into steps, each with its touch time (null if unknown)."""
    return with_steps(routed_lines, factory).join(
        factory["map_ccr_itemtype"], factory.key("item_type_id", "ccr_id"), "left"
    )


def order_operations(factory: Factory) -> DataFrame:
    """Return the operations of all sequenced lines."""
    return expand_to_operations(
        with_routes(get_lines_with_item_types(factory), factory), factory
    )
