"""Schemas of the eleven factory tables: their file stems, columns and types after cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """An input table's schema. ``columns`` are required; ``optional`` columns are null if missing from an export."""

    name: str
    stem: str
    columns: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        return {**self.columns, **self.optional}


def _columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


TABLES = {
    table.name: table
    for table in (
        Table(
            "master_plant",
            "Master_Plant",
            _columns(
                "plant_id bigint, plant_code string, plant_name string, is_valid int"
            ),
        ),
        Table(
            "master_ccr",
            "Master_CCR",
            _columns(
                "ccr_id bigint, ccr_code string, ccr_name string, capacity_per_day double,"
                " working_hours_per_day double, schedule_horizon double, fol_horizon double,"
                " residual_buffer double, ccr_group_id bigint, dept_id bigint, plant_id bigint"
            ),
        ),
        Table(
            "map_ccr_itemtype",
            "Map_CCR_ItemType",
            _columns("item_type_id bigint, ccr_id bigint, touch_time_in_mins double"),
        ),
        Table(
            "route_details", "Route_Details", _columns("route_id bigint, ccr_id bigint")
        ),
        Table("fol_data", "FOL_Data", _columns("ccr_id bigint, fol_in_days double")),
        Table(
            "master_item",
            "Master_Item",
            _columns("item_code string, item_type_id bigint"),
        ),
        Table(
            "item_master_plant",
            "Item_Master_Plant",
            _columns(
                "org_code string, org_name string, item_number string,"
                " procurement_buffer double, production_buffer double"
            ),
        ),
        Table(
            "order_data",
            "OrderData",
            _columns(
                "order_id string, item_id string, pending_ccr_qty double,"
                " plant_id bigint, route_id bigint, ccr_id bigint"
            ),
        ),
        Table(
            "sequenced_orders",
            "Sequenced_Orders",
            _columns(
                "order_id string, item_id string, cr_duedate date, seq bigint, plant_id bigint"
            ),
            optional=_columns("row_no bigint, entry_timestamp timestamp"),
        ),
        Table(
            "order_allocation",
            "Batchwise_OrderAllocation",
            _columns(
                "order_id string, item_code string, plant_code string, order_remaining double"
            ),
        ),
        Table(
            "component_allocation",
            "Batchwise_ComponentAllocation",
            _columns(
                "order_id string, item_code string, plant_code string,"
                " parent_code string, order_remaining double"
            ),
        ),
    )
}

# Raw schemas of incoming sequenced rows and allocation batches before cleaning, and of files delivered by sites.
ARRIVING_LINES = (
    "row_no bigint, order_id string, item_id string, cr_duedate string,"
    " seq bigint, plant_id bigint, entry_timestamp timestamp"
)
ARRIVING_ALLOCATIONS = (
    "order_id string, item_code string, plant_code string, order_remaining double"
)
DELIVERED_FILES = "file_id bigint, folder string, file_name string, modified_at timestamp, content binary"

ALLOCATION_TABLES = ("order_allocation", "component_allocation")
ORDER_TABLES = ("sequenced_orders", "order_data", *ALLOCATION_TABLES)

# The tables required by each stage of a run.
TOUCH_TIME_TABLES = ("master_item", "map_ccr_itemtype", "master_ccr")
ROUTE_TABLES = ("order_data", "route_details", "master_ccr")
OPERATION_TABLES = (
    "sequenced_orders",
    "master_plant",
    *ROUTE_TABLES,
    *TOUCH_TIME_TABLES,
)
BOM_LOAD_TABLES = (*OPERATION_TABLES, *ALLOCATION_TABLES)
QUEUE_TABLES = (*BOM_LOAD_TABLES, "fol_data")
