"""Route and item mapping checks that quarantine invalid orders before they are queued."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dueline.factory import Factory, load_factory
from dueline.operators.copies import explode_copies
from dueline.operators.loads import LOAD, bom_loads
from dueline.operators.relational import (
    with_columns,
    flag_matches,
    aggregate_for_join,
    aggregate_by,
)
from dueline.operators.route_coverage import (
    MISMATCH_REMARK,
    known_goods,
    order_coverage,
    with_route_verdicts,
)
from dueline.operators.routing import LINE, order_operations, get_type_touch_times
from dueline.plans.quote_run import mismatched_loads
from dueline.plans.snapshots import MISMATCH_SNAPSHOT, every_copy
from dueline.plans.stages import BOM_LOAD_COLUMNS, OPERATION_COLUMNS
from dueline.sources.csv_tables import needs_compression, write_csv
from dueline.sources.schemas import BOM_LOAD_TABLES, OPERATION_TABLES
from dueline.sources.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    write_table,
)


def check_route_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check, for each known finished good, whether its order's components cover every resource on its routes."""
    factory = load_factory(spark, folder, [*OPERATION_TABLES, "component_allocation"])
    finished_goods = aggregate_for_join(known_goods(factory), ["order_id", "item_code"])
    coverage = finished_goods.join(
        materialize(order_coverage(factory), "coverage"), "order_id"
    )
    return coverage.select(
        "order_id",
        "item_code",
        "parent_ccrs",
        "component_ccrs",
        "missing_ccrs",
        "is_valid",
    )


def split_route_mismatches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Label each load of a checked order as valid or mismatch in ``side``, and write the mismatches to CSV."""
    factory = load_factory(spark, folder, BOM_LOAD_TABLES)
    loads = bom_loads(with_route_verdicts(factory))
    checked_loads = materialize(
        loads.select(*BOM_LOAD_COLUMNS, "copies", "is_valid"), "loads"
    )
    path = f"{resolve_output_folder(spark, output)}/{MISMATCH_SNAPSHOT}.csv"
    write_csv(
        every_copy(mismatched_loads(checked_loads)),
        path,
        compress=needs_compression(factory.tables.values()),
    )
    return explode_copies(checked_loads).selectExpr(
        "IF(is_valid, 'valid', 'mismatch') AS side",
        *("row_no", *LINE, "ccr_id", "ccr_code", LOAD),
        f"IF(is_valid, NULL, '{MISMATCH_REMARK}') AS remarks",
    )


def quarantine_unmapped_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return routed rows whose item has no resource mapping, with a reason identifying the missing master data.

    Their operations are written to ``quarantined_operations``, all others to ``mapped_operations``.
    """
    output = resolve_output_folder(spark, output)
    factory = load_factory(spark, folder, OPERATION_TABLES)
    lines = materialize(_with_unmapped_reason(factory), "lines")

    def write_operations(
        condition: str, table_name: str, *extra_columns: str
    ) -> DataFrame:
        operations = order_operations(
            factory.replace(sequenced_orders=lines.filter(condition))
        )
        return write_table(
            explode_copies(operations).select(*OPERATION_COLUMNS, *extra_columns),
            f"{output}/{table_name}",
        )

    quarantined, _ = run_concurrently(
        spark,
        partial(
            write_operations, "reason IS NOT NULL", "quarantined_operations", "reason"
        ),
        partial(write_operations, "reason IS NULL", "mapped_operations"),
    )
    return aggregate_by(quarantined, ["row_no", *LINE, "reason"], operations="count(*)")


def _with_unmapped_reason(factory: Factory) -> DataFrame:
    item_types = factory.select("master_item", "item_code AS item_id", "item_type_id")
    mapping_flags = aggregate_for_join(
        flag_matches(
            item_types, get_type_touch_times(factory), ["item_type_id"], "has_resource"
        ),
        ["item_id"],
        has_type="any(item_type_id IS NOT NULL)",
        has_resource="any(has_resource)",
    )
    return with_columns(
        factory["sequenced_orders"].join(mapping_flags, "item_id", "left"),
        reason="""CASE WHEN item_id IS NULL THEN 'null_item'
                       WHEN has_type IS NULL THEN 'unknown_item'
                       WHEN NOT has_type THEN 'no_item_type'
                       WHEN NOT has_resource THEN 'no_resource' END""",
    ).drop("has_type", "has_resource")
