"""Per-site audit trail that joins loads and queues to all columns exported with the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dueline.functions.text import sql_in_list
from dueline.operators.copies import explode_copies
from dueline.operators.inference import (
    TYPED_VALUES,
    stripped_cells,
    typed_cells,
    with_column_types,
)
from dueline.operators.loads import COMPONENT_LOAD, FINISHED_GOOD_LOAD, LOAD
from dueline.operators.queues import build_bom_queues, explode_queue_copies
from dueline.operators.relational import with_columns, aggregate_for_join, aggregate_by
from dueline.operators.routing import LINE, RESOURCE_ATTRIBUTES, with_resources
from dueline.operators.site_tables import (
    SITE_KEY,
    read_selected_blocks,
    build_site_factory,
    find_table_problems,
    get_table_statuses,
)
from dueline.sources.folders import read_delivered_files
from dueline.sources.schemas import TABLES
from dueline.sources.site_partitions import SitePartitions
from dueline.sources.workspace import (
    frees_scratch,
    materialize,
    resolve_output_folder,
    run_concurrently,
)

_SEQUENCED = (
    "row_no",
    *LINE,
    "cr_duedate",
    "seq",
    "plant_id",
    "plant_code",
    "plant_name",
)
_STEP = ("route_id", "ccr_id", "ccr_code", *RESOURCE_ATTRIBUTES)
_LOAD_PARTS = ("order_remaining", FINISHED_GOOD_LOAD, COMPONENT_LOAD)

AUDIT_TRAIL_COLUMNS = {
    "sequenced": (*_SEQUENCED, "extras"),
    "load": (*_SEQUENCED, *_STEP, *_LOAD_PARTS, LOAD, "extras"),
    "queue": (*_SEQUENCED, *_STEP, LOAD, "fol_on_ccr", "extras"),
}


@frees_scratch
def site_audit_trail(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the queued loads of all valid sites, each with its sequenced row, plant name and resource attributes.

    ``extras`` holds the row's undeclared columns in file order, as names and values cast to their inferred types,
    so sites with different columns share one schema. For each site, write every snapshot type in
    ``AUDIT_TRAIL_COLUMNS``, or the site's rejection reasons, to the ``audit_trail`` table.
    """
    files = read_delivered_files(spark, folder)
    sites = aggregate_by(files, SITE_KEY)
    blocks = materialize(read_selected_blocks(files), "blocks", "table_name")
    problems = materialize(
        find_table_problems(get_table_statuses(sites, blocks)), "problems"
    )
    factory = build_site_factory(blocks, problems)
    row_key = factory.key("row_no")
    plants = factory.select("master_plant", "plant_id", "plant_code", "plant_name")
    lines = (
        factory["sequenced_orders"]
        .join(plants, factory.key("plant_id"), "left")
        .join(_collect_extra_cells(blocks), row_key, "left")
    )
    lines = with_columns(lines, extras="coalesce(extras, array())").select(
        *SITE_KEY, *AUDIT_TRAIL_COLUMNS["sequenced"]
    )
    lines, queues = run_concurrently(
        spark,
        lambda: materialize(lines, "lines"),
        lambda: build_bom_queues(factory, keep=_LOAD_PARTS),
    )
    # Join the wide columns after building the queues, so that only narrow rows are sorted.
    enriched_loads = with_resources(
        queues.rows.drop("ccr_code", "residual_buffer"), factory
    )
    audit_trail = materialize(enriched_loads.join(lines, row_key), "trail")
    snapshot_sources = {
        "sequenced": lines,
        "load": explode_copies(audit_trail),
        "queue": explode_queue_copies(audit_trail),
    }
    snapshots = {
        kind: df.select(*SITE_KEY, *AUDIT_TRAIL_COLUMNS[kind])
        for kind, df in snapshot_sources.items()
    }
    audit_table = SitePartitions(
        spark, f"{resolve_output_folder(spark, output)}/audit_trail"
    )
    audit_table.write(sites, problems, snapshots, ["kind", "row_no"])
    return snapshots["queue"]


def _collect_extra_cells(blocks: DataFrame) -> DataFrame:
    table = TABLES["sequenced_orders"]
    cells = stripped_cells(
        with_column_types(blocks.filter(f"table_name = '{table.stem}'"))
    )
    cells = with_columns(
        typed_cells(cells.filter(f"column_name NOT IN {sql_in_list(table.columns)}")),
        row_no="record_no",
    )
    indexed_cell_expr = (
        f"struct(column_no, struct(column_name, {', '.join(TYPED_VALUES)}) AS cell)"
    )
    return aggregate_for_join(
        cells,
        [*SITE_KEY, "row_no"],
        extras=f"sort_array(collect_list({indexed_cell_expr})).cell",
    )
