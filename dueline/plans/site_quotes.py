"""Batch quoting of independent sites, each from its own delivered files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dueline.operators.queues import build_bom_queues
from dueline.operators.quoting import QUOTE_COLUMNS, quotes
from dueline.operators.relational import aggregate_by
from dueline.operators.routing import LINE
from dueline.operators.site_tables import (
    SITE_KEY,
    read_selected_blocks,
    build_site_factory,
    find_table_problems,
    get_table_statuses,
)
from dueline.sources.folders import read_delivered_files
from dueline.sources.site_partitions import SitePartitions
from dueline.sources.workspace import frees_scratch, materialize, resolve_output_folder


class SiteResults(SitePartitions):
    """Partitioned table that stores each site's quotes in ``seq`` order, or its rejection reasons."""

    def replace(self, sites: DataFrame, quoted: DataFrame, problems: DataFrame) -> None:
        self.write(sites, problems, {"quote": quoted}, ["seq", *LINE])

    def quotes(self) -> DataFrame:
        return self.read("quote", QUOTE_COLUMNS)


def quote_sites(
    sites: DataFrame, blocks: DataFrame, today: date | str
) -> tuple[DataFrame, DataFrame]:
    """Return quotes for valid sites and validation problems for the rest, given the selected files' materialized blocks."""
    problems = materialize(
        find_table_problems(get_table_statuses(sites, blocks)), "problems"
    )
    return (
        materialize(
            quotes(build_bom_queues(build_site_factory(blocks, problems)), today),
            "quotes",
        ),
        problems,
    )


@frees_scratch
def quote_site_folders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
) -> DataFrame:
    """Quote all sites in one pass using the bill of materials. An invalid site does not block the others."""
    files = read_delivered_files(spark, folder)
    sites = aggregate_by(files, SITE_KEY)
    site_quotes, problems = quote_sites(
        sites, materialize(read_selected_blocks(files), "blocks", "table_name"), today
    )
    SiteResults(spark, f"{resolve_output_folder(spark, output)}/sites").replace(
        sites, site_quotes, problems
    )
    return site_quotes
