"""Multi-site quoting with client-specific order sequencing."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from dueline.functions.text import clean_text
from dueline.operators.cleaning import clean_table
from dueline.operators.queues import build_bom_queues
from dueline.operators.quoting import quotes
from dueline.operators.relational import (
    with_columns,
    aggregate_for_join,
    union_by_name,
    aggregate_by,
)
from dueline.operators.sequencing import SEQUENCERS, Sequencer
from dueline.operators.site_tables import (
    SITE_KEY,
    read_selected_blocks,
    select_named_fields,
    has_unique_column,
    build_site_factory,
    find_table_problems,
    get_table_statuses,
)
from dueline.plans.site_quotes import SiteResults
from dueline.sources.decoding import decode_files, get_file_summaries
from dueline.sources.folders import read_delivered_files
from dueline.sources.schemas import DELIVERED_FILES, Table
from dueline.sources.workspace import (
    frees_scratch,
    materialize,
    resolve_output_folder,
    run_concurrently,
)


def quote_with_client_sequencing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
) -> DataFrame:
    """Quote each site using its latest ``client_config`` record and its custom input from ``client_files``.

    Script names are trimmed and case-insensitive. A config without a script defaults to file order.
    """
    configs = spark.read.parquet(f"{folder}/client_config.parquet")
    latest_configs = aggregate_for_join(
        configs,
        SITE_KEY,
        setup="max_by(struct(sequencing_script, custom_input), config_id)",
    )
    sequencer_expr = f"lower({clean_text('setup.sequencing_script')})"
    clients = latest_configs.selectExpr(
        *SITE_KEY, f"{sequencer_expr} AS sequencer", "setup.custom_input"
    )
    custom_files = spark.read.schema(DELIVERED_FILES).parquet(
        f"{folder}/client_files.parquet"
    )
    return quote_clients(
        read_delivered_files(spark, folder), clients, custom_files, output, today=today
    )


@frees_scratch
def quote_clients(
    files: DataFrame,
    clients: DataFrame,
    custom_files: DataFrame,
    output: str | None = None,
    sequencers: Mapping[str, Sequencer] = SEQUENCERS,
    today: date | str | None = None,
) -> DataFrame:
    """Rank each site's orders with its client's sequencer, then quote them using bill of materials loads.

    ``clients`` has one row per ``folder``, naming a ``sequencer`` and, if it requires one, a
    ``custom_input`` from the site's ``custom_files``. Unlisted sites default to file order. Only code
    from ``sequencers`` is run; delivered files are never executed. A site with an unknown sequencer
    or an invalid custom input is rejected in the same way as a site with a missing table.
    """
    spark = files.sparkSession
    profiles = materialize(_get_site_profiles(files, clients), "profiles")
    sites = profiles.select(*SITE_KEY)
    site_sequencers = profiles.select(*SITE_KEY, "sequencer")
    blocks, custom_blocks = run_concurrently(
        spark,
        lambda: materialize(read_selected_blocks(files), "blocks", "table_name"),
        lambda: materialize(_decode_custom_inputs(custom_files, profiles), "custom"),
    )
    problems = union_by_name(
        [
            find_table_problems(get_table_statuses(sites, blocks)),
            _find_script_problems(profiles, custom_blocks, sequencers),
        ]
    )
    problems = materialize(problems, "problems")

    factory = build_site_factory(blocks, problems)
    lines = materialize(
        factory["sequenced_orders"].join(site_sequencers, SITE_KEY), "lines"
    )
    sequenced_lines = materialize(
        union_by_name(
            _run_script(*entry, lines, custom_blocks) for entry in sequencers.items()
        ),
        "sequenced",
    )
    queues = build_bom_queues(
        factory.replace(sequenced_orders=sequenced_lines), priority=["client_rank"]
    )
    site_quotes = materialize(quotes(queues, today), "quotes")
    SiteResults(spark, f"{resolve_output_folder(spark, output)}/sites").replace(
        sites, site_quotes, problems
    )
    return site_sequencers.join(site_quotes, SITE_KEY)


def _get_site_profiles(files: DataFrame, clients: DataFrame) -> DataFrame:
    client_profiles = aggregate_for_join(
        clients,
        SITE_KEY,
        profile="min(struct(sequencer, custom_input))",
        times_listed="count(*)",
    )
    return (
        aggregate_by(files, SITE_KEY)
        .join(client_profiles, SITE_KEY, "left")
        .selectExpr(
            *SITE_KEY,
            "coalesce(profile.sequencer, 'file_order') AS sequencer",
            "profile.custom_input",
            "times_listed",
        )
    )


def _decode_custom_inputs(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Decode the latest delivery of each site's custom input file into blocks."""
    matching_files = files.drop("content").join(
        profiles.withColumnRenamed("custom_input", "file_name"),
        [*SITE_KEY, "file_name"],
    )
    latest_files = aggregate_for_join(
        matching_files,
        [*SITE_KEY, "sequencer"],
        file_id="max(struct(modified_at, file_id)).file_id",
    )
    return decode_files(files.join(latest_files.drop(*SITE_KEY), "file_id"))


def _run_script(
    name: str, sequencer: Sequencer, lines: DataFrame, custom_blocks: DataFrame
) -> DataFrame:
    """Rank the order lines of all sites that use the given sequencer."""
    uses_sequencer = col("sequencer") == name
    custom_records = None
    if sequencer.custom_columns:
        fields = select_named_fields(
            custom_blocks.filter(uses_sequencer), sequencer.custom_columns
        )
        custom_records = clean_table(
            fields, Table(name, name, sequencer.custom_columns), [*SITE_KEY, "row_no"]
        )
    return with_columns(
        sequencer.rank(lines.filter(uses_sequencer), custom_records),
        client_rank="double(client_rank)",
    )


def _find_script_problems(
    profiles: DataFrame, custom_blocks: DataFrame, sequencers: Mapping[str, Sequencer]
) -> DataFrame:
    required_columns = create_map(
        *(
            lit(map_arg)
            for name in sequencers
            for map_arg in (name, [*sequencers[name].custom_columns])
        )
    )
    file_summaries = get_file_summaries(custom_blocks).select(
        *SITE_KEY, "file_id", "fault", "column_names"
    )
    validation_results = (
        profiles.withColumn("needed", required_columns[col("sequencer")])
        .join(file_summaries, SITE_KEY, "left")
        .selectExpr(
            *SITE_KEY,
            "coalesce(custom_input, sequencer) AS table_name",
            f"coalesce(get(filter(needed, name -> NOT {has_unique_column('name')}), 0), '') AS column_name",
            """CASE WHEN times_listed > 1 THEN 'repeated_client'
                WHEN needed IS NULL THEN 'unknown_sequencer'
                WHEN size(needed) = 0 THEN NULL
                WHEN file_id IS NULL THEN 'missing_file'
                WHEN fault IS NOT NULL THEN 'unreadable_file'
                WHEN column_name = '' THEN NULL
                WHEN array_contains(column_names, column_name) THEN 'repeated_column'
                ELSE 'missing_column' END AS problem""",
        )
    )
    return validation_results.filter("problem IS NOT NULL")
