"""Tests for the shuffles and intermediate tables that jobs produce."""

import pytest

from dueline.factory import load_factory
from dueline.operators import balancing, queues, quoting
from dueline.plain_sql import render_statement
from dueline.plans import run_audits, scenarios, stages, stored_runs
from dueline.sources import workspace
from dueline.streaming.backfills import stream_horizon_alerts, stream_quotes
from tests import factories
from tests.compare import assert_matches_sql, collect_rows
from tests.test_scale import get_query_plan, get_shuffle_keys


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrames written to scratch tables, keyed by label."""
    dfs_by_label = {}
    original_write = workspace.write_table

    def record_write(df, path, *args, **kwargs):
        dfs_by_label.setdefault(path.split("/")[-2].rpartition("-")[0], []).append(df)
        return original_write(df, path, *args, **kwargs)

    monkeypatch.setattr(workspace, "write_table", record_write)
    return dfs_by_label


def test_batch_shuffles_each_order_table_once_by_order_id(
    spark, workshop, stored, capsys
):
    assert stream_quotes(spark, workshop).count() == 3
    keys = [
        key
        for key in get_shuffle_keys(stored["queues"][0], capsys)
        if "order_id" in key
    ]
    assert keys == [{"order_id"}] * 4


def test_skewed_order_disables_order_partitioning_without_changing_queues(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("dueline.factory._ROWS_PER_SAMPLE", 1)
    assert load_factory(spark, awkward).order_tasks
    monkeypatch.setattr("dueline.factory.MOST_ROWS_OF_GATHERED_ORDER", 1)
    assert load_factory(spark, awkward).order_tasks is None
    assert_matches_sql(
        stages.front_of_load(spark, awkward), render_statement("front_of_load"), awkward
    )


def test_only_relieved_resources_are_queued_for_every_speed_variant(
    spark, workshop, stored
):
    relief_df = scenarios.simulate_bottleneck_relief(spark, workshop, resources=1)
    assert sorted(collect_rows(relief_df.select("speed_percent", "lines"))) == [
        (100, 3),
        (125, 3),
        (200, 3),
    ]
    variant_counts_df = (
        stored["queues"][0]
        .select("ccr_id", "variant")
        .distinct()
        .groupBy("ccr_id")
        .count()
    )
    assert sorted(count for _, count in collect_rows(variant_counts_df)) == [1, 3]


def test_queues_exclude_resource_attribute_columns(spark, workshop, stored):
    stream_horizon_alerts(spark, workshop)
    assert not {"ccr_code", "residual_buffer", "schedule_horizon", "fol_horizon"} & set(
        stored["queues"][0].columns
    )


def test_queue_preserves_both_codes_for_duplicate_resource_id(spark, tmp_path):
    tables = factories.workshop()
    tables["master_ccr"] += [
        (ccr_id, f"{code}-2", *rest) for ccr_id, code, *rest in tables["master_ccr"]
    ]
    folder = factories.write_parquet(tables, tmp_path)
    queued_df, loads_df = (
        stage(spark, folder) for stage in (stages.front_of_load, stages.order_load_bom)
    )
    assert sorted(collect_rows(queued_df.select(*stages.STEP_COLUMNS))) == sorted(
        collect_rows(loads_df.select(*stages.STEP_COLUMNS))
    )


def test_merge_scans_for_finished_lines_once(spark, workshop, stored, capsys):
    stored_runs.quote_table_merge(spark, workshop)
    assert (
        sum(
            "pending_ccr_qty" in get_query_plan(df, capsys)
            for dfs in stored.values()
            for df in dfs
        )
        == 1
    )


def test_lines_are_shuffled_once_for_both_load_modes(spark, workshop, capsys):
    assert (
        sum(
            "order_id" in key
            for key in get_shuffle_keys(
                scenarios.compare_load_modes(spark, workshop), capsys
            )
        )
        == 1
    )


def test_expedite_simulation_shuffles_loads_once_for_both_sequences(
    spark, workshop, monkeypatch
):
    shuffled_row_counts = []
    original_partition = queues.partition_by_slice

    def record_shuffle(df, order, like):
        shuffled_row_counts.append(df.count())
        return original_partition(df, order, like)

    monkeypatch.setattr(queues, "partition_by_slice", record_shuffle)
    scenarios.simulate_expedite_impact(spark, workshop)
    assert shuffled_row_counts == [5]


def test_distortion_audit_reuses_order_id_partitioning(spark, workshop, capsys):
    keys = get_shuffle_keys(run_audits.audit_load_distortion(spark, workshop), capsys)
    assert [key for key in keys if "order_id" in key] == [{"order_id"}] * 5


def test_partition_count_scales_with_component_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dueline.factory._ROWS_PER_SAMPLE", 1)
    monkeypatch.setattr("dueline.factory.ORDER_ROWS_PER_TASK", 50)
    for num_batches in (500, 1_000):
        tables = factories.workshop()
        tables["component_allocation"] = [
            (f"SO{i}", "T", "P1", "B", 1.0) for i in range(num_batches)
        ]
        totals_df = stages.component_load_totals(
            spark, factories.write_parquet(tables, tmp_path / str(num_batches))
        )
        assert (
            len(set(collect_rows(totals_df.selectExpr("spark_partition_id()"))))
            == num_batches // 50
        )


def test_wave_assignment_is_exact_without_ranking_every_job(spark, monkeypatch):
    monkeypatch.setattr(balancing, "MOST_JOBS_IN_TASK", 700)
    jobs_df = spark.range(6_000).selectExpr(
        "id AS row_no", "id % 2 AS team", "1 AS route_id", "1 AS ccr_id"
    )
    waves_df = balancing._with_waves(jobs_df.selectExpr("*", "1D AS orderload_on_ccr"))
    assert sorted(collect_rows(waves_df.select("row_no", "wave"))) == [
        (i, i // 2 // 700) for i in range(6_000)
    ]


def test_line_maxima_require_one_shuffle(spark, workshop, capsys):
    queued_df = queues.build_bom_queues(
        load_factory(spark, workshop), keep=["order_id", "item_id"]
    )
    assert get_shuffle_keys(quoting.with_line_maxima(queued_df), capsys) == [
        {"order_id"}
    ]
