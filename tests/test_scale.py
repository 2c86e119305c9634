"""Query plan tests for cases where no table is small enough to broadcast and a skewed key holds a third of the rows."""

import re
from dataclasses import replace

import pytest

from dueline.factory import load_factory
from dueline.operators import queues, sieve
from dueline.operators.loads import bom_loads
from dueline.operators.quoting import quoted_lines, quotes
from dueline.operators.relational import flag_matches, aggregate_by
from dueline.operators.slices import with_slices
from dueline.plans import stages
from dueline.plans.route_checks import split_route_mismatches
from dueline.session import FORCE_OPTIMIZE_SKEWED_JOIN, get_shuffle_partitions
from tests import factories
from tests.compare import assert_same_rows, collect_rows
from tests.factories import october


@pytest.fixture
def cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return session


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_quote_plan_has_no_python_udfs_or_forced_broadcasts(
    cluster, awkward, capsys, monkeypatch
):
    monkeypatch.setattr(queues, "materialize", lambda df, _: df)
    plan = get_query_plan(
        quotes(queues.build_bom_queues(load_factory(cluster, awkward)), october(17)),
        capsys,
    )
    assert not re.search(
        "Python|InArrow|InPandas|Broadcast|Cartesian|SinglePartition", plan
    )
    windows = re.findall(
        r"\) Window\nInput (.*)\nArguments: .*?windowspecdefinition\((\w+)\S+ (\w+)",
        plan,
    )
    assert {tuple(keys) for columns, *keys in windows if "row_no" in columns} == {
        ("ccr_id", "slice")
    }


def test_scans_prune_unused_columns(spark, workshop, capsys):
    assert sorted(
        re.findall(
            "ReadSchema: struct<(.*)>",
            get_query_plan(stages.order_routes(spark, workshop), capsys),
        )
    ) == [
        "ccr_id:bigint,ccr_code:string",
        "order_id:string,item_id:string,route_id:bigint",
        "route_id:bigint,ccr_id:bigint",
    ]


def test_skew_join_optimization_applies_between_two_aggregates(cluster, capsys):
    assert cluster.conf.get(FORCE_OPTIMIZE_SKEWED_JOIN) == "true"
    df = cluster.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS code", "hash(id) AS value"
    )
    flagged_df = flag_matches(df, df.where("value > 0"), ["code"], "found")
    totals_df = aggregate_by(flagged_df, ["code", "found"], total="sum(value)")
    assert len(totals_df.collect()) == 40_001
    assert "skew=true" in get_query_plan(totals_df, capsys)


def test_bom_loads_shuffle_count_is_bounded(cluster, awkward, capsys):
    factory = load_factory(cluster, awkward)
    dimension_tables = (
        "master_plant",
        "master_ccr",
        "map_ccr_itemtype",
        "route_details",
    )
    loads_df = bom_loads(
        factory.replace(
            **{name: factory[name].hint("broadcast") for name in dimension_tables}
        )
    )
    assert len(re.findall(r"\) Exchange\n", get_query_plan(loads_df, capsys))) <= 13


def write_large_order(num_lines, folder):
    items = [f"I{number}" for number in range(num_lines)]
    tables = factories.workshop() | {
        "order_data": [("SO1", item, 1, 1, 100, 1) for item in items],
        "sequenced_orders": [
            ("SO1", item, None, 1, 1, row_no, None) for row_no, item in enumerate(items)
        ],
        "master_item": [(item, 10) for item in items],
    }
    return factories.write_parquet(tables, folder)


def test_bom_loads_row_count_scales_linearly_with_order_lines(spark, tmp_path):
    loads_df = bom_loads(load_factory(spark, write_large_order(2_000, tmp_path)))
    assert collect_rows(loads_df.selectExpr("count(*)", "sum(copies)")) == [
        (2 * 2_000, 2 * 2_000**2)
    ]


@pytest.mark.parametrize(
    "listing",
    [stages.order_operations, stages.order_load_direct, stages.order_load_bom],
)
def test_large_order_output_is_distributed_across_partitions(
    cluster, tmp_path, listing
):
    df = listing(cluster, write_large_order(3_000, tmp_path)).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [count for _, count in collect_rows(df.groupBy("task").count())]
    assert sum(partition_sizes) == 2 * 3_000**2 > 10 * max(partition_sizes)


def get_shuffle_keys(df, capsys):
    """Return the set of hash partitioning columns for each shuffle in the query plan."""
    partitionings = re.findall(r"hashpartitioning\((.*)\)", get_query_plan(df, capsys))
    return [set(re.findall(r"(\w+)#", partitioning)) for partitioning in partitionings]


def test_lines_are_shuffled_once_for_all_variants_and_buffers(spark, awkward, capsys):
    factory = load_factory(spark, awkward)
    variants = "IF(row_no % 3 = 0, array(0.1D), array(0.1D, -1 / 3))"
    bom_queues = queues.build_bom_queues(
        factory, variants=variants, priority=["seq * variant"]
    )
    lines_df = quoted_lines(bom_queues, october(17))
    shuffle_keys = get_shuffle_keys(lines_df, capsys)
    assert sum("order_id" in key for key in shuffle_keys) == 1 and not any(
        "variant" in key for key in shuffle_keys
    )
    assert_same_rows(
        lines_df,
        collect_rows(quoted_lines(replace(bom_queues, variants=()), october(17))),
    )


def test_slice_count_scales_with_shuffle_partitions(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", 300)
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    sliced_df = with_slices(cluster.range(0, 100_000, numPartitions=2), ["id"])
    assert 250 < sliced_df.selectExpr("max(slice)").first()[0] < 300


def test_variants_in_file_order_share_one_shuffle_of_the_loads(
    spark, workshop, monkeypatch
):
    shuffled_row_counts = []
    original_partition_by_slice = queues.partition_by_slice

    def spy_partition_by_slice(df, order, like):
        shuffled_row_counts.append(df.count())
        return original_partition_by_slice(df, order, like)

    monkeypatch.setattr(queues, "partition_by_slice", spy_partition_by_slice)
    assert (
        queues.build_bom_queues(
            load_factory(spark, workshop), variants="array(1, 2, 3)"
        ).rows.count()
        == 3 * 5
    )
    assert shuffled_row_counts == [5]


def test_for_lines_filters_large_tables_without_a_shuffle(cluster, workshop, capsys):
    factory = load_factory(cluster, workshop)
    filtered_factory = factory.for_lines(
        factory["sequenced_orders"].where("order_id = 'SO2'")
    )
    assert not any(
        get_shuffle_keys(df, capsys) for df in filtered_factory.tables.values()
    )
    assert_same_rows(
        filtered_factory["component_allocation"], [("SO2", "T", "P1", "B", 720.0)]
    )
    assert_same_rows(filtered_factory["master_item"], [("B", 20), ("T", 20)])


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MOST_WORDS", 16)
    df = spark.range(1_000)
    filtered_df = sieve.BloomFilter(df.where("id % 4 = 0"), ["id"]).sift(df, ["id"])
    assert (
        set(range(0, 1_000, 4))
        < {key for (key,) in collect_rows(filtered_df)}
        < set(range(1_000))
    )


def test_component_totals_are_added_to_operations_without_a_shuffle(
    cluster, awkward, capsys
):
    factory = load_factory(cluster, awkward)
    dimension_tables = (
        "master_plant",
        "master_ccr",
        "map_ccr_itemtype",
        "route_details",
    )
    loads_df = bom_loads(
        factory.replace(
            **{name: factory[name].hint("broadcast") for name in dimension_tables}
        )
    )
    shuffle_keys = get_shuffle_keys(loads_df, capsys)
    assert shuffle_keys and not any("ccr_code" in key for key in shuffle_keys)


def test_shuffle_partitions_scale_with_input_size_unless_overridden(
    cluster, workshop, small, monkeypatch
):
    monkeypatch.setattr("dueline.session.INPUT_BYTES_PER_TASK", 100)
    load_factory(cluster, workshop)
    baseline_partitions = get_shuffle_partitions(cluster)
    load_factory(cluster, small)
    assert 32 < baseline_partitions < get_shuffle_partitions(cluster)
    assert cluster.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert cluster.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8k"
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 40)
    load_factory(cluster, small)
    assert get_shuffle_partitions(cluster) == 40
