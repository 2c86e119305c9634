"""Approximate metrics from sketches and samples, for cases where an exact result does not justify the shuffle cost."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dueline.factory import load_factory
from dueline.functions.dates import date_literal, parse_today, to_utc_date, week_start
from dueline.operators.copies import weighted_sum
from dueline.operators.loads import LOAD, bom_loads
from dueline.operators.relational import with_columns, aggregate_by
from dueline.operators.routing import order_operations
from dueline.plans.promises import get_promised_lines
from dueline.sources.schemas import BOM_LOAD_TABLES, OPERATION_TABLES, ORDER_TABLES
from dueline.sources.workspace import resolve_output_folder, write_table

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# 2^14 HyperLogLog (HLL) registers keep the standard error of distinct counts below 1%.
_DISTINCT_PRECISION = 14
# A frequent-items sketch of this size has a count error below 0.1% of all rows.
_MAX_ITEMS_TRACKED = 6_000


def approx_lead_time_quantiles(
    spark: SparkSession,
    folder: str,
    percentiles: Sequence[int] = (50, 90, 99),
    today: date | str | None = None,
) -> DataFrame:
    """Estimate lead time percentiles per plant, in days from today to the promised date."""
    today = parse_today(today)
    probabilities_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    plant_quantiles = aggregate_by(
        get_promised_lines(spark, folder, today).filter("due_date IS NOT NULL"),
        ["plant_code"],
        lines="count(*)",
        quantiles=f"percentile_approx(datediff(due_date, {date_literal(today)}), array({probabilities_sql}), {_QUANTILE_ACCURACY})",
    )
    percentile_map_expr = f"map_from_arrays(array({', '.join(f'{percentile:d}' for percentile in percentiles)}), quantiles)"
    estimates = plant_quantiles.selectExpr(
        "*", f"explode({percentile_map_expr}) AS (percentile, lead_days)"
    )
    return estimates.select("plant_code", "percentile", "lines", "lead_days")


def approx_distinct_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct order and item counts per resource and entry week, per resource, and overall.

    Weekly HLL sketches are written to ``weekly_sketches`` and merged to produce the coarser levels.
    """
    factory = load_factory(spark, folder, OPERATION_TABLES)
    orders_with_week = with_columns(
        factory["sequenced_orders"],
        week_start=week_start(to_utc_date("entry_timestamp")),
    )
    sketches = aggregate_by(
        order_operations(factory.replace(sequenced_orders=orders_with_week)),
        ["ccr_id", "week_start"],
        operations="sum(copies)",
        orders=f"hll_sketch_agg(xxhash64(order_id), {_DISTINCT_PRECISION})",
        items=f"hll_sketch_agg(IF(item_id IS NULL, NULL, xxhash64(item_id)), {_DISTINCT_PRECISION})",
    )
    return merge_weekly_sketches(
        write_table(sketches, f"{resolve_output_folder(spark, output)}/weekly_sketches")
    )


def merge_weekly_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of the stored weekly sketches into weekly, per-resource and overall estimates."""
    estimates = sketches.rollup("ccr_id", "week_start").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'week' WHEN 1 THEN 'resource' ELSE 'all' END AS scope"
        ),
        expr("sum(operations) AS operations"),
        expr("hll_sketch_estimate(hll_union_agg(orders, true)) AS approx_orders"),
        expr("hll_sketch_estimate(hll_union_agg(items, true)) AS approx_items"),
    )
    return estimates.select(
        "scope", "ccr_id", "week_start", "operations", "approx_orders", "approx_items"
    )


def approx_frequent_components(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Find components that account for at least ``share`` of their plant's allocation rows.

    The result may include less frequent components, but none below half of ``share``.
    """
    if not 0.005 <= share <= 1:
        raise ValueError(f"share must be between 0.005 and 1, not {share}")
    factory = load_factory(spark, folder, ["component_allocation"])
    allocations = factory.select("component_allocation", "plant_code", "item_code")
    top_k_by_plant = aggregate_by(
        allocations.dropna(),
        ["plant_code"],
        plant_rows="count(*)",
        leaders=f"approx_top_k(item_code, {ceil(2 / share)}, {_MAX_ITEMS_TRACKED})",
    )
    candidates = top_k_by_plant.selectExpr(
        "plant_code", "inline(leaders) AS (item_code, approx_rows)", "plant_rows"
    )
    return candidates.filter(f"approx_rows >= plant_rows * {0.75 * share}D")


def estimate_load_from_sample(
    spark: SparkSession, folder: str, sampling_factor: int = 10
) -> DataFrame:
    """Estimate each resource's total load from a sample of about one in ``sampling_factor`` complete orders.

    Sampling on a hash of the order ID selects the same orders in every table at scan time,
    and is deterministic across runs.
    """
    factory = load_factory(spark, folder, BOM_LOAD_TABLES)
    sample_filter = f"pmod(xxhash64(order_id), {sampling_factor:d}) = 0"
    sampled_factory = factory.replace(
        **{name: factory[name].filter(sample_filter) for name in ORDER_TABLES}
    )
    estimates = aggregate_by(
        bom_loads(sampled_factory),
        ["ccr_id"],
        sampled_orders="count(DISTINCT order_id)",
        estimated_minutes=f"{sampling_factor} * {weighted_sum(LOAD)}",
    )
    return (
        factory.select("master_ccr", "ccr_id")
        .join(estimates, "ccr_id", "left")
        .fillna(0)
    )
