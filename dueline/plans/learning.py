"""Models trained on factory data to impute master data, cluster product families and forecast intake.

Proposals and quality reports are written to the output folder. The master data is never modified.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from dueline.factory import load_factory
from dueline.functions.dates import WEEK, date_literal, parse_today, to_utc_date
from dueline.operators.copies import weighted_sum
from dueline.operators.effects import predict_out_of_fold
from dueline.operators.loads import LOAD, bom_loads, direct_loads
from dueline.operators.quoting import get_item_buffers
from dueline.operators.relational import (
    with_columns,
    aggregate_for_join,
    union_by_name,
    aggregate_by,
)
from dueline.operators.routing import order_operations, get_sequenced_lines
from dueline.sources.schemas import BOM_LOAD_TABLES, OPERATION_TABLES
from dueline.sources.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    write_table,
)

log = logging.getLogger(__name__)

# Exponential decay factor: the weight of a week's intake relative to the following week.
_WEEKLY_DECAY = 0.9
# Partition sizing for k-means. It must not depend on the Spark cluster, or the families would not be reproducible.
_ITEMS_PER_TASK = 10_000
_MAX_TASKS = 4_000


def report_quality(predictions: DataFrame, path: str, **metrics: str) -> None:
    """Write and log a single row of quality metrics."""
    log.info(
        "%s: %s",
        path,
        write_table(aggregate_by(predictions, [], **metrics), path).first().asDict(),
    )


def predict_touch_times(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the touch time of each (item type, resource) pair that has a known value or is used by open orders.

    The model multiplies a resource factor by an item type factor. Known pairs are predicted
    out of fold, so their error is a fair estimate of the error of the proposed values.
    """
    output = resolve_output_folder(spark, output)
    factory = load_factory(spark, folder, OPERATION_TABLES)
    key_columns = ["item_type_id", "ccr_id"]
    known_touch_times = factory["map_ccr_itemtype"].filter("touch_time_in_mins > 0")
    candidates = union_by_name(
        [known_touch_times, order_operations(factory).select(*key_columns)]
    )
    pairs = aggregate_by(
        candidates.dropna(subset=key_columns),
        key_columns,
        observed_touch_time="avg(touch_time_in_mins)",
    )
    predictions = predict_out_of_fold(
        pairs, key_columns, ["ccr_id", "item_type_id"], "ln(observed_touch_time)"
    )
    predictions = materialize(
        predictions.selectExpr(
            *pairs.columns, "exp(prediction) AS predicted_touch_time"
        ),
        "scored",
    )
    log_mae_expr = "avg(abs(ln(predicted_touch_time / observed_touch_time)))"
    run_concurrently(
        spark,
        lambda: write_table(
            predictions.filter("observed_touch_time IS NULL"),
            f"{output}/touch_time_proposals",
        ),
        lambda: report_quality(
            predictions.dropna(),
            f"{output}/touch_time_quality",
            pairs="count(*)",
            log_error=log_mae_expr,
        ),
    )
    return predictions


def predict_item_buffers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the standard lead time of each listed or ordered (plant, item) pair from its plant and item type.

    Pairs with known buffers are predicted out of fold. An item with multiple types uses its lowest type ID.
    """
    output = resolve_output_folder(spark, output)
    factory = load_factory(
        spark,
        folder,
        ["sequenced_orders", "master_item", "master_plant", "item_master_plant"],
    )
    key_columns = ["plant_code", "item_code"]
    candidates = union_by_name(
        [get_item_buffers(factory), get_sequenced_lines(factory)]
    ).withColumnRenamed("item_id", "item_code")
    pairs = aggregate_by(
        candidates.dropna(subset=key_columns),
        key_columns,
        observed_days="avg(procurement_buffer + production_buffer)",
    )
    item_types = aggregate_for_join(
        factory["master_item"], ["item_code"], item_type_id="min(item_type_id)"
    )
    pairs_with_type = pairs.join(item_types, "item_code", "left")
    predictions = predict_out_of_fold(
        pairs_with_type, key_columns, ["plant_code", "item_type_id"], "observed_days"
    )
    predictions = materialize(
        predictions.selectExpr(
            *pairs.columns, "greatest(prediction, 0D) AS predicted_days"
        ),
        "scored",
    )
    mae_expr = "avg(abs(predicted_days - observed_days))"
    run_concurrently(
        spark,
        lambda: write_table(
            predictions.filter("observed_days IS NULL"), f"{output}/buffer_proposals"
        ),
        lambda: report_quality(
            predictions.dropna(),
            f"{output}/buffer_quality",
            pairs="count(*)",
            days_error=mae_expr,
        ),
    )
    return predictions


def cluster_product_families(
    spark: SparkSession, folder: str, output: str | None = None, num_families: int = 30
) -> DataFrame:
    """Cluster finished goods with k-means on their load *profile*, the share of their minutes on each resource.

    Returns each item's distance from its family's centroid and writes the centroids to ``family_profiles``.
    """
    factory = load_factory(spark, folder, BOM_LOAD_TABLES)
    loads = bom_loads(factory).filter(f"item_id IS NOT NULL AND {LOAD} > 0")
    item_loads = materialize(
        aggregate_by(loads, ["item_id", "ccr_id"], minutes=weighted_sum(LOAD)),
        "minutes",
    )
    # Safe to collect: there is one ID per feature dimension, so the model itself is num_families times larger.
    resource_ids = sorted(
        row.ccr_id for row in aggregate_by(item_loads, ["ccr_id"]).collect()
    )
    resource_ids_expr = (
        f"CAST(array({', '.join(map(str, resource_ids))}) AS array<bigint>)"
    )
    load_map_expr = "map_from_entries(collect_list((ccr_id, minutes)))"
    items = aggregate_by(
        item_loads, ["item_id"], load_minutes="sum(minutes)", used=load_map_expr
    )
    items = with_columns(
        items,
        profile=f"transform({resource_ids_expr}, id -> coalesce(used[id] / load_minutes, 0D))",
    ).drop("used")
    items = materialize(
        (
            _with_families(items, num_families)
            if resource_ids
            else with_columns(items, family="0")
        ),
        "items",
    )
    centroids = items.groupBy("family").agg(
        vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("mean")
    )
    centroids = write_table(
        with_columns(centroids, ccr_ids=resource_ids_expr),
        f"{resolve_output_folder(spark, output)}/family_profiles",
    )
    squared_diffs_expr = (
        "zip_with(profile, mean, (own, usual) -> (own - usual) * (own - usual))"
    )
    distance_expr = f"sqrt(aggregate({squared_diffs_expr}, 0D, (so_far, square) -> so_far + square)) AS distance"
    return items.join(broadcast(centroids), "family").selectExpr(
        "item_id", "load_minutes", "family", distance_expr
    )


def _with_families(items: DataFrame, num_families: int) -> DataFrame:
    """Assign each item to a k-means cluster in the ``family`` column.

    A fixed seed is only reproducible on identical features in the same order, so features are rounded and rows sorted.
    """
    items = materialize(items, "profiles")
    training = items.repartition(
        min(1 + items.count() // _ITEMS_PER_TASK, _MAX_TASKS), "item_id"
    )
    features = array_to_vector(
        expr("transform(profile, share -> rint(share * 1e9) / 1e9)")
    )
    training = training.sortWithinPartitions("item_id").withColumn("features", features)
    model = KMeans(k=num_families, seed=17, maxIter=30, predictionCol="family").fit(
        training
    )
    return model.transform(training).drop("features")


def forecast_resource_intake(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
    first_day: date | str | None = None,
) -> DataFrame:
    """Forecast each resource's incoming load from pending quantities for the seven days starting on ``first_day``.

    The forecast is the factory-wide average intake for the weekday times the resource's share. Both are
    fitted on earlier days only, with recent weeks weighted more heavily. Defaults to the week before
    ``today``, so that ``forecast_quality`` can compare the error with a baseline that repeats the previous week.
    """
    factory = load_factory(spark, folder, OPERATION_TABLES)
    start_expr = date_literal(first_day or parse_today(today) - WEEK)
    dated_orders = with_columns(
        factory["sequenced_orders"],
        day_no=f"datediff({to_utc_date('entry_timestamp')}, {start_expr})",
    )
    loads = direct_loads(
        factory.replace(sequenced_orders=dated_orders.filter("day_no < 7"))
    )
    daily_intake = materialize(
        aggregate_by(loads, ["ccr_id", "day_no"], minutes=weighted_sum(LOAD)), "intake"
    )

    weekday_averages, resource_shares = _fit_intake(daily_intake.filter("day_no < 0"))
    date_spine = factory.select(
        "master_ccr", "ccr_id", "explode(sequence(0, 6)) AS day_no"
    )
    baseline = daily_intake.selectExpr(
        "ccr_id", "day_no + 7 AS day_no", "minutes AS repeated"
    )
    actuals_with_baseline = date_spine.join(
        daily_intake, ["ccr_id", "day_no"], "left"
    ).join(baseline, ["ccr_id", "day_no"], "left")
    forecast = (
        actuals_with_baseline.join(weekday_averages, "day_no", "left")
        .join(resource_shares, "ccr_id", "left")
        .fillna(0.0)
        .selectExpr(
            "ccr_id",
            f"date_add({start_expr}, day_no) AS day",
            "minutes AS actual_minutes",
            "round(usual * share, 6) AS forecast_minutes",
            "repeated",
        )
    )
    forecast = materialize(forecast, "forecast")
    report_quality(
        forecast,
        f"{resolve_output_folder(spark, output)}/forecast_quality",
        forecast_error="sum(abs(forecast_minutes - actual_minutes))",
        repeat_error="sum(abs(repeated - actual_minutes))",
    )
    return forecast.drop("repeated")


def _fit_intake(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the intake model on historical days (``day_no < 0``).

    Returns the factory's weighted average minutes (``usual``) for days 0 to 6, and each resource's ``share``.
    """
    weight_expr = f"pow({_WEEKLY_DECAY}D, (-1 - day_no) DIV 7)"
    history = with_columns(history, weighted=f"greatest(minutes, 0D) * {weight_expr}")
    earliest_day, weighted_total = aggregate_by(
        history, [], earliest="min(day_no)", overall="sum(weighted)"
    ).first()
    # Days without intake have no row, so a weekday's weights are summed as a geometric series.
    weight_sum_expr = f"(1 - pow({_WEEKLY_DECAY}D, (day_no - ({earliest_day or -7})) DIV 7)) / (1 - {_WEEKLY_DECAY}D)"
    weekday_averages = aggregate_by(
        with_columns(history, day_no="pmod(day_no, 7)"),
        ["day_no"],
        usual=f"sum(weighted) / ({weight_sum_expr})",
    )
    return weekday_averages, aggregate_by(
        history, ["ccr_id"], share=f"try_divide(sum(weighted), {weighted_total or 0}D)"
    )
