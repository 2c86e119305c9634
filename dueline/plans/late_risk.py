"""Predict from historical quotes whether a new order line will miss its requested date, without queueing it."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.factory import Factory, load_factory
from dueline.functions.dates import (
    WEEK,
    date_literal,
    entered_before,
    parse_today,
    to_utc_date,
)
from dueline.operators.queues import build_bom_queues
from dueline.operators.quoting import get_item_buffers, quoted_lines
from dueline.operators.relational import with_columns, aggregate_for_join, aggregate_by
from dueline.operators.routing import LINE, get_order_routes
from dueline.plans.learning import report_quality
from dueline.sources.workspace import materialize, resolve_output_folder, write_table

# Margins are the days from the requested date to each expected date, asinh-scaled to dampen outliers.
FEATURES = {
    "queue_margin": "asinh(queue_days - slack_days)",
    "buffer_margin": "asinh(buffer_days - slack_days)",
    "margin": "asinh(greatest(queue_days, buffer_days) - slack_days)",
    "lacks_buffer": "double(NOT has_buffer)",
}

# A resource's queue is treated as broken once it has not been a bottleneck for this many of its average intervals.
_QUIET_INTERVALS = 8


def predict_late_promise_risk(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | str | None = None,
    train_before: date | str | None = None,
) -> DataFrame:
    """Return the late-promise probability and actual label for each line first entered on or after ``train_before``.

    Writes the model to ``late_risk_model``, the queue trends it depends on to ``queue_trends`` and the
    holdout metrics to ``late_risk_quality``. A scored line's own quote is used only for ``is_late``.
    By default the last two weeks before ``today`` are held out.
    """
    today = parse_today(today)
    train_before = train_before or today - 2 * WEEK
    output = resolve_output_folder(spark, output)
    factory = load_factory(spark, folder)
    lines = materialize(_build_labelled_lines(factory, today, train_before), "lines")
    trends = write_table(
        queue_trends(lines.filter("is_training")), f"{output}/queue_trends"
    )
    examples = materialize(
        with_features(lines.drop("bottleneck_ccr_id", "quoted_days"), factory, trends),
        "examples",
    )

    training = examples.filter("is_training")
    holdout = examples.filter("NOT is_training")
    if training.isEmpty():
        predictions = with_columns(holdout, late_probability="0.5D")
    else:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        stages = [assembler, LogisticRegression(regParam=0.003, maxIter=15)]
        Pipeline(stages=stages).fit(training).write().overwrite().save(
            f"{output}/late_risk_model"
        )
        predictions = PipelineModel.load(f"{output}/late_risk_model").transform(holdout)
        predictions = predictions.withColumn(
            "late_probability", F.round(vector_to_array("probability")[1], 6)
        )
    predictions = materialize(
        predictions.select(*LINE, "label", "late_probability"), "scored"
    )
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability"
    ).evaluate(predictions)
    report_quality(
        predictions,
        f"{output}/late_risk_quality",
        lines="count(*)",
        area_under_roc=f"IF(min(label) < max(label), double('{roc_auc}'), NULL)",
        brier_score="avg(pow(late_probability - label, 2))",
    )
    return predictions.selectExpr(*LINE, "label = 1 AS is_late", "late_probability")


def _build_labelled_lines(
    factory: Factory, today: date | str, train_before: date | str
) -> DataFrame:
    line_entries = aggregate_for_join(
        factory["sequenced_orders"],
        LINE,
        is_training=f"any({entered_before(train_before)})",
        entry_day=f"least(datediff({to_utc_date('min(entry_timestamp)')}, {date_literal(train_before)}), -1)",
        position="double(max(row_no))",
    )
    return (
        quoted_lines(build_bom_queues(factory), today)
        .filter("cr_duedate IS NOT NULL")
        .join(line_entries, LINE)
        .selectExpr(
            *line_entries.columns,
            "plant_code",
            "bottleneck_ccr_id",
            f"datediff(cr_duedate, {date_literal(today)}) AS slack_days",
            f"datediff(fol_duedate, {date_literal(today)}) AS quoted_days",
            "double(due_date > cr_duedate) AS label",
        )
    )


def queue_trends(training: DataFrame) -> DataFrame:
    """Fit a linear trend of quoted days on file position per bottleneck, with the day after which it is stale."""
    slope_expr = "greatest(regr_slope(quoted_days, position), 0D)"
    return aggregate_by(
        training.filter("quoted_days IS NOT NULL").withColumnRenamed(
            "bottleneck_ccr_id", "ccr_id"
        ),
        ["ccr_id"],
        slope=slope_expr,
        intercept=f"avg(quoted_days) - {slope_expr} * avg(position)",
        quiet_after=f"max(entry_day) + {_QUIET_INTERVALS} * (max(entry_day) - min(entry_day) + 7) / count(*)",
    )


def with_features(lines: DataFrame, factory: Factory, trends: DataFrame) -> DataFrame:
    """Add feature columns derived from each line's inputs, the master data and the trends of its order's resources."""
    order_trends = aggregate_by(get_order_routes(factory), ["order_id", "ccr_id"]).join(
        trends, "ccr_id"
    )
    queue_estimates = lines.join(order_trends, "order_id").filter(
        "entry_day <= quiet_after"
    )
    queue_estimates = aggregate_for_join(
        queue_estimates, LINE, queue_days="max(intercept + slope * position)"
    )
    buffers = aggregate_for_join(
        get_item_buffers(factory),
        ["plant_code", "item_id"],
        buffer_days="max(procurement_buffer + production_buffer)",
        has_buffer="any(production_buffer IS NOT NULL)",
    )
    enriched_lines = lines.join(queue_estimates, LINE, "left").join(
        buffers, ["plant_code", "item_id"], "left"
    )
    return with_columns(
        enriched_lines.fillna(
            {"queue_days": 0.0, "buffer_days": 0.0, "has_buffer": False}
        ),
        **FEATURES,
    )
