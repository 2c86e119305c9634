"""Tests for held-out model accuracy and the absence of target leakage."""

from datetime import date, datetime, timezone

import numpy as np
import pytest

from dueline.operators.effects import predict_out_of_fold
from dueline.plain_sql import render_statement
from dueline.plans import learning
from dueline.plans.late_risk import predict_late_promise_risk
from tests import factories
from tests.compare import assert_same_rows, connect, collect_rows


def test_touch_time_model_beats_geometric_mean_baseline(spark, small, tmp_path):
    predictions_pdf = learning.predict_touch_times(
        spark, small, str(tmp_path)
    ).toPandas()
    log_times_pdf = np.log(
        predictions_pdf.dropna()[["observed_touch_time", "predicted_touch_time"]]
    )
    log_mae = (
        (log_times_pdf.predicted_touch_time - log_times_pdf.observed_touch_time)
        .abs()
        .mean()
    )
    assert (
        log_mae
        < 0.4
        * (log_times_pdf.observed_touch_time - log_times_pdf.observed_touch_time.mean())
        .abs()
        .mean()
    )
    assert spark.read.parquet(
        f"{tmp_path}/touch_time_quality"
    ).first().log_error == pytest.approx(log_mae)
    assert spark.read.parquet(f"{tmp_path}/touch_time_proposals").count() == len(
        predictions_pdf
    ) - len(log_times_pdf)


def test_buffer_model_beats_median_baseline(spark, medium):
    labeled_pdf = learning.predict_item_buffers(spark, medium).toPandas().dropna()
    mae = (labeled_pdf.predicted_days - labeled_pdf.observed_days).abs().mean()
    assert (
        mae
        < 0.5
        * (labeled_pdf.observed_days - labeled_pdf.observed_days.median()).abs().mean()
    )


def test_every_mapped_or_required_pair_has_valid_prediction(spark, awkward):
    touch_times = collect_rows(learning.predict_touch_times(spark, awkward))
    query = f"""SELECT item_type_id, ccr_id, avg(touch_time_in_mins)
                FROM (SELECT * FROM ({render_statement("map_ccr_itemtype")}) WHERE touch_time_in_mins > 0
                      UNION ALL SELECT item_type_id, ccr_id, NULL FROM ({render_statement("operations")}))
                WHERE item_type_id NOTNULL AND ccr_id NOTNULL GROUP BY ALL"""
    assert_same_rows(
        [row[:3] for row in touch_times], connect(awkward).sql(query).fetchall()
    )
    assert all(0 < row[3] < np.inf for row in touch_times)
    buffers = {
        row[:2]: row[2:]
        for row in collect_rows(learning.predict_item_buffers(spark, awkward))
    }
    assert any(observed is None for observed, _ in buffers.values())
    assert all(0 <= predicted < np.inf for _, predicted in buffers.values())


def test_out_of_fold_predictions_do_not_leak_target(spark):
    def predict_with_outlier(outlier):
        value_expr = f"IF(id = 9, {outlier}D, id % 4) AS value"
        df = spark.range(200).selectExpr("id", "nullif(id % 4, 0) AS kind", value_expr)
        return dict(
            collect_rows(
                predict_out_of_fold(df, ["id"], ["kind"], "value").select(
                    "id", "prediction"
                )
            )
        )

    baseline = predict_with_outlier(1)
    perturbed = predict_with_outlier(1_000)
    assert all(
        baseline[row_id] == pytest.approx(row_id % 4, abs=0.01) for row_id in baseline
    )
    assert perturbed[9] == pytest.approx(baseline[9]) and max(perturbed.values()) > 10


def test_product_clusters_are_compact_and_deterministic_with_correct_distances(
    spark, medium, tmp_path
):
    loads_sql = f"SELECT * FROM ({render_statement('bom_loads')}) WHERE item_id NOTNULL AND orderload_on_ccr > 0"
    minutes = (
        connect(medium)
        .sql(loads_sql)
        .df()
        .pivot_table("orderload_on_ccr", "item_id", "ccr_id", "sum", 0)
    )
    profiles = minutes.div(minutes.sum(axis=1), axis=0)
    items_pdf = (
        learning.cluster_product_families(spark, medium, str(tmp_path))
        .toPandas()
        .set_index("item_id")
        .sort_index()
    )
    centroids = profiles.groupby(items_pdf.family).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert (
        list(items_pdf.index) == list(profiles.index)
        and items_pdf.family.between(0, 29).all()
    )
    assert np.allclose(items_pdf.load_minutes, minutes.sum(axis=1))
    assert np.allclose(
        items_pdf.distance,
        np.linalg.norm(profiles - centroids.loc[items_pdf.family].to_numpy(), axis=1),
    )
    assert (items_pdf.distance <= distances.min(axis=1) + 1e-6).mean() >= 0.95
    assert (items_pdf.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert spark.read.parquet(f"{tmp_path}/family_profiles").count() == len(centroids)
    rerun_df = learning.cluster_product_families(spark, medium)
    assert (
        dict(collect_rows(rerun_df.select("item_id", "family")))
        == items_pdf.family.to_dict()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium, tmp_path):
    forecast_df = learning.forecast_resource_intake(spark, medium, str(tmp_path))
    intake_sql = f"""SELECT ccr_id, entry_timestamp::DATE - DATE '2025-10-10', coalesce(sum(orderload_on_ccr), 0)
                 FROM ({render_statement("direct_loads")}) GROUP BY ALL"""
    actual = {
        (resource, day_offset): minutes
        for resource, day_offset, minutes in connect(medium).sql(intake_sql).fetchall()
    }
    model_error = baseline_error = 0
    for resource, day, minutes, predicted in collect_rows(forecast_df):
        day_offset = (day - date(2025, 10, 10)).days
        assert 0 <= day_offset < 7 and minutes == pytest.approx(
            actual.get((resource, day_offset), 0)
        )
        model_error += abs(predicted - minutes)
        baseline_error += abs(actual.get((resource, day_offset - 7), 0) - minutes)
    assert model_error < 0.9 * baseline_error
    assert spark.read.parquet(f"{tmp_path}/forecast_quality").first() == pytest.approx(
        (model_error, baseline_error)
    )


def test_forecast_does_not_leak_holdout_week(spark, awkward, tmp_path):
    tables = factories.awkward()
    holdout_start = datetime(2025, 10, 10, tzinfo=timezone.utc)
    training_rows = [
        row for row in tables["sequenced_orders"] if row[6] and row[6] < holdout_start
    ]
    training_folder = factories.write_parquet(
        tables | {"sequenced_orders": training_rows}, tmp_path
    )
    expected = collect_rows(
        learning.forecast_resource_intake(spark, training_folder).drop("actual_minutes")
    )
    assert len(expected) == 7 * len(tables["master_ccr"]) and all(
        row[2] >= 0 for row in expected
    )
    assert_same_rows(
        learning.forecast_resource_intake(spark, awkward).drop("actual_minutes"),
        expected,
    )


def test_late_risk_ranks_late_lines_above_on_time_lines(spark, medium, tmp_path):
    scored_pdf = predict_late_promise_risk(spark, medium, str(tmp_path)).toPandas()
    n_late = scored_pdf.is_late.sum()
    n_on_time = (~scored_pdf.is_late).sum()
    auc = (
        (
            scored_pdf.late_probability.rank()[scored_pdf.is_late].sum()
            - n_late * (n_late + 1) / 2
        )
        / n_late
        / n_on_time
    )
    assert auc > 0.9 and scored_pdf.late_probability.between(0, 1).all()
    assert spark.read.parquet(
        f"{tmp_path}/late_risk_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.01)
    assert (tmp_path / "late_risk_model").is_dir()


def test_late_risk_scores_exactly_the_holdout_lines(spark, awkward):
    holdout_sql = f"""SELECT order_id, item_id, due_date > cr_duedate FROM ({render_statement("quoted_lines")})
                   ANTI JOIN (SELECT * FROM ({render_statement("sequenced_orders")}) WHERE entry_timestamp < '2025-10-03')
                   USING (order_id, item_id) WHERE cr_duedate NOTNULL"""
    scored = collect_rows(predict_late_promise_risk(spark, awkward))
    assert_same_rows(
        [row[:3] for row in scored], connect(awkward).sql(holdout_sql).fetchall()
    )
    assert all(0 <= row[3] <= 1 for row in scored)


def test_late_risk_defaults_to_half_without_training_data(spark, workshop):
    assert_same_rows(
        predict_late_promise_risk(spark, workshop),
        [("SO1", "A", True, 0.5), ("SO2", "B", False, 0.5)],
    )


@pytest.mark.parametrize(
    ("earlier", "scored"),
    [("SO1", ("SO2", "B", False, 1.0)), ("SO2", ("SO1", "A", True, 0.0))],
)
def test_late_risk_handles_single_class_training_data(spark, tmp_path, earlier, scored):
    tables = factories.workshop()
    training_timestamp = datetime(2025, 9, 1, tzinfo=timezone.utc)
    rows = [
        (*row[:6], training_timestamp if row[0] == earlier else None)
        for row in tables["sequenced_orders"]
    ]
    folder = factories.write_parquet(tables | {"sequenced_orders": rows}, tmp_path)
    assert_same_rows(predict_late_promise_risk(spark, folder), [scored])


def test_late_risk_does_not_leak_quote_of_scored_line(spark, tmp_path):
    tables = factories.workshop()
    training_timestamp = datetime(2025, 9, 1, tzinfo=timezone.utc)
    training_rows = [
        (*row[:6], training_timestamp) for row in tables["sequenced_orders"][:2]
    ]
    tables["sequenced_orders"] = [
        *training_rows,
        ("SO3", "A", "05-11-2025", 3, 1, 30, None),
    ]
    overloaded_tables = tables | {
        "order_allocation": [
            *tables["order_allocation"][:2],
            ("SO3", "A", "P1", 900_000),
        ]
    }
    on_time, late = (
        predict_late_promise_risk(
            spark, factories.write_parquet(case_tables, tmp_path / str(case))
        ).first()
        for case, case_tables in enumerate([tables, overloaded_tables])
    )
    assert (on_time.is_late, late.is_late) == (False, True)
    assert 0 < on_time.late_probability == late.late_probability < 1
