"""A cross-fitted additive model: a global mean plus an effect for each of a few categorical factors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dueline.operators.relational import with_columns, join_null_safe, aggregate_by
from dueline.sources.workspace import materialize

FOLDS = 10
_PASSES = 2
# Pseudo-count that shrinks each effect towards 0, as if this many extra rows had zero effect.
_SHRINKAGE = 0.3


def predict_out_of_fold(
    df: DataFrame, key: Sequence[str], factors: Sequence[str], target: str
) -> DataFrame:
    """Add a ``prediction`` of the target from a model trained on the other folds, so never on the row itself.

    Rows with a null target are scored but not used for training. All fold models are fitted in parallel
    by backfitting on aggregates per factor combination. Regardless of input size, the rows are scanned
    once for aggregation and once for scoring. Unseen categories have zero effect.
    """
    df = materialize(
        with_columns(df, fold=f"int(pmod(xxhash64({', '.join(key)}), {FOLDS}))"),
        "examples",
    )
    fold_stats = aggregate_by(
        df,
        [*factors, "fold"],
        seen=f"count({target})",
        total=f"coalesce(sum({target}), 0D)",
    )
    train_stats = aggregate_by(
        fold_stats.selectExpr(
            "* EXCEPT (fold)",
            "fold AS own_fold",
            f"explode(sequence(0, {FOLDS - 1})) AS fold",
        ),
        ["fold", *factors],
        seen="sum(IF(own_fold = fold, 0, seen))",
        total="sum(IF(own_fold = fold, 0D, total))",
    )
    train_stats = with_columns(train_stats, prediction="0D")
    for partition_by in [
        "fold",
        *(f"fold, {factor}" for factor in list(factors) * _PASSES),
    ]:
        residual_expr = (
            f"sum(total - seen * prediction) OVER (PARTITION BY {partition_by})"
        )
        count_expr = f"sum(seen) OVER (PARTITION BY {partition_by})"
        train_stats = with_columns(
            train_stats,
            prediction=f"prediction + {residual_expr} / ({count_expr} + {_SHRINKAGE}D)",
        )
    # Round away floating-point differences caused by summation order, so reruns are reproducible.
    models = train_stats.selectExpr(
        "fold", *factors, "round(prediction, 6) AS prediction"
    )
    return join_null_safe(df, models, ["fold", *factors]).drop("fold")
