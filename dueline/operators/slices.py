"""Running totals over groups that are too large for a single task.

A factory has few resources and plants, so a window partitioned by either would sort a large share
of all rows in one task. Instead, rows are range-partitioned into *slices* of similar size. Each slice is
scanned independently, and only one summary row per group and slice goes through a group-wide window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, from_json, lit

from dueline.operators.relational import with_columns, join_null_safe, aggregate_by
from dueline.session import get_shuffle_partitions
from dueline.sources.workspace import materialize

SMALLEST_SLICE = 500
_SAMPLES_PER_SLICE = 8
_SAMPLES_PER_TASK = 64
_MAX_SAMPLES = 1 << 18
# Above this slice count, each task gets only one slice, which keeps the summaries small enough to broadcast.
_AMPLE_SLICES = 256


def over_preceding_rows(partition_key: Sequence[str], order: Sequence[str]) -> str:
    """Return a window clause over all preceding rows of a partition, excluding the current row."""
    partition_by = f"PARTITION BY {', '.join(partition_key)}" if partition_key else ""
    return f"OVER ({partition_by} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def with_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``slice``, a non-decreasing ID that splits the sort order into even ranges. Tied rows share a slice.

    ``order`` holds SQL expressions sorted ascending, nulls last; the last one must not be null. The
    range bounds affect only how work is distributed, never the result.
    """
    return _assign_slices(rows, order, rows)[0]


def partition_by_slice(
    rows: DataFrame, order: Sequence[str], like: DataFrame
) -> DataFrame:
    """Like :func:`with_slices`, but also distribute the slices round-robin across partitions.

    Range bounds are sampled from ``like``, a cheaper DataFrame to read with a similar sort key distribution.
    """
    sliced, num_slices = _assign_slices(rows, order, like)
    return sliced.repartitionById(
        min(num_slices, get_shuffle_partitions(rows.sparkSession)), "slice"
    )


def _assign_slices(
    rows: DataFrame, order: Sequence[str], like: DataFrame
) -> tuple[DataFrame, int]:
    """Return the rows with their slice, and the slice count. The binary search is unrolled to stay in codegen."""
    *nullable_exprs, last_expr = order
    parts = [
        *(part for expr in nullable_exprs for part in (f"isnull({expr})", expr)),
        last_expr,
    ]
    sort_key = (
        f"struct({', '.join(f'{part} AS part_{i}' for i, part in enumerate(parts))})"
        if nullable_exprs
        else last_expr
    )
    keys = like.selectExpr(f"{sort_key} AS cut")
    json_bounds = _sample_range_bounds(keys)
    key_type = dict(keys.dtypes)["cut"]
    bounds = flatten(
        from_json(lit(f"[{','.join(json_bounds)}]"), f"array<array<{key_type}>>")
    )
    num_slices = len(json_bounds) or 1
    rows = rows.withColumns(
        {"cuts": bounds, "slice_key": F.expr(sort_key).cast(key_type), "slice": lit(0)}
    )
    for power in reversed(range((num_slices - 1).bit_length())):
        rows = with_columns(
            rows,
            slice=f"slice + IF(slice_key >= get(cuts, slice + {1 << power}), {1 << power}, 0)",
        )
    # The explode blocks predicate pushdown. A filter pushed through the search would double in size at every step.
    return (
        with_columns(rows.drop("cuts", "slice_key"), slice="explode(array(slice))"),
        num_slices,
    )


def _sample_range_bounds(keys: DataFrame) -> list[str]:
    """Return sorted, evenly spaced range bounds as JSON, taken from a deterministic sample of bounded size."""
    num_partitions = get_shuffle_partitions(keys.sparkSession)
    num_buckets = min(_SAMPLES_PER_TASK * num_partitions, _MAX_SAMPLES)
    bucketed = with_columns(
        keys, draw="xxhash64(cut)", lot=f"pmod(xxhash64(cut), {num_buckets})"
    )
    samples = (
        aggregate_by(bucketed, ["lot"], cut="min_by(cut, draw)", size="count(*)")
        .orderBy("cut")
        .limit(num_buckets)
    )
    samples = samples.selectExpr("to_json(array(cut)) AS text", "size").collect()
    row_count = sum(sample.size for sample in samples)
    stride = max(_SAMPLES_PER_SLICE, len(samples) * SMALLEST_SLICE // max(row_count, 1))
    stride = max(stride, -(-len(samples) // max(num_partitions, _AMPLE_SLICES)))
    return [sample.text for sample in samples[::stride]]


def with_preceding_totals(
    sliced: DataFrame,
    group_key: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    whole_slices: bool = False,
) -> DataFrame:
    """Add running sums (default 0) and maxima (default null) per group, excluding the current row.

    The input needs a ``slice`` column based on the same order, and is read twice. With ``whole_slices``,
    that column is kept and each slice stays in one partition, so later per-slice work needs no shuffle.
    """
    measures = {name: ("sum", expr) for name, expr in (sums or {}).items()}
    measures |= {name: ("max", expr) for name, expr in (maxima or {}).items()}
    slice_window = over_preceding_rows(
        ["slice", *group_key], [f"{expr} NULLS LAST" for expr in order]
    )
    group_window = over_preceding_rows(group_key, ["slice"])
    partitioned = sliced.repartition("slice") if whole_slices else sliced
    local_totals = with_columns(
        partitioned,
        **{
            name: f"{agg_func}({expr}) {slice_window}"
            for name, (agg_func, expr) in measures.items()
        },
    )
    prior_slice_totals = aggregate_by(
        sliced,
        ["slice", *group_key],
        **{
            f"carried_{name}": f"{agg_func}({agg_func}({expr})) {group_window}"
            for name, (agg_func, expr) in measures.items()
        },
    )
    total_exprs = {
        name: f"coalesce(carried_{name}, 0) + coalesce({name}, 0)"
        for name in sums or {}
    }
    total_exprs |= {name: f"greatest(carried_{name}, {name})" for name in maxima or {}}
    joined = with_columns(
        join_null_safe(
            local_totals,
            materialize(prior_slice_totals, "carried"),
            ["slice", *group_key],
        ),
        **total_exprs,
    )
    result = joined.drop(*(f"carried_{name}" for name in measures))
    return result if whole_slices else result.drop("slice")
