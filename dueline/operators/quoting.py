"""Quote due dates from queues. A line is due on the latest of its requested, queue and lead-time dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from dueline.factory import Factory
from dueline.functions.dates import MINUTES_PER_DAY, date_literal, add_days
from dueline.operators.copies import explode_copies_without_shuffle
from dueline.operators.loads import LOAD
from dueline.operators.queues import Queues, with_last_fol
from dueline.operators.relational import (
    with_columns,
    aggregate_for_join,
    aggregate_by,
    with_key_hash,
)
from dueline.operators.routing import LINE, get_sequenced_lines

BUFFERS = ("procurement_buffer", "production_buffer")
LINE_MAXIMA = ("max_orderload_on_ccr", "max_fol_on_ccr", "ccr_code_with_max_fol")
QUOTE_COLUMNS = (
    *LINE,
    "cr_duedate",
    "seq",
    "residual_buffer",
    *BUFFERS,
    "ccr_code_with_max_fol",
    "fol_duedate",
    "buffer_duedate",
    "due_date",
)

DAYS_LATE = "greatest(datediff(due_date, cr_duedate), 0)"
_MAX_FOL = "greatest(first_fol, last_fol)"
_LATEST_DATE = "greatest(cr_duedate, fol_duedate, buffer_duedate)"
_NULL_BUFFERS = f"array(struct({', '.join(f'double(NULL) AS {name}' for name in BUFFERS)}, 1L AS copies))"

# Sentinel for ``today``: read each run's planning date from the ``variant`` column.
VARIANT_DAY = "variant"


def _planning_date_sql(today: date | str) -> str:
    return VARIANT_DAY if today == VARIANT_DAY else date_literal(today)


def queue_date(today: date | str, production_buffer: str = "production_buffer") -> str:
    """Return SQL for the date a line clears its longest queue, largest load and residual production buffer."""
    wait_days = (
        f"max_orderload_on_ccr / {MINUTES_PER_DAY} + max_fol_on_ccr / {MINUTES_PER_DAY}"
    )
    return add_days(
        _planning_date_sql(today),
        f"{wait_days} + residual_buffer * {production_buffer} + 1",
    )


def lead_time_date(today: date | str, buffers: Sequence[str] = BUFFERS) -> str:
    """Return SQL for a line's completion date based only on its standard lead times."""
    return add_days(_planning_date_sql(today), " + ".join(buffers))


def bottleneck(fol: str) -> str:
    """Return a SQL aggregate for the maximum ``fol`` and its resource, breaking ties by lowest ``ccr_id``."""
    return f"max(IF({fol} IS NULL, NULL, struct({fol} AS fol, ~ccr_id AS precedence, ccr_id, ccr_code)))"


def get_item_buffers(factory: Factory) -> DataFrame:
    """Return the standard lead times, with the join keys renamed to match order lines."""
    return factory.select(
        "item_master_plant",
        "org_code AS plant_code",
        "item_number AS item_id",
        *BUFFERS,
    )


def _get_rows_with_buffers(factory: Factory) -> DataFrame:
    """Return sequenced rows that have an item, with its distinct buffer pairs and their counts as ``buffers``.

    Collecting the pairs into an array avoids another shuffle when computing a line's dates.
    """
    key = factory.key("plant_code", "item_id")
    buffer_pairs = aggregate_by(
        get_item_buffers(factory).dropna(subset=key),
        [*key, *BUFFERS],
        copies="count(*)",
    )
    buffers_by_item = aggregate_for_join(
        buffer_pairs, key, buffers=f"collect_list(struct({', '.join(BUFFERS)}, copies))"
    )
    return (
        get_sequenced_lines(factory)
        .filter("item_id IS NOT NULL")
        .join(buffers_by_item, key, "left")
    )


_ROW_AGGREGATES = {
    "max_orderload_on_ccr": f"max({LOAD})",
    "residual_buffer": "max(residual_buffer)",
    "bottleneck": bottleneck(_MAX_FOL),
}
_FIRST_RANKED = (
    "min(struct(seq IS NULL AS unranked, seq, row_no, cr_duedate, plant_code, buffers))"
)


def compute_row_maxima(queues: Queues) -> DataFrame:
    """Return the buffers, maximum load, residual buffer and bottleneck of each queued sequenced row with an item."""
    maxima = aggregate_by(queues.rows, ["row_no", *queues.run], **_ROW_AGGREGATES)
    return maxima.join(
        _get_rows_with_buffers(queues.factory), queues.factory.key("row_no")
    )


def _aggregate_by_line(queues: Queues) -> DataFrame:
    """Aggregate rows by run and line, keeping their maxima and the first-ranked row."""
    max_aggregates = {name: f"max({name})" for name in _ROW_AGGREGATES}
    rows = queues.factory.by_order(compute_row_maxima(queues))
    return aggregate_for_join(
        rows, queues.key(*LINE), **max_aggregates, first_ranked=_FIRST_RANKED
    )


def _aggregate_variants_by_line(queues: Queues) -> DataFrame:
    """Like :func:`_aggregate_by_line`, but pivot the variants into columns so each line is shuffled only once."""
    factory = queues.factory
    row_aggregates = {}
    line_aggregates = {}
    variant_structs = []
    for i, variant in enumerate(queues.variants):
        for name, expr in _ROW_AGGREGATES.items():
            row_aggregates[f"{name}_{i}"] = f"{expr} FILTER (WHERE variant = {variant})"
            line_aggregates[f"{name}_{i}"] = f"max({name}_{i})"
        row_aggregates[f"is_queued_{i}"] = f"any(variant = {variant})"
        line_aggregates[f"first_ranked_{i}"] = (
            f"{_FIRST_RANKED} FILTER (WHERE is_queued_{i})"
        )
        fields = (
            f"{name}_{i} AS {name}" for name in (*_ROW_AGGREGATES, "first_ranked")
        )
        variant_structs.append(f"struct({variant} AS variant, {', '.join(fields)})")
    row_key = ["row_no", *factory.scope]
    rows = aggregate_by(queues.rows, row_key, **row_aggregates).join(
        _get_rows_with_buffers(factory), row_key
    )
    lines = aggregate_for_join(
        factory.by_order(rows), factory.key(*LINE), **line_aggregates
    )
    return lines.selectExpr(
        *factory.key(*LINE), f"inline(array({', '.join(variant_structs)}))"
    ).dropna(subset="first_ranked")


def compute_line_maxima(queues: Queues) -> DataFrame:
    """Compute the maxima of each queued line, which may come from different resources.

    A line submitted more than once takes its requested date, rank and plant from its first-ranked row.
    """
    aggregate_lines = (
        _aggregate_variants_by_line if queues.variants else _aggregate_by_line
    )
    return aggregate_lines(queues).selectExpr(
        "* EXCEPT (bottleneck, first_ranked)",
        "bottleneck.fol AS max_fol_on_ccr",
        "bottleneck.ccr_id AS bottleneck_ccr_id",
        "bottleneck.ccr_code AS ccr_code_with_max_fol",
        "first_ranked.cr_duedate",
        "first_ranked.seq",
        "first_ranked.plant_code",
        "first_ranked.buffers",
    )


def with_line_maxima(queues: Queues, maxima: DataFrame | None = None) -> DataFrame:
    """Add line maxima to the queued loads, which must include the line key. Pass ``maxima`` if already computed."""
    line_key = queues.key(*LINE)
    if maxima is None and queues.factory.order_tasks:
        return _with_maxima_single_shuffle(queues)
    if maxima is None:
        maxima = aggregate_for_join(
            queues.rows,
            line_key,
            max_orderload_on_ccr=f"max({LOAD})",
            bottleneck=bottleneck(_MAX_FOL),
        )
        maxima = with_columns(
            maxima,
            max_fol_on_ccr="bottleneck.fol",
            ccr_code_with_max_fol="bottleneck.ccr_code",
        )
    return queues.rows.drop("slice", "place").join(
        maxima.select(*line_key, *LINE_MAXIMA), line_key, "left"
    )


def _with_maxima_single_shuffle(queues: Queues) -> DataFrame:
    """Like :func:`with_line_maxima`, but use a window to shuffle only once. Each order must fit in one task."""
    rows = with_columns(
        queues.rows.drop("slice", "place", "last_fol"),
        fol_per_copy="IF(copies > 1, fol_per_copy, 0D)",
    )
    line_window = f"OVER (PARTITION BY {', '.join(queues.key(*LINE))})"
    has_line_key = " AND ".join(f"{name} IS NOT NULL" for name in LINE)
    rows = with_columns(
        with_last_fol(queues.factory.by_order(rows)),
        max_orderload_on_ccr=f"IF({has_line_key}, max({LOAD}) {line_window}, NULL)",
        bottleneck=f"IF({has_line_key}, {bottleneck(_MAX_FOL)} {line_window}, NULL)",
    )
    return with_columns(
        rows,
        max_fol_on_ccr="bottleneck.fol",
        ccr_code_with_max_fol="bottleneck.ccr_code",
    ).drop("bottleneck")


def _with_dates(maxima: DataFrame, today: date | str) -> DataFrame:
    """Explode each row by the distinct buffer pairs of its plant and item, adding queue and lead-time dates."""
    exploded = maxima.selectExpr(
        "* EXCEPT (buffers)", f"inline(coalesce(buffers, {_NULL_BUFFERS}))"
    )
    return with_columns(
        exploded, fol_duedate=queue_date(today), buffer_duedate=lead_time_date(today)
    )


def _with_latest_dates(maxima: DataFrame, today: date | str) -> DataFrame:
    """Add each row's latest dates across its buffer pairs, without exploding the row."""
    buffer_fields = [f"pair.{name}" for name in BUFFERS]
    date_exprs = {
        "fol_duedate": queue_date(today, "pair.production_buffer"),
        "buffer_duedate": lead_time_date(today, buffer_fields),
    }
    latest_dates = {
        name: f"array_max(transform(buffers, pair -> {expr}))"
        for name, expr in date_exprs.items()
    }
    return with_columns(with_columns(maxima, **latest_dates), due_date=_LATEST_DATE)


def _get_quotable_lines(queues: Queues, maxima: DataFrame | None = None) -> DataFrame:
    return (compute_line_maxima(queues) if maxima is None else maxima).filter(
        "ccr_code_with_max_fol IS NOT NULL"
    )


def dated_lines(
    queues: Queues, today: date | str, maxima: DataFrame | None = None
) -> DataFrame:
    """Return the maxima and dates of each line that has a bottleneck, one row per distinct buffer pair."""
    return _with_dates(_get_quotable_lines(queues, maxima), today)


def quotes(
    queues: Queues, today: date | str, maxima: DataFrame | None = None
) -> DataFrame:
    """Return each line's quote, once per matching buffer row. Pass the line ``maxima`` if already computed."""
    dated_maxima = _with_latest_dates(
        compute_line_maxima(queues) if maxima is None else maxima, today
    )
    return explode_copies_without_shuffle(
        dated_lines(queues, today, dated_maxima)
    ).select(*queues.key(*QUOTE_COLUMNS))


def quoted_lines(queues: Queues, today: date | str) -> DataFrame:
    """Return one row per quoted line, with its latest dates and the plant used for the quote."""
    has_null_buffer = " OR ".join(f"pair.{name} IS NULL" for name in BUFFERS)
    return _with_latest_dates(_get_quotable_lines(queues), today).selectExpr(
        *queues.key(
            *LINE,
            "plant_code",
            "cr_duedate",
            "bottleneck_ccr_id",
            "ccr_code_with_max_fol",
        ),
        f"coalesce(exists(buffers, pair -> {has_null_buffer}), true) AS lacks_buffer",
        "array_max(buffers.production_buffer) AS production_buffer",
        "fol_duedate",
        "due_date",
    )


def quote_rows_independently(queues: Queues, today: date | str) -> DataFrame:
    """Quote each sequenced row from its own loads only, so that later rows cannot change its quote."""
    maxima = with_columns(
        compute_row_maxima(queues).filter("bottleneck IS NOT NULL"),
        bottleneck_ccr_id="bottleneck.ccr_id",
        max_fol_on_ccr="bottleneck.fol",
    )
    return aggregate_by(
        _with_dates(maxima, today),
        queues.key("row_no", *LINE, "bottleneck_ccr_id", "max_fol_on_ccr"),
        fol_duedate="max(fol_duedate)",
        buffer_duedate="max(buffer_duedate)",
        due_date=f"max({_LATEST_DATE})",
    )
