"""The queue of work on each resource: its *front of load* (FOL), in minutes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dueline.factory import Factory
from dueline.functions.dates import MINUTES_PER_DAY
from dueline.operators.copies import explode_copies
from dueline.operators.loads import LOAD, bom_loads
from dueline.operators.relational import with_columns, union_by_name, aggregate_by
from dueline.operators.routing import RESOURCE_ATTRIBUTES
from dueline.operators.slices import (
    over_preceding_rows,
    partition_by_slice,
    with_slices,
    with_preceding_totals,
)
from dueline.sources.workspace import materialize

# All that a queue needs of a load. A line's other columns rejoin it by row_no after the fan-out.
QUEUED_COLUMNS = (
    "row_no",
    "route_id",
    "ccr_id",
    "ccr_code",
    "residual_buffer",
    LOAD,
    "copies",
)

MAX_LISTED_VARIANTS = 16

# Sums skip nulls but not NaN, so inside a queue NaN stands for the null that blanks all later rows.
_NAN = "double('NaN')"
_LOAD_MINUTES = f"coalesce({LOAD}, {_NAN})"
# What a load adds to its stretch. It is worked out where needed, as storing it would repeat every load.
_ADDED_MINUTES = f"CASE WHEN place > 1 THEN {_LOAD_MINUTES} * copies WHEN copies > 1 THEN {_LOAD_MINUTES} * (copies - 1) ELSE 0D END"


@dataclass(frozen=True)
class Queues:
    """Loads in their queues.

    ``rows`` gives each load the queue value at its first and last copy, ``first_fol`` and ``last_fol``,
    which grows by ``fol_per_copy`` in between.
    ``run`` names the columns that tell independent runs apart. ``closing`` holds each queue's last
    value as ``closing_fol``, where a later run can go on from it. ``variants`` lists, as SQL, the values
    of the column ``variant`` if the rows have one and its values are few.
    """

    factory: Factory
    rows: DataFrame
    run: tuple[str, ...]
    closing: DataFrame | None = None
    variants: tuple[str, ...] = ()

    def key(self, *columns: str) -> list[str]:
        return [*self.run, *columns]


def opening_minutes(factory: Factory) -> DataFrame:
    """Every resource with its largest opening backlog as ``backlog_minutes``, 0 without one."""
    backlog = aggregate_by(
        factory["fol_data"], factory.key("ccr_id"), fol_in_days="max(fol_in_days)"
    )
    resources = factory["master_ccr"].join(backlog, factory.key("ccr_id"), "left")
    return with_columns(
        resources, backlog_minutes=f"coalesce(fol_in_days * {MINUTES_PER_DAY}, 0D)"
    ).drop("fol_in_days")


def queue_behind_backlog(
    loads: DataFrame,
    factory: Factory,
    *,
    priority: Sequence[str] = (),
    gaps_as_zero: bool = False,
    variants: str | None = None,
    load: str = LOAD,
    resume_from: DataFrame | None = None,
    keep: Sequence[str] = (),
    urgent: str | None = None,
) -> Queues:
    """Queue the loads per resource.

    A queue's first row stands at the opening backlog, and each later row adds its own load. A null
    backlog or later load blanks the rest of the queue, unless ``gaps_as_zero``.

    ``priority`` holds SQL values of the sequenced row that rank before ``row_no``, nulls last.
    ``variants`` is an SQL array of the alternative runs that a sequenced row takes part in; each
    gets queues of its own, and ``priority`` and ``load`` may refer to it as ``variant``.
    ``resume_from`` holds the closing values of earlier runs, which take the backlog's place.
    ``keep`` names further columns of the loads to carry along.
    ``urgent`` is an SQL condition, never null, for the rows that go before all others. Unlike a
    ``priority``, it lets all variants share one shuffle.
    """
    run = (*factory.scope, "variant") if variants else factory.scope

    def per_variant(rows: DataFrame) -> DataFrame:
        return with_columns(rows, variant=f"explode({variants})") if variants else rows

    gap = "0D" if gaps_as_zero else "NULL"
    resource = factory.key("ccr_id")
    sequenced = factory["sequenced_orders"]
    wanted = list(dict.fromkeys([*run, *QUEUED_COLUMNS, *keep]))
    # What follows from the resource rejoins a load after the scan. Only one that differs carries its own values.
    described = [name for name in wanted if name in ("ccr_code", *RESOURCE_ATTRIBUTES)]
    attributes = f"struct({', '.join(described)})"
    usual = aggregate_by(factory["master_ccr"], resource, usual=f"min({attributes})")
    backlogs = _rank_backlogs(factory, gap)
    loads = loads.join(usual, resource, "left").join(
        backlogs.drop("backlog"), resource, "left"
    )
    # The steps of a row differ in the last two columns only. Side by side, these leave long runs to compress.
    unusual = f"IF({attributes} <=> usual, NULL, {attributes}) AS unusual"
    loads = loads.selectExpr(
        unusual, f"* EXCEPT (usual, {LOAD}, ccr_id)", LOAD, "ccr_id"
    )
    if priority:
        sliced = partition_by_slice(
            per_variant(loads), [*run, *priority, "row_no"], like=per_variant(sequenced)
        )
    else:
        # All variants keep the file order, so they share their slices and each load is shuffled only once.
        sliced = per_variant(
            partition_by_slice(loads, factory.key("row_no"), like=sequenced)
        )
    sliced = with_columns(sliced, orderload_on_ccr=f"coalesce({load}, {gap})")

    queue = ["ccr_id", *run]
    carried = [*(name for name in wanted if name not in described), "unusual"]
    stretches = materialize(
        _scan_queue_slices(sliced, queue, priority, carried, urgent), "queues"
    )
    summaries = _aggregate_queue_slices(stretches, queue).join(
        backlogs, [*resource, "backlog_no"], "left"
    )
    starts = _compute_slice_offsets(
        with_columns(summaries, first_backlog=f"coalesce(backlog, {gap})"),
        queue,
        resume_from,
    )
    # Stored, the starts have a known size. If it is small they are broadcast, and the loads stay where they are.
    starts = materialize(starts.join(usual, resource, "left"), "starts")
    rows = stretches.join(starts.drop("stretch_end"), [*queue, "slice"]).selectExpr(
        *(
            f"coalesce(unusual, usual).{name} AS {name}" if name in described else name
            for name in wanted
        ),
        "slice",
        "place",
        "nanvl(stretch_start + past_start, NULL) AS first_fol",
        f"{LOAD} AS fol_per_copy",
    )
    closing = aggregate_by(
        starts, queue, closing_fol="nanvl(max_by(stretch_end, slice), NULL)"
    )
    listed = _list_variants(starts) if variants else ()
    return Queues(factory, with_last_fol(rows), run, closing, listed)


def _rank_backlogs(factory: Factory, gap: str) -> DataFrame:
    """Each ``backlog`` of a resource in minutes, with a ``backlog_no`` that ascends with it, nulls last."""
    resource = factory.key("ccr_id")
    backlogs = factory["fol_data"].selectExpr(
        *resource, f"coalesce(fol_in_days * {MINUTES_PER_DAY}, {gap}) AS backlog"
    )
    ascending = f"OVER (PARTITION BY {', '.join(resource)} ORDER BY backlog NULLS LAST)"
    return with_columns(backlogs, backlog_no=f"row_number() {ascending}")


def _list_variants(rows: DataFrame) -> tuple[str, ...]:
    """The distinct variants as SQL constants, or none if they are many. In hex, a text needs no escapes."""
    found = (
        rows.selectExpr("hex(string(variant))").distinct().take(MAX_LISTED_VARIANTS + 1)
    )
    constants = (
        f"CAST(string(X'{text}') AS {dict(rows.dtypes)['variant']})"
        for (text,) in sorted(found)
    )
    return tuple(constants) if len(found) <= MAX_LISTED_VARIANTS else ()


def combine_as_variants(runs: Mapping[str, Queues]) -> Queues:
    """Runs of one factory as the variants of one, so that their lines are dated together. Names are plain words."""
    factory = next(iter(runs.values())).factory
    rows = union_by_name(
        with_columns(queues.rows, variant=f"'{name}'") for name, queues in runs.items()
    )
    return Queues(
        factory,
        rows,
        (*factory.scope, "variant"),
        variants=tuple(f"'{name}'" for name in runs),
    )


def build_bom_queues(factory: Factory, **options) -> Queues:
    """The queues of a run with the bill of materials active; options as in :func:`queue_behind_backlog`."""
    return queue_behind_backlog(bom_loads(factory), factory, **options)


def _scan_queue_slices(
    loads: DataFrame,
    queue: list[str],
    priority: Sequence[str],
    carried: list[str],
    urgent: str | None,
) -> DataFrame:
    """Measure each load from the very first copy of its *stretch*: one queue's part of one slice.

    That first copy is left out of the sums, as only the whole queue can tell whether it counts.
    The urgent rows of a slice become a slice of their own, numbered below all ordinary ones.
    """
    stretch = [*queue, "slice", "is_urgent"] if urgent else [*queue, "slice"]
    loads = with_columns(loads, is_urgent=urgent or "false")
    order = [
        f"{value} NULLS LAST"
        for value in (*priority, "row_no", "route_id", LOAD, "backlog_no")
    ]
    placed = with_columns(
        loads,
        place=f"row_number() OVER (PARTITION BY {', '.join(stretch)} ORDER BY {', '.join(order)})",
    )
    return with_columns(placed, added=_ADDED_MINUTES).selectExpr(
        *carried,
        f"IF(is_urgent, slice - {1 << 30}, slice) AS slice",
        "place",
        f"IF(place = 1, 0D, sum(added) {over_preceding_rows(stretch, order)} + {_LOAD_MINUTES}) AS past_start",
        "IF(place = 1, backlog_no, NULL) AS backlog_no",
    )


def _aggregate_queue_slices(stretches: DataFrame, queue: list[str]) -> DataFrame:
    return aggregate_by(
        stretches,
        [*queue, "slice"],
        backlog_no="max(backlog_no)",
        first_load=f"max(IF(place = 1, {LOAD}, NULL))",
        added=f"sum({_ADDED_MINUTES})",
    )


def _compute_slice_offsets(
    summaries: DataFrame, queue: list[str], resume_from: DataFrame | None
) -> DataFrame:
    """The queue value at the first and last copy of each stretch. A queue has at most one per slice."""
    opening = "first_backlog"
    if resume_from is not None:
        summaries = summaries.join(
            with_columns(resume_from, is_resumed="true"), queue, "left"
        )
        opening = "IF(is_resumed, closing_fol + first_load, first_backlog)"
    along_queue = f"OVER (PARTITION BY {', '.join(queue)} ORDER BY slice)"
    step = f"IF(row_number() {along_queue} = 1, {opening}, lag(added) {along_queue} + first_load)"
    starts = with_columns(
        with_columns(summaries, step=step),
        stretch_start=f"sum(coalesce(step, {_NAN})) {along_queue}",
    )
    return starts.selectExpr(
        *queue, "slice", "stretch_start", "stretch_start + added AS stretch_end"
    )


def queue_from_empty(
    loads: DataFrame,
    factory: Factory,
    *,
    priority: Sequence[str] = (),
    gaps_as_zero: bool = False,
    keep: Sequence[str] = (),
) -> Queues:
    """Queue the loads per resource code without a backlog: each waits for the known loads ahead of it."""
    if gaps_as_zero:
        loads = loads.fillna({LOAD: 0.0})
    ranks = {f"rank_{no}": value for no, value in enumerate(priority)}
    carried = dict.fromkeys([*factory.scope, *QUEUED_COLUMNS, *keep, *ranks])
    stored = materialize(with_columns(loads, **ranks).select(*carried), "queues")
    sliced = with_slices(stored, [*factory.scope, *ranks, "row_no"])
    order = [*ranks, "row_no", "route_id", "ccr_id", LOAD]
    rows = with_columns(
        with_preceding_totals(
            sliced,
            factory.key("ccr_code"),
            order,
            sums={"first_fol": f"{LOAD} * copies"},
        ),
        first_fol="IF(ccr_code IS NULL, NULL, first_fol)",
        fol_per_copy=f"coalesce({LOAD}, 0D)",
    )
    return Queues(factory, with_last_fol(rows).drop(*ranks), factory.scope)


def _fol_at(copy_no: str) -> str:
    return f"IF({copy_no} = 0, first_fol, first_fol + ({copy_no}) * fol_per_copy)"


def with_last_fol(rows: DataFrame) -> DataFrame:
    """Add the queue value at the last copy of each queued load."""
    return with_columns(rows, last_fol=_fol_at("copies - 1"))


def explode_queue_copies(rows: DataFrame) -> DataFrame:
    """One row per copy of a queued load, with its own queue value as ``fol_on_ccr``."""
    return with_columns(explode_copies(rows), fol_on_ccr=_fol_at("copy_no"))
