"""Greedy load balancing: assign each job, in order, to the least loaded machine in its team.

Each assignment depends on all earlier ones in the team, so work is only parallel across teams. To
bound task size, a team with many jobs is processed in sequential batches (waves), with machine loads
carried over between them. Jobs of single-machine teams are assigned directly.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame

from dueline.operators.loads import LOAD
from dueline.operators.relational import (
    with_columns,
    aggregate_for_join,
    union_by_name,
    aggregate_by,
)
from dueline.operators.slices import over_preceding_rows, with_slices
from dueline.sources.workspace import materialize

MOST_JOBS_IN_TASK = 1_000_000

_JOB_ORDER = ["row_no", "route_id", "ccr_id", LOAD]


def assign_jobs(jobs: DataFrame, machines: DataFrame) -> DataFrame:
    """Add ``assigned_ccr_id`` to ``jobs``, each of which has a positive load and its routed resource's ``team``.

    ``machines`` lists each ``ccr_id`` with its ``team`` and its initial load in ``minutes``.
    """
    teams = aggregate_for_join(
        machines, ["team"], only_machine="IF(count(*) = 1, min(ccr_id), NULL)"
    )
    jobs = materialize(jobs.join(teams, "team"), "jobs")
    single_machine_jobs = jobs.filter("only_machine IS NOT NULL").withColumnRenamed(
        "only_machine", "assigned_ccr_id"
    )
    return union_by_name(
        [
            single_machine_jobs,
            _assign_in_waves(
                jobs.filter("only_machine IS NULL").drop("only_machine"), machines
            ),
        ]
    )


def _assign_in_waves(jobs: DataFrame, machines: DataFrame) -> DataFrame:
    max_team_jobs = (
        aggregate_by(
            aggregate_by(jobs, ["team"], jobs="count(*)"), [], jobs="max(jobs)"
        )
        .first()
        .jobs
        or 1
    )
    waves = [jobs]
    if max_team_jobs > MOST_JOBS_IN_TASK:
        numbered = materialize(_with_waves(jobs), "jobs", "wave")
        waves = [
            numbered.filter(f"wave = {wave}").drop("wave")
            for wave in range(-(-max_team_jobs // MOST_JOBS_IN_TASK))
        ]

    schema = with_columns(
        jobs, assigned_ccr_id="bigint(NULL)", minutes="double(NULL)"
    ).schema
    assigned = []
    for wave in waves:
        if assigned:
            assigned[-1] = materialize(assigned[-1], "assigned")
            wave_loads = assigned[-1].selectExpr(
                "team", "assigned_ccr_id AS ccr_id", "minutes"
            )
            updated_loads = aggregate_by(
                union_by_name([machines, wave_loads]),
                ["team", "ccr_id"],
                minutes="max(minutes)",
            )
            machines = materialize(updated_loads, "machines")
        assigned.append(
            wave.groupBy("team")
            .cogroup(machines.groupBy("team"))
            .applyInArrow(_assign_wave, schema)
        )
    return union_by_name(assigned).drop("minutes")


def _with_waves(jobs: DataFrame) -> DataFrame:
    """Add each job's ``wave``. A team's jobs are shuffled and ranked only in slices that span a wave boundary."""
    sliced = with_slices(jobs, ["row_no"])
    slice_key = ["team", "slice"]
    offset_expr = (
        f"coalesce(sum(count(*)) {over_preceding_rows(['team'], ['slice'])}, 0)"
    )
    joined = sliced.join(
        materialize(
            aggregate_by(sliced, slice_key, size="count(*)", ahead=offset_expr),
            "stretches",
        ),
        slice_key,
    )
    in_one_wave = (
        f"ahead DIV {MOST_JOBS_IN_TASK} = (ahead + size - 1) DIV {MOST_JOBS_IN_TASK}"
    )
    order_by = ", ".join(f"{name} NULLS LAST" for name in _JOB_ORDER)
    row_number_expr = (
        f"row_number() OVER (PARTITION BY team, slice ORDER BY {order_by})"
    )
    ranked = with_columns(
        joined.filter(f"NOT ({in_one_wave})"), ahead=f"ahead + {row_number_expr} - 1"
    )
    numbered = union_by_name([joined.filter(in_one_wave), ranked])
    return numbered.selectExpr(*jobs.columns, f"ahead DIV {MOST_JOBS_IN_TASK} AS wave")


def _assign_wave(jobs: pa.Table, machines: pa.Table) -> pa.Table:
    """Assign one wave of a team's jobs, adding each job's machine and that machine's resulting load in minutes."""
    jobs = jobs.sort_by([(name, "ascending") for name in _JOB_ORDER])
    load_heap = sorted(
        zip(machines["minutes"].to_pylist(), machines["ccr_id"].to_pylist())
    )
    assigned_ids, cumulative_minutes = [], []
    for load in jobs[LOAD].to_numpy().tolist():
        minutes, machine_id = load_heap[0]
        heapq.heapreplace(load_heap, (minutes + load, machine_id))
        assigned_ids.append(machine_id)
        cumulative_minutes.append(minutes + load)
    jobs = jobs.append_column("assigned_ccr_id", pa.array(assigned_ids, pa.int64()))
    return jobs.append_column("minutes", pa.array(cumulative_minutes, pa.float64()))
