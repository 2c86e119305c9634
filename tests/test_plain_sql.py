"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

import importlib
import inspect
import pkgutil

import pytest

from dueline import plain_sql, plans
from dueline.streaming import backfills
from tests.compare import assert_matches_sql
from tests.parallel import run_cases_concurrently

_MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(plans.__path__, "dueline.plans.")
]
JOBS = {
    name: job
    for module in [*_MODULES, backfills]
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and plain_sql.has_statement(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small, awkward):
    folders = {"small": small, "awkward": awkward}

    def compare(name, tables):
        assert_matches_sql(
            JOBS[name](spark, folders[tables]),
            plain_sql.render_statement(name),
            folders[tables],
        )

    yield from run_cases_concurrently(request, compare)


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons(name=name, tables=tables)
