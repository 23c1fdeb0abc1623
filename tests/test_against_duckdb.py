"""Every job that has a DuckDB statement of its result must return the same rows."""

import importlib

import pytest

from orderscope import jobs
from tests import oracle

_MODULES = [
    "orderscope.plans.quality",
    "orderscope.plans.kpis",
    "orderscope.plans.trends",
    "orderscope.plans.markets",
    "orderscope.plans.products",
    "orderscope.plans.customers",
    "orderscope.plans.shipping",
    "orderscope.plans.sketches",
    "orderscope.plans.maintenance",
    "orderscope.plans.publishing",
    "orderscope.plans.history",
    "orderscope.plans.cube",
    "orderscope.plans.completion",
    "orderscope.plans.recommendations",
    "orderscope.plans.standardize",
    "orderscope.plans.star_schema",
    "orderscope.sources.feed",
    "orderscope.sources.tables",
    "orderscope.streaming.live_tables",
]


def _statements():
    found = []
    for module_name in _MODULES:
        module = importlib.import_module(module_name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    found.append((name, getattr(module, attr)))
    return found


STATEMENTS = _statements()


def test_statements_cover_most_jobs():
    assert len(STATEMENTS) >= 60


@pytest.mark.parametrize("name,sql", STATEMENTS, ids=[n for n, _ in STATEMENTS])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_job_matches_statement(spark, request, tables, name, sql):
    folder = request.getfixturevalue(tables)
    rows = oracle.rows_of_spark(getattr(jobs, name)(spark, folder))
    expected = oracle.rows_of_duck(oracle.duck(folder), sql)
    problem = oracle.mismatch(rows, expected, rel=1e-6)
    assert problem is None, problem
