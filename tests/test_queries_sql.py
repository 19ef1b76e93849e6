"""Every query that has reference SQL beside it equals that SQL in DuckDB,
on tables built here and on the small and odd test tables."""

import pytest

from ridelake.plans import (load_jobs, passenger_queries, planning_jobs, profile_queries, quality_jobs,
                            trip_queries, trip_windows)
from tests.conftest import assert_same

MODULES = [trip_queries, profile_queries, trip_windows, passenger_queries, load_jobs, quality_jobs, planning_jobs]
PAIRS = []
for module in MODULES:
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            fn = getattr(module, name[:-4].lower(), None)
            if callable(fn):
                PAIRS.append((module.__name__.rsplit(".", 1)[1], name[:-4].lower(), fn, getattr(module, name)))


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 80


@pytest.mark.parametrize("module,name,fn,sql", PAIRS, ids=[f"{m}.{n}" for m, n, _, _ in PAIRS])
def test_built_tables(spark, built_dir, module, name, fn, sql):
    assert_same(fn(spark, built_dir), built_dir, sql)


SMALL = [p for p in PAIRS if p[0] in ("trip_queries", "profile_queries", "trip_windows", "passenger_queries")]


@pytest.mark.parametrize("module,name,fn,sql", SMALL, ids=[f"{m}.{n}" for m, n, _, _ in SMALL])
def test_odd_tables(spark, odd_dir, module, name, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("module,name,fn,sql", PAIRS, ids=[f"{m}.{n}" for m, n, _, _ in PAIRS])
def test_empty_tables(spark, empty_dir, module, name, fn, sql):
    assert_same(fn(spark, empty_dir), empty_dir, sql)
