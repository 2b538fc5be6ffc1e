"""Every job with reference SQL returns the same rows as DuckDB running it."""

import inspect
import os

import pytest

from setlist import jobs, testing
from setlist.plans import awards_sql, catalog_sql, reports_sql, tracks_sql

MODULES = [tracks_sql, awards_sql, catalog_sql, reports_sql]


def _pairs():
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        const = name.upper() + "_SQL"
        for m in MODULES:
            if hasattr(m, const):
                out.append((name, getattr(m, const)))
    return out


PAIRS = _pairs()


def test_most_jobs_have_reference_sql():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, name, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = testing.duckdb_connection(tables)
    report = testing.diff(getattr(jobs, name)(spark, tables), con, sql)
    assert report is None, report
