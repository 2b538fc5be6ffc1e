"""Physical plan shape of the jobs: the properties that keep them fast at scale.

Plans are read from ``executedPlan`` (adaptive execution may still change
join strategies at run time, but never adds a cross join or a Python UDF).
"""

import inspect
import re

import pytest

from setlist import jobs

# Jobs that write files as their main effect, and the shared merge helper.
WRITERS = {"export_catalog_csv", "export_json_records", "catalog_etl", "merged"}

LAZY_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITERS
)


@pytest.fixture(scope="module")
def tables(sf0001):
    return sf0001


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_join_or_row_udf(spark, tables, name):
    plan = _plan(getattr(jobs, name)(spark, tables))
    for operator in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
        assert operator not in plan, f"{name} plans {operator}"


def test_clean_tracks_shuffles_twice_and_pushes_filters(spark, tables):
    plan = _plan(jobs.clean_tracks(spark, tables))
    keyed = re.findall(r"Exchange hashpartitioning\(([^)]*?), \d+\)", plan)
    data_keys = [k for k in keyed if not k.startswith("term")]
    assert len(data_keys) == 2, keyed
    assert data_keys[0].startswith("track_name") and "artists" in data_keys[0]
    assert data_keys[1].startswith("track_id")
    assert "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(track_id)" in plan


def test_dedup_combines_before_the_shuffle(spark, tables):
    plan = _plan(jobs.clean_tracks(spark, tables))
    assert plan.count("partial_min(") == 1 and plan.count("partial_max_by(") == 1


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(jobs.top_categories_missing_artist(spark, tables))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    names = {field.split(":")[0] for field in schema.split(",")}
    assert names <= {"category", "nominee", "artist", "row_ord"}, names
    assert "PushedFilters: [IsNotNull(nominee), IsNull(artist)" in plan


def test_misspelt_titles_never_broadcast_segments(spark, tables):
    plan = _plan(jobs.misspelt_award_titles(spark, tables))
    keys = re.findall(r"(\w+Join) \[title_length", plan)
    assert keys == ["SortMergeJoin"], keys


def test_quality_audit_counts_distinct_values_by_column(spark, tables):
    assert "Expand" not in _plan(jobs.tracks_quality_audit(spark, tables))
