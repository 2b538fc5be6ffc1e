"""Helpers to compare a job's rows with the rows of its reference SQL.

Used by the test suite; DuckDB runs the SQL over views named after the
input tables. Rows are compared as multisets, floats with a tolerance.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("tracks", "awards", "vocab", "track_responses", "artist_responses")


def duckdb_connection(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def sql_rows(con, sql: str, columns, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out[tuple(_norm(d[c], digits) for c in columns)] += 1
    return out


def diff(df: DataFrame, con, sql: str, digits: int = 6, show: int = 5) -> str | None:
    """None when the job's rows equal the SQL's rows, else a short report."""
    got = rows_of(df, digits)
    want = sql_rows(con, sql, df.columns, digits)
    if got == want:
        return None
    extra = list((got - want).elements())[:show]
    missing = list((want - got).elements())[:show]
    return (f"job rows {sum(got.values())}, sql rows {sum(want.values())}\n"
            f"only in job: {extra}\nonly in sql: {missing}")
