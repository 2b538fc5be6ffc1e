"""Approximate reports stay within their stated error bounds."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from setlist import jobs
from setlist.operators.sketches import frequent_values


def test_frequent_values_bounds_on_a_skewed_column(spark):
    rng = random.Random(2)
    values = ["hot"] * 3000 + [f"w{rng.randrange(40)}" for _ in range(4000)] + [f"u{i}" for i in range(3000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 50, "a string").repartition(7)
    n = len(values)
    truth = Counter(values)
    got = frequent_values(df, "a", 10, capacity=200).collect()
    c10 = sorted(truth.values(), reverse=True)[9]
    assert len(got) == 10
    for r in got:
        assert 0 <= truth[r.a] - r.rows_estimate <= n / 201
    names = {r.a for r in got}
    assert all(v in names for v, c in truth.items() if c > c10 + 2 * n / 201)
    assert got[0].a == "hot" and got[0].rank == 1


def test_approx_jobs_within_bounds(spark, sf001):
    exact = {(r.table_name, r.column_name): r.distinct_values for r in jobs.distinct_counts(spark, sf001).collect()}
    for r in jobs.approx_distinct_counts(spark, sf001).collect():
        d = exact[(r.table_name, r.column_name)]
        assert abs(r.distinct_estimate - d) <= math.ceil(0.05 * d)
    view = jobs.prepare_tracks_for_analysis(spark, sf001)
    n = view.count()
    counts = {r.artists: r["count"] for r in view.groupBy("artists").count().collect()}
    for r in jobs.approx_top_track_artists(spark, sf001).collect():
        assert abs(counts[r.artists] - r.rows_estimate) <= 0.001 * n
    exact_q = {r.column_name: r for r in jobs.describe_numeric(spark, sf001).collect()}
    values = {c: sorted(x[0] for x in view.select(F.col(c).cast("double")).collect()) for c in exact_q}
    for r in jobs.approx_describe_numeric(spark, sf001).collect():
        e = exact_q[r.column_name]
        assert (r["count"], r.min, r.max) == (e["count"], e.min, e.max)
        vals = values[r.column_name]
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            target = q * (len(vals) - 1)
            ranks = [i for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * len(vals)


def test_values_of_equal_frequency_leave_k_rows(spark):
    df = spark.range(20_000).selectExpr("concat('v', id) AS v").coalesce(1)
    assert frequent_values(df, "v", 10).count() == 10
