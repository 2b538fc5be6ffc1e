"""Distribution statistics against brute-force NumPy computations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from setlist.operators import stats as S
from setlist.operators.topk import top_values


def _long(spark, groups):
    rows = [(g, float(v) if v is not None else None) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, value double")


@pytest.mark.parametrize("buckets,sort_limit", [
    (1, 200_000), (3, 200_000), (1024, 200_000), (16, 200_000), (4, 1), (2, 3), (1024, 2), (16, 4),
])
def test_exact_quantiles_match_numpy(spark, buckets, sort_limit):
    rng = random.Random(11)
    groups = {
        "ints": [rng.randrange(10) for _ in range(200)],
        "skewed": [0.0] * 150 + [rng.random() * 1e6 for _ in range(30)],
        "one": [4.0],
        "four": [1.0, 2.0, 3.0, 4.0],
        "nulls": [None, 2.0, None, 8.0],
        # One far outlier puts every other value into the first equal-width bucket.
        "outlier": [float(i) for i in range(300)] + [1e15],
        "negative": [-1e12] + [rng.uniform(-5, 5) for _ in range(120)] + [3.0] * 40,
        None: [5.0, 1.0, 3.0],
    }
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = S.exact_quantiles(S.value_counts(_long(spark, groups), ["g"]), ["g"], probs, buckets=buckets,
                            sort_limit=sort_limit).collect()
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in got}
    for g, vals in groups.items():
        vals = [v for v in vals if v is not None]
        want = np.quantile(np.array(vals, dtype=float), probs)
        assert got[g] == pytest.approx(list(want), rel=1e-12, abs=1e-12), g
    assert got["four"][1] == 1.75


def test_quantiles_of_small_groups_match_numpy_to_the_last_digit(spark):
    rng = random.Random(3)
    groups = {f"g{k}": [rng.random() for _ in range(50)] for k in range(20)}
    got = S.exact_quantiles(S.value_counts(_long(spark, groups), ["g"]), ["g"], [0.25, 0.5, 0.9]).collect()
    assert {r.g: [r.q0, r.q1, r.q2] for r in got} == {g: np.quantile(v, [0.25, 0.5, 0.9]).tolist() for g, v in groups.items()}


def test_histogram_matches_edges(spark):
    rng = random.Random(5)
    vals = {"a": [rng.uniform(-3, 7) for _ in range(500)] + [7.0, -3.0], "flat": [2.0] * 5}
    got = S.histogram(_long(spark, vals).withColumnRenamed("g", "feature"), 10).collect()
    for f, data in vals.items():
        rows = sorted((r for r in got if r.feature == f), key=lambda r: r.bin)
        assert [r.bin for r in rows] == list(range(10))
        assert sum(r.rows for r in rows) == len(data)
        for r in rows:
            inside = [v for v in data if r.lower <= v < r.upper or (r.bin == 9 and v == r.upper)]
            assert r.rows == len(inside)
    flat = sorted((r for r in got if r.feature == "flat"), key=lambda r: r.bin)
    assert flat[0].lower == 1.5 and flat[-1].upper == 2.5


def test_kde_matches_formula(spark):
    data = [1.0, 2.0, 2.0, 5.0, 9.0, 9.5]
    got = sorted(S.kernel_density(_long(spark, {"p": data}).withColumnRenamed("g", "feature"), points=20, hist_bins=5).collect(), key=lambda r: r.point)
    n, lo, hi, sd = len(data), min(data), max(data), float(np.std(data, ddof=1))
    h = sd * n ** -0.2
    for r in got:
        x = lo + r.point * (hi - lo) / 19
        dens = sum(math.exp(-0.5 * ((x - p) / h) ** 2) / math.sqrt(2 * math.pi) for p in data)
        assert r.density_count == pytest.approx((hi - lo) / 5 / h * dens, rel=1e-9)
    assert len(got) == 20
    assert S.kernel_density(_long(spark, {"p": [3.0, 3.0]}).withColumnRenamed("g", "feature")).count() == 0


def test_correlation_matches_numpy_and_constant_is_null(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=300)
    b = a * 0.5 + rng.normal(size=300)
    rows = [(float(x), float(y), 1.0, (float(y) if i % 7 else None)) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r.col_a, r.col_b): r.corr for r in S.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 16
    assert got[("a", "b")] == pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-9)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    mask = np.array([i % 7 != 0 for i in range(300)])
    assert got[("a", "d")] == pytest.approx(np.corrcoef(a[mask], b[mask])[0, 1], rel=1e-9)


@pytest.mark.parametrize("group", ["x", None])
def test_box_stats(spark, group):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, -50.0]
    df = spark.createDataFrame([(group, v) for v in vals] + [("other", 0.0)], "g string, v double")
    r = [r for r in S.box_stats(df, "g", "v").collect() if r.g == group][0]
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    inside = [v for v in vals if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
    assert (r.whisker_low, r.whisker_high, r.outliers, r.rows) == (min(inside), max(inside), 2, 7)


def test_top_values_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", None, None, None, "é", "e"]], "v string")
    got = [(r.v, r.rank, r.rows) for r in top_values(df, "v", 3).orderBy("rank").collect()]
    assert got == [("c", 1, 2), ("a", 2, 1), ("b", 3, 1)]


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), None), (None, "")], "f double, s string")
    got = {r.column_name: r for r in S.column_profile(df, distinct=True, longest=True).collect()}
    assert (got["f"].non_null, got["f"].nulls, got["f"].distinct_values, got["f"].longest_text) == (1, 2, 1, None)
    assert (got["s"].non_null, got["s"].nulls, got["s"].distinct_values, got["s"].longest_text) == (2, 1, 2, 1)


@pytest.mark.parametrize("quantiles", ["exact", "approx"])
def test_describe_matches_numpy_with_edge_columns(spark, quantiles):
    rng = random.Random(4)
    n = 60
    spread = [rng.uniform(-10, 10) for _ in range(n)]
    rows = [(spread[i], 7.0 if i == 0 else None, None, 2.5, float(i % 4)) for i in range(n)]
    df = spark.createDataFrame(rows, "spread double, single double, empty double, flat double, ints double")
    got = {r.column_name: r for r in S.describe(df, ["spread", "single", "empty", "flat", "ints"], quantiles=quantiles).collect()}
    assert list(got) == ["spread", "single", "empty", "flat", "ints"]
    for c, vals in {"spread": spread, "flat": [2.5] * n, "ints": [float(i % 4) for i in range(n)]}.items():
        a = np.array(vals)
        r = got[c]
        assert (r["count"], r["min"], r["max"]) == (n, a.min(), a.max())
        assert r["mean"] == pytest.approx(a.mean(), rel=1e-12, abs=1e-12)
        assert r["std"] == pytest.approx(a.std(ddof=1), rel=1e-9, abs=1e-12)
        if quantiles == "exact":
            assert [r.q25, r.q50, r.q75] == pytest.approx(list(np.quantile(a, [0.25, 0.5, 0.75])), rel=1e-12)
    single, empty = got["single"], got["empty"]
    assert (single["count"], single["mean"], single["std"], single["min"], single["max"]) == (1, 7.0, None, 7.0, 7.0)
    assert (empty["count"], empty["mean"], empty["std"], empty["min"], empty["q50"], empty["max"]) == (0, None, None, None, None, None)


def test_counted_moments_keep_a_null_group(spark):
    vals = {"a": [1.0, 2.0, 2.0, 9.0], None: [3.0, 5.0]}
    got = {r.g: r for r in S.counted_moments(S.value_counts(_long(spark, vals), ["g"]), "g").collect()}
    for g, data in vals.items():
        a = np.array(data)
        assert (got[g]["count"], got[g]["min"], got[g]["max"]) == (len(a), a.min(), a.max())
        assert (got[g]["mean"], got[g]["std"]) == pytest.approx((a.mean(), a.std(ddof=1)), rel=1e-12)


@pytest.mark.parametrize("seed,buckets,sort_limit", [(1, 8, 50), (2, 2, 7), (3, 1024, 1), (4, 5, 300)])
def test_range_narrowing_matches_numpy_on_wide_groups(spark, seed, buckets, sort_limit):
    rng = np.random.default_rng(seed)
    groups = {
        "lognormal": list(rng.lognormal(0, 3, 1500)),
        "repeats": list(rng.integers(0, 40, 1500).astype(float)),
        "mixed": list(np.concatenate([rng.normal(0, 1, 800), [1e9, -1e9, 1e300], np.zeros(400)])),
        "tiny": [0.5, 0.25],
    }
    probs = [0.0, 0.1, 1 / 3, 0.5, 0.9, 0.999, 1.0]
    counts = S.value_counts(_long(spark, groups), ["g"])
    got = S.exact_quantiles(counts, ["g"], probs, buckets=buckets,
                            sort_limit=sort_limit).collect()
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in got}
    for g, vals in groups.items():
        want = np.quantile(np.array(vals, dtype=float), probs)
        assert got[g] == pytest.approx(list(want), rel=1e-12, abs=1e-12), g
