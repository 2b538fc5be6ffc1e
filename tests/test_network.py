import random
from collections import Counter
from itertools import combinations

import numpy as np

from setlist.plans.network import collaborations, influence


def test_every_pair_of_a_credit_counts_once(spark):
    credits = ["B;A", " A ; B;;A", "a;A", "A", "", ";", "Ä;B, C;A ", ";".join(f"n{k:03}" for k in range(150))]
    want = Counter()
    for credit in credits:
        want.update(combinations(sorted({n.strip() for n in credit.split(";")} - {""}, key=str.encode), 2))
    got = collaborations(spark.createDataFrame([(c,) for c in credits], "artists string")).collect()
    assert {(r.artist_a, r.artist_b): r.tracks for r in got} == want and len(got) == len(want)


def test_influence_matches_a_dense_solution(spark):
    rng = random.Random(4)
    pairs = Counter(tuple(sorted(rng.sample([f"n{int(rng.paretovariate(.6)) % 60}" for _ in range(40)] + ["x", "y"], 2))) for _ in range(400))
    pairs = {p: n for p, n in pairs.items() if p[0] != p[1]} | {("far", "off"): 3}
    # A hub with many partners of its own, whose value settles last.
    pairs |= {("hub", f"leaf{k}"): 1 + k % 3 for k in range(300)}
    names = sorted({n for p in pairs for n in p})
    weights = np.zeros((len(names), len(names)))
    for (a, b), n in pairs.items():
        i, j = names.index(a), names.index(b)
        weights[i, j] = weights[j, i] = n
    exact = np.linalg.solve(np.eye(len(names)) - .85 * weights / weights.sum(axis=0), np.full(len(names), .15 / len(names)))
    rows = influence(spark.createDataFrame([(*p, n) for p, n in pairs.items()], "artist_a string, artist_b string, tracks long")).collect()
    got = {r.artist: r for r in rows}
    assert sorted(got) == names
    assert max(abs(got[n].influence / x - 1) for n, x in zip(names, exact)) < 1e-3
    assert abs(sum(r.influence for r in rows) - 1) < 1e-3
    assert [got[n].partners for n in names] == (weights > 0).sum(axis=1).tolist()


def test_no_links_have_no_influence(spark):
    assert influence(spark.createDataFrame([], "artist_a string, artist_b string, tracks long")).count() == 0
