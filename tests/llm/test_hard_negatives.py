import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from setlist.llm import hard_negatives
from setlist.llm.hard_negatives import mine_hard_negatives
from setlist.llm.packed_products import packed_products


@pytest.mark.parametrize("largest, size", [(1, 1), (200, 64), (300_000, 7), (1 << 29, 3), (5, 0)])
def test_packed_products_are_exact(largest, size):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-largest, largest + 1, (n, size)) for n in (9, 23))
    assert packed_products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]


def _expected(rows):
    """Each anchor's negatives, by comparing it with all rows."""
    kept = {}
    for i, vector, label, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[i] = min(kept.get(i, (label, vector)), (label, vector))
    whole = {i: [math.floor(256 * x) for x in vector] for i, (_, vector) in kept.items()}
    out = []
    for anchor in (i for i in kept if i % 5 == 0):
        ranked = sorted((-sum(x * y for x, y in zip(whole[anchor], whole[i])), i) for i in kept if i != anchor)
        same = [(-s, i) for s, i in ranked if kept[i][0] == kept[anchor][0]][:5]
        for score, positive in same:
            near = [(i, -s) for s, i in ranked if kept[i][0] != kept[anchor][0] and 50 * score <= -100 * s <= 95 * score]
            out += [(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 128])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.25, 0.9]) for _ in range(6)], rng.randrange(3), "x") for i in range(150)]
    rows += [(200, [1.0, 2.0], 1, "x"), (205, [], 1, "x"), (210, None, 1, "x"), (215, [1.0] * 6, None, "x"),
             (220, [None] * 6, 0, "x"), (225, [float("nan")] * 6, 0, "x"), (230, [float("inf")] * 6, 0, "x"),
             (None, [1.0] * 6, 0, "x"), (235, [1.0] * 6, 7, "x"), rows[3], (10, [0.3] * 6, 2, "x"), (240, [-9.0] * 6, 1, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score string")
    rows = [(r.vec_id, r.embedding, r.label, r.score) for r in vectors.collect()]
    got = [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()]
    assert got and sorted(got) == _expected(rows)


def test_no_vectors_and_huge_ones(spark):
    rows = [(0, [1e30, 1.0], 0), (5, [1.0, 1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).count() == 0
    assert mine_hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
