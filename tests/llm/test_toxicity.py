import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from setlist.llm import toxicity
from setlist.llm.toxicity import score_toxicity, train_toxicity_model

ORDINARY = "river stone window quiet garden letter copper lantern meadow silver".split()
#: Made-up insults; rare ones share their first letters.
INSULTS = ["blorgent", "blorging", "blorgish", "snerk"]


def _texts(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(ORDINARY) for _ in range(rng.randrange(5, 80))] + [f"x{rng.randrange(10_000)}"]
        if i % 8 == 0:
            words += [rng.choice(INSULTS) for _ in range(1 + len(words) // 15)]
        rng.shuffle(words)
        rows.append((seed * 100_000 + i, " ".join(words).capitalize() + "!", int(i % 8 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    odd = [(-1, None, 1), (-2, "", 0), (-3, "river", None), (None, "stone", 0)]
    labelled = spark.createDataFrame(_texts(1600, 1) + odd, "doc_id long, text string, toxic int")
    return train_toxicity_model(labelled.drop("toxic"), labelled.drop("text"))


def test_held_out_texts_are_told_apart(spark, model):
    unseen = _texts(400, 2) + [(7, "river BLORGUMPY! quiet river blorgumpy", 1)]
    docs = spark.createDataFrame(unseen, "doc_id long, text string, toxicity int")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in unseen]) > 0.98
    assert scores[7] > 0.5


def test_a_text_has_the_mean_ratio_of_its_expressions(spark, model):
    ratios = {r.key: r.ratio for r in model.ratios.collect()}
    text = "snerk River snerk river " * 40
    rows, orders = next(toxicity._expressions(spark.createDataFrame([(text,)], "text string").toArrow().column("text")))
    assert len(rows) == 161
    (_, stems), (_, words), (before, _) = orders
    total = sum(ratios.get(key, 0) for keys in (stems, words, toxicity._pair_key(before, words)) for key in keys.tolist())
    want = 1 / (1 + np.exp(-(model.slope * total / 161 + model.offset)))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert score_toxicity(docs, model).first().toxicity == pytest.approx(want)


def test_shuffled_ratios_give_the_same_scores(spark, model, odd_docs, monkeypatch):
    insulting = odd_docs.where("doc_id = 2").withColumn("text", F.concat("text", F.lit(" snerk")))

    def scores():
        rows = score_toxicity(odd_docs.unionByName(insulting), model).collect()
        return sorted((r.doc_id is None, r.doc_id or 0, round(r.toxicity, 9)) for r in rows)
    broadcast = scores()
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_ROWS", 0)
    assert scores() == broadcast and len(broadcast) > odd_docs.count() and len({score for *_, score in broadcast}) == 2


def test_empty_tables_and_one_label(spark, odd_docs, no_docs, model):
    assert score_toxicity(no_docs, model).count() == 0
    for labelled in (no_docs, odd_docs):
        flat = train_toxicity_model(labelled, labelled.select("doc_id", F.lit(0).alias("toxic")))
        scored = score_toxicity(odd_docs, flat)
        assert scored.count() == odd_docs.count() and scored.select("toxicity").distinct().count() == 1
