import random
import re
from collections import Counter

import pyarrow as pa

from setlist.llm import collocations
from setlist.llm.collocations import mine_collocations
from setlist.llm.frequency_map import MAP_BITS
from setlist.llm.phrase_trie import PhraseTrie


def _pieces(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded)]


def _expected(rows, min_count, longest, percent, top):
    """Every phrase of each language, counted one by one."""
    found = []
    for lang in {lang or "und" for lang, _ in rows}:
        count = Counter()
        for piece in (p for own, text in rows if (own or "und") == lang for p in _pieces(text)):
            count.update(tuple(piece[i:i + k]) for k in range(1, longest + 1) for i in range(len(piece) - k + 1))
        n = sum(c for phrase, c in count.items() if len(phrase) == 1)
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        kept = []
        for phrase, a in frequent.items():
            if any(100 * b >= percent * a and len(q) > len(phrase) and
                   any(q[i:i + len(phrase)] == phrase for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, n, -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


def _texts():
    """Made-up texts in which some words often stand together."""
    rng = random.Random(5)
    texts = [(rng.choice(["en", "de", None]), " ".join(rng.choice(["New York City", "new york", "of the", "é", "a", "b\tc", "x.", "y\n"])
             for _ in range(rng.randrange(60)))) for _ in range(60)]
    return texts + texts[:5] + [("en", None), ("en", ""), ("fr", " \t\n"), ("en", "of the " * 500), ("en", "zz\x0byy  zz, yy")]


def test_collocations_match_plain_counting(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(*row, 1, "n") for row in texts], "lang string, text string, n int, phrase string")
    for longest, top in ((3, 2000), (4, 3)):
        got = [tuple(r) for r in mine_collocations(docs, min_count=4, longest=longest, top=top).collect()]
        assert sorted(got) == _expected(texts, 4, longest, 50, top)


def test_phrases_of_many_tasks_are_passed_on_once(spark):
    texts = spark.range(0, 64, 1, 16).selectExpr("if(id % 2 = 0, 'en', 'de') AS lang", "concat('of the city, of the town ', id) AS text")
    got = collocations._count_by_part(texts, b"\xff" * (MAP_BITS // 8), 2).collect()
    want = {(lang, phrase): n for lang in ("en", "de") for phrase, n in (("of the", 64), ("the city", 32), ("the town", 32))}
    want |= {("de" if i % 2 else "en", f"town {i}"): 1 for i in range(64)}
    assert len(got) == len(want) and {(r.lang, r.phrase): r.n for r in got} == want


def test_parts_too_large_to_hold_keep_their_counts(monkeypatch):
    monkeypatch.setattr(collocations, "MAX_HELD", 20)
    monkeypatch.setattr(collocations, "BATCH", 5)
    rng, want, got, batches = random.Random(3), Counter(), Counter(), []
    for _ in range(30):
        rows = [[(f"w{int(rng.paretovariate(1)) % 40} é{rng.randrange(3)}", rng.randint(1, 9)) for _ in range(rng.randint(1, 9))] for _ in range(4)]
        for phrase, n in (pair for row in rows for pair in row):
            want[phrase] += n
        phrases, counts = zip(*(zip(*row) for row in rows))
        batches.append(pa.RecordBatch.from_arrays(
            [pa.array(["\n".join(own) for own in phrases]), pa.array(counts, pa.list_(pa.int32()))], ["phrases", "counts"]))
    for batch in collocations._count_part((pa.scalar("en"), pa.scalar(0)), iter(batches)):
        for row in batch.to_pylist():
            got[row["phrase"]] += row["n"]
    assert got == want


def test_no_texts_give_no_collocations(no_docs):
    assert mine_collocations(no_docs).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    big = 3_000_000_019
    rows = [("en", "a b", big), ("en", "a", 2 * big + 1), ("en", "b", big + 7)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: (counts, counts.groupBy("lang").agg({"n": "sum"}).toDF("lang", "n")))
    assert mine_collocations(counts).first().score == 1_000_000 * big * big // ((2 * big + 1) * (big + 7))


def test_trie_counts_survive_bursts_and_spills():
    rng = random.Random(2)
    words = [b"w%d" % i for i in range(30)]
    trie, want, got = PhraseTrie(burst=8), Counter(), Counter()
    for step in range(6000):
        phrase = tuple(int(rng.paretovariate(1)) % 30 for _ in range(rng.randint(1, 4)))
        trie.add(phrase)
        want[b" ".join(words[i] for i in phrase)] += 1
        if step % 1000 == 999:
            for run in trie.spill(100 if step < 5999 else 0, words):
                assert run == sorted(run)
                got.update(dict(run))
            assert trie.size <= 100
    assert got == want
