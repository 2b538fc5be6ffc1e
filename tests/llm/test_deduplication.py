import re

import numpy as np
import pytest

from setlist.llm.column_transform import equal_windows
from setlist.llm.components import connected_components
from setlist.llm.near_duplicates import near_duplicate_groups
from setlist.llm.repeated_passages import WINDOW, remove_repeated_passages


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def _groups(sets, percent):
    """Least reachable id of each set, by comparing all pairs."""
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 120)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(21)}, **{k: 100 for k in range(100, 120)}, 200: 200, 201: 200}


def test_near_duplicates_match_all_pairs(odd_docs):
    rows = near_duplicate_groups(odd_docs, width=4, percent=80).collect()
    known = [r for r in rows if r.doc_id is not None]
    sets = {r.doc_id: _shingles(r.text, 4) for r in odd_docs.collect() if r.doc_id is not None}
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: r.n_shingles for r in known} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in known} == _groups(sets, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in known)
    assert [r.kept for r in rows if r.doc_id is None] == [False]


def test_no_documents_give_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
    assert remove_repeated_passages(no_docs).count() == 0


def test_equal_windows_group_equal_bytes():
    random = np.random.default_rng(3)
    texts = random.integers(97, 99, (60, 12)).astype(np.uint8)
    for row in texts:
        row[:random.integers(0, 4)] = row[12 - random.integers(1, 4):] = 255
    for column, order, starts in equal_windows(texts, 5):
        groups = [{bytes(texts[i, column:column + 5]) for i in part} for part in np.split(order, starts[1:])]
        whole = [next(iter(g)) for g in groups if all(255 not in w for w in g)]
        assert all(len(g) == 1 for g in groups) and len(whole) == len(set(whole))


@pytest.mark.parametrize("whole_characters", [False, True])
def test_repeats_match_every_window(odd_docs, whole_characters):
    rows = [(r.doc_id if r.doc_id is not None else 1 << 62, (r.text or "").encode(), bytes(r.kept_bytes))
            for r in remove_repeated_passages(odd_docs, whole_characters).collect()]
    least = {}
    for i, text, _ in sorted(rows):
        for k in range(len(text) - WINDOW + 1):
            least.setdefault(text[k:k + WINDOW], i)
    for i, text, kept in rows:
        dropped = np.zeros(len(text), bool)
        for k in range(len(text) - WINDOW + 1):
            if least[text[k:k + WINDOW]] < i:
                dropped[k:k + WINDOW] = True
        if whole_characters:
            kept.decode()
        else:
            assert kept == bytes(b for b, d in zip(text, dropped) if not d)
