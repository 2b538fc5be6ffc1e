"""Find documents that hold benchmark passages, also reworded ones.

1. A randomised singular value decomposition of all passages of the corpus, as
   TF-IDF vectors over the words of the benchmark, gives a latent space. Tasks
   multiply their passages with a random matrix and back; only these products,
   whose size is that of the vocabulary, are summed.
2. Benchmark items are cut into passages of the same length. Each passage of the
   corpus is projected, and items with a passage at a small angle are its
   candidates. A few words hardly turn the vector of the passage they stand in,
   so short items are candidates wherever a passage has enough of their words.
3. A candidate is a leak if nearly all of the item is a common subsequence with
   the text around the passage. If a good part of it is, the item's answer must
   be there as well.

Benchmark passages are handled in blocks of bounded size, all against all passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from setlist.llm.textbytes import NOT_ALPHANUMERIC, RangeHash, slices, words

#: Words of half a passage; passages overlap by half.
HALF = 16
RANK = 128
ITEMS_AT_ONCE = 4096
#: Items of fewer words are also looked up by their words.
SHORT = 12
#: Letters of an item that make about one passage.
_PASSAGE_LETTERS = 192
LEAST_COSINE = 0.5
#: Shares of an item that must be common: alone, or together with its answer.
LEAK_SHARE, REWORDED_SHARE, ANSWER_SHARE = 0.8, 0.6, 0.8
_SEED = 17


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and each row's first word, for runs of rows."""
    for row, data, offsets in slices(pc.utf8_lower(texts)):
        starts, ends, first = words(data, offsets, NOT_ALPHANUMERIC)
        yield row, RangeHash(data)(starts, ends), first


def _terms(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each word in the vocabulary, or its length for other words."""
    near = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[near] == hashes, near, len(vocabulary))


def _halves(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of the half passages of all rows with words, and their rows."""
    counts = -(-np.diff(first) // HALF)
    rows = np.repeat(np.arange(len(counts)), counts)
    return first[rows] + HALF * (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)), rows


def _sums(table: np.ndarray, rows: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Sum ``rows`` of ``table`` by their ascending ``groups``, in runs of up to ``HALF`` rows side by side."""
    out = np.zeros((count, table.shape[1]), table.dtype)
    while True:
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        place = np.arange(len(groups)) - np.repeat(starts, np.diff(starts, append=len(groups)))
        runs = np.flatnonzero(place % HALF == 0)
        lengths, total = np.diff(runs, append=len(groups)), table[rows[runs]]
        for k in range(1, HALF):
            longer = np.flatnonzero(lengths > k)
            total[longer] += table[rows[runs[longer] + k]]
        groups = groups[runs]
        if len(runs) == len(starts):
            out[groups] = total
            return out
        table, rows = total, np.arange(len(total))


def _item_passages(words_of: np.ndarray) -> list[np.ndarray]:
    """An item in passages of the corpus passages' length, spread evenly so that they cover it."""
    last = max(0, len(words_of) - 2 * HALF)
    count = max(1, -(-len(words_of) // (2 * HALF)))
    return [words_of[k:k + 2 * HALF] for k in np.linspace(0, last, count).astype(int)]


class ShortItems:
    """Finds the short items of which a passage has enough words for a leak.

    An item can lack few of its words, so one of its rarest is always there:
    only these lead to an item, and then its other words are looked up.
    """

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray):
        self.items = np.array([k for k, t in enumerate(terms) if 0 < len(t) < SHORT], np.int64)
        self.terms = np.full((len(self.items), SHORT), -1)
        self.needed = np.zeros(len(self.items), np.int64)
        keys, places = [], []
        for place, item in enumerate(self.items):
            own = terms[item][np.argsort(-weights[terms[item]], kind="stable")]
            self.terms[place, :len(own)] = own
            self.needed[place] = np.ceil(REWORDED_SHARE * len(own) - 1e-9)
            rare = np.unique(own[:len(own) - self.needed[place] + 1])
            keys.append(rare)
            places.append(np.full(len(rare), place))
        keys, places = np.concatenate([*keys, []]).astype(np.int64), np.concatenate([*places, []]).astype(np.int64)
        self._places = places[np.argsort(keys, kind="stable")]
        self._first = np.searchsorted(np.sort(keys), np.arange(len(weights) + 1))

    def candidates(self, terms: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and items; ``terms`` are known words and ``passages`` where each of them stands."""
        present = np.unique(passages * (len(self._first) - 1) + terms)
        passages, terms = np.divmod(present, len(self._first) - 1)
        hits = self._first[terms + 1] - self._first[terms]
        at = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(self._first[terms], hits)
        pairs = np.unique(np.repeat(passages, hits) * max(1, len(self.items)) + self._places[at])
        passages, places = np.divmod(pairs, max(1, len(self.items)))
        found = np.zeros(len(pairs), np.int64)
        for column in self.terms.T:
            term = column[places]
            wanted = passages * (len(self._first) - 1) + term
            near = np.minimum(np.searchsorted(present, wanted), len(present) - 1)
            found += (term >= 0) & (present[near] == wanted)
        enough = found >= self.needed[places]
        return passages[enough], self.items[places[enough]]


@dataclass
class BenchmarkIndex:
    """Benchmark items in latent space, and what their checks need."""

    ids: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    projection: np.ndarray
    latent: np.ndarray
    #: The item of each row of ``latent``.
    owners: np.ndarray
    short: ShortItems


def _corpus_products(docs: DataFrame, vocabulary: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Passages with each term, products of the passages with ``start`` and back, and all passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, seen, passages = np.zeros((len(vocabulary) + 1, start.shape[1]), np.float32), np.zeros(len(vocabulary) + 1), 0
        for batch in batches:
            for _, hashes, first in _word_hashes(batch.column("text")):
                terms, (begins, _) = _terms(vocabulary, hashes), _halves(first)
                if not len(begins):
                    continue
                passage = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(terms)))
                known = terms < len(vocabulary)
                terms, passage = terms[known], passage[known]
                sums = _sums(start, terms, passage, len(begins))
                order = np.argsort(terms, kind="stable")
                used, place = np.unique(terms[order], return_inverse=True)
                product[used] += _sums(sums, passage[order], place, len(used))
                once = np.unique(terms * len(begins) + passage) // len(begins)
                seen += np.bincount(once, minlength=len(seen))
                passages += len(begins)
        yield pa.RecordBatch.from_pydict({
            "part": [0], "product": [product[:-1].tobytes()], "seen": [seen[:-1].tobytes()], "passages": [passages]})

    def add(table: pa.Table) -> pa.Table:
        total = [sum(np.frombuffer(x, kind).astype(np.float64) for x in table.column(name).to_pylist())
                 for name, kind in (("product", np.float32), ("seen", np.float64))]
        return pa.table({"part": [0], "product": [total[0].astype(np.float32).tobytes()], "seen": [total[1].tobytes()],
                         "passages": [sum(table.column("passages").to_pylist())]})

    schema = "part long, product binary, seen binary, passages long"
    sums = docs.select("text").mapInArrow(run, schema)
    by_part = sums.withColumn("part", F.spark_partition_id().cast("long") % 32).groupBy("part").applyInArrow(add, schema)
    total = by_part.withColumn("part", F.lit(0).cast("long")).groupBy("part").applyInArrow(add, schema).first()
    if total is None:
        return np.zeros_like(start), np.zeros(len(vocabulary)), 0
    return (np.frombuffer(total.product, np.float32).reshape(-1, start.shape[1]), np.frombuffer(total.seen, np.float64),
            total.passages)


def index_benchmark(docs: DataFrame, items: pd.DataFrame) -> BenchmarkIndex | None:
    """Place ``items`` (``item_id, text``, maybe ``answer``) in the latent space of all passages of ``docs``.

    Without an ``answer``, an item's rarest quarter of words stands for it.
    """
    texts = [hashes[a:b] for _, hashes, first in _word_hashes(pa.array(items["text"], pa.string()))
             for a, b in zip(first, first[1:])]
    if not sum(map(len, texts)):
        return None
    vocabulary = np.unique(np.concatenate(texts))
    start = np.random.default_rng(_SEED).normal(size=(len(vocabulary), RANK)).astype(np.float32)
    product, seen, passages = _corpus_products(docs, vocabulary, start)
    weights = (np.log((passages + 1) / (seen + 1)) + 0.1) ** 2
    # The products are with plain counts. Weighting their rows gives those of the
    # TF-IDF matrix with a random matrix whose rows have the inverse weights.
    inner = start.T.astype(np.float64) @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    used = values > 1e-6 * max(values.max(), 1e-12)
    factor = (weights[:, None] * product) @ (vectors[:, used] / np.sqrt(values[used]))
    left, lengths, _ = np.linalg.svd(factor, full_matrices=False)
    left /= np.maximum(lengths, 1e-9 * lengths.max(initial=1e-9))  # else common topics drown the rest
    terms = [_terms(vocabulary, x) for x in texts]
    projection = np.vstack([weights[:, None] * left, np.zeros(left.shape[1])]).astype(np.float32)
    passages_of = [_item_passages(t) for t in terms]
    owners = np.repeat(np.arange(len(terms)), [len(x) for x in passages_of])
    pieces = [x for own in passages_of for x in own]
    latent = _sums(projection, np.concatenate(pieces), np.repeat(np.arange(len(pieces)), [len(x) for x in pieces]), len(pieces))
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    if "answer" in items:
        answers = [hashes[a:b] for _, hashes, first in _word_hashes(pa.array(items["answer"], pa.string()))
                   for a, b in zip(first, first[1:])]
    else:
        answers = [x[np.argsort(-weights[t], kind="stable")[:max(1, len(x) // 4)]] for x, t in zip(texts, terms)]
    return BenchmarkIndex(items["item_id"].to_numpy(), texts, answers, vocabulary, projection, latent,
                          owners, ShortItems(terms, weights))


def common_subsequence(first: np.ndarray, second: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table at a time as bits."""
    places: dict[int, int] = {}
    for k, word in enumerate(first.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    whole = row = (1 << len(first)) - 1
    for word in second.tolist():
        if word in places:
            match = row & places[word]
            row = ((row + match) | (row - match)) & whole
    return len(first) - row.bit_count()


def _leaked(index: BenchmarkIndex, item: int, text: np.ndarray) -> float:
    """The common share of an item with a text, or 0 if it isn't a leak."""
    wanted = index.words[item]
    share = common_subsequence(wanted, text) / len(wanted)
    if share >= LEAK_SHARE:
        return share
    answer = index.answers[item]
    if share >= REWORDED_SHARE and len(answer) and np.isin(answer, text).mean() >= ANSWER_SHARE:
        return share
    return 0.0


def _search(index: BenchmarkIndex, hashes: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], float]:
    """Leaks among a run of documents: the largest common share by row and item."""
    begins, rows = _halves(first)
    if not len(begins):
        return {}
    terms = _terms(index.vocabulary, hashes)
    known = terms < len(index.vocabulary)
    half = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(terms)))
    halves = _sums(index.projection, terms[known], half[known], len(begins))
    passages = halves.copy()
    joined = np.flatnonzero(rows[1:] == rows[:-1])
    passages[joined] += halves[joined + 1]
    norms = np.maximum(np.linalg.norm(passages, axis=1), 1e-9)
    found: dict[tuple[int, int], float] = {}
    at, near = np.nonzero(passages @ index.latent.T >= LEAST_COSINE * norms[:, None])
    pairs = at * len(index.words) + index.owners[near]
    if len(index.short.items) and known.any():
        # A passage is two halves; the words of a half also stand in the passage that begins before it.
        second = known & (half > 0) & (rows[half] == rows[half - 1])
        at, items = index.short.candidates(np.concatenate([terms[known], terms[second]]),
                                           np.concatenate([half[known], half[second] - 1]))
        pairs = np.concatenate([pairs, at * len(index.words) + items])
    for passage, item in zip(*(x.tolist() for x in np.divmod(np.unique(pairs), len(index.words)))):
        row, reach = int(rows[passage]), len(index.words[item])
        if reach and found.get((row, item), 0) < 1:
            low = max(first[row], begins[passage] - reach)
            text = hashes[low:min(first[row + 1], begins[passage] + 2 * HALF + reach)]
            share = _leaked(index, item, text)
            if share:
                found[row, item] = max(share, found.get((row, item), 0))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks`` to ``docs``: ``item_id`` and ``share`` of each benchmark item in the text.

    ``docs`` needs ``text``, of which all is searched; ``benchmark`` needs
    ``item_id`` and ``text`` and may have ``answer``. Case and punctuation don't
    count. Null and empty texts and items have no leaks. Repeated items are each
    reported, an empty benchmark finds nothing, and a column ``leaks`` is replaced.
    """
    docs = docs.drop("leaks")
    names = docs.columns
    kind = ArrayType(StructType([StructField("item_id", LongType()), StructField("share", DoubleType())]))
    wanted = [c for c in ("item_id", "text", "answer") if c in benchmark.columns]
    items = benchmark.select(*wanted).where("text IS NOT NULL AND item_id IS NOT NULL")
    passages = items.agg(F.sum(1 + F.floor(F.length("text") / _PASSAGE_LETTERS))).first()[0] or 0
    blocks = max(1, -(-passages // ITEMS_AT_ONCE))
    found = docs.withColumn("leaks", F.array().cast(kind))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        index = index_benchmark(docs, part.sort_values(["item_id", "text"]).reset_index(drop=True))
        if index is not None:
            found = found.mapInArrow(_searcher(index, names), StructType([*docs.schema, StructField("leaks", kind)]))
    return found


def _searcher(index: BenchmarkIndex, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = batch.column("leaks").to_pylist()
            for row, hashes, first in _word_hashes(batch.column(names.index("text"))):
                for (k, item), share in sorted(_search(index, hashes, first).items()):
                    leaks[row + k].append({"item_id": int(index.ids[item]), "share": share})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, batch.schema.field("leaks").type)],
                                             [*names, "leaks"])
    return run
