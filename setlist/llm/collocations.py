"""Phrases whose words stand together more often than chance would have it.

Phrases are counted by length, in two steps. Most phrases are rare, so their hashes are
counted first, and only phrases with a frequent hash are then counted as text. All
occurrences of such a phrase are brought together first, so that it is passed on once,
however many texts hold it. A phrase is never more frequent than its parts, so longer
ones count only where the shorter ones in them can be frequent. Bit maps of fixed size
tell both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlist.llm.frequency_map import can_be_frequent, frequency_map
from setlist.llm.phrase_trie import PhraseTrie
from setlist.llm.textbytes import slices
from setlist.session import new_run_dir

UNKNOWN_LANGUAGE = "und"
#: Texts of so many bytes are split into words at a time; a longer text is split alone.
RUN_BYTES = 1 << 20
#: Parts that a language's phrases are dealt to. All occurrences of a phrase meet in one part.
PARTS = 256
#: Words and phrases of a part that a task holds before it passes some on.
MAX_HELD = 100_000
#: Least number of phrases that are passed on together; most words begin only a few.
BATCH = 20_000

#: An odd number that mixes the words of a phrase into its hash, and the bits of a hash that are kept. A frequency map
#: tells fewer apart, and rare phrases that share a hash are only counted as text in vain, so longer ones would waste disk.
MULTIPLIER, MAX_HASH = np.uint64(0x9E3779B97F4A7C15), np.uint64((1 << 40) - 1)

#: A-Z as a-z, tabs as spaces, and all that ends a piece as a line feed.
END = b"\n"
_FOLDED = bytearray(range(256))
_FOLDED[ord("A"):ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
for _end in b".,;:!?\n\x0b\x0c\r":
    _FOLDED[_end] = END[0]
_FOLDED[ord("\t")] = ord(" ")
_FOLDED = bytes(_FOLDED)

_COUNT_SCHEMA = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
_COUNTS = "lang string, phrase string, n long"


def _batch(lang: str, phrases: pa.Array | Sequence[bytes], n: np.ndarray | Sequence[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, len(n)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], schema=_COUNT_SCHEMA)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Runs of texts of one language: the language, the distinct words, and which of them stand one after the other.

    Pieces are set apart by -1.
    """
    for batch in batches:
        for lang in batch.column("lang").unique():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            for _, data, offsets in slices(texts, RUN_BYTES):
                folded = np.insert(data, offsets[1:-1], END[0]).tobytes().translate(_FOLDED).replace(END, b" \n ")
                found = pc.split_pattern(pa.array([folded], pa.large_binary()), b" ").values.dictionary_encode()
                distinct, run = found.dictionary.cast(pa.binary()), found.indices.to_numpy().astype(np.int64)
                nothing, end = (pc.index(distinct, pa.scalar(word, pa.binary())).as_py() for word in (b"", END))
                run = run[run != nothing]
                run[run == end] = -1
                yield lang.as_py(), distinct, run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, distinct, run in _runs(batches):
        n = np.bincount(run[run >= 0], minlength=len(distinct))
        yield _batch(lang, distinct.filter(pa.array(n > 0)), n[n > 0])


def _hashes(words: list[bytes], run: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the ``size`` words from each place on, and whether they lie within a piece. A word's hash is its CRC-32."""
    single = np.array([crc32(word) for word in words], np.uint64)[run]
    length = max(len(run) - size + 1, 0)
    hashed, within = np.zeros(length, np.uint64), np.ones(length, bool)
    for k in range(size):
        hashed = hashed * MULTIPLIER + single[k:k + length]
        within &= run[k:k + length] >= 0
    return (hashed & MAX_HASH).astype(np.int64), within


def _hash_counter(frequent: bytes, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the hashes of phrases of ``size`` words whose parts of one word less can both be frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent, np.uint8)
        for _, distinct, run in _runs(batches):
            words = distinct.to_pylist()
            parts, within = _hashes(words, run, size - 1)
            usable = within & can_be_frequent(bits, parts)
            hashed, n = np.unique(_hashes(words, run, size)[0][usable[:-1] & usable[1:]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashed), pa.array(n)], ["hash", "n"])

    return count


def _phrase_dealer(frequent: bytes, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """List the phrases of ``size`` words that can be frequent, one a line, with their counts in a run of texts, by part."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent, np.uint8)
        for lang, distinct, run in _runs(batches):
            hashed, within = _hashes(distinct.to_pylist(), run, size)
            at = np.flatnonzero(within & can_be_frequent(bits, hashed))
            if not len(at):
                continue
            same = run[at]
            for k in range(1, size):
                _, first, same, n = np.unique(same * len(distinct) + run[at + k], return_index=True, return_inverse=True, return_counts=True)
            at = at[first]
            order = np.argsort(hashed[at] % PARTS, kind="stable")
            at, n = at[order], n[order]
            parts, starts = np.unique(hashed[at] % PARTS, return_index=True)
            offsets = pa.array(np.append(starts, len(at)), pa.int32())
            phrases = pc.binary_join_element_wise(*(distinct.take(pa.array(run[at + k])) for k in range(size)), b" ")
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(parts)), pa.array(parts),
                 pc.binary_join(pa.ListArray.from_arrays(offsets, phrases), END).cast(pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(n, pa.int32()))], ["lang", "part", "phrases", "counts"])

    return deal


def _count_part(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of one part of a language's phrases, all of the same number of words."""
    lang = key[0].as_py()
    trie, ids = PhraseTrie(), {}

    def spill(keep: int) -> Iterator[pa.RecordBatch]:
        words, counts = list(ids), []
        for subtree in trie.spill(keep, words):
            counts += subtree
            if len(counts) > BATCH:
                yield _batch(lang, *zip(*counts))
                counts = []
        if counts:
            yield _batch(lang, *zip(*counts))

    for batch in batches:
        # Equal phrases of a batch are counted together before they reach the trie.
        lines = pc.split_pattern(batch.column("phrases").cast(pa.binary()), END).flatten()
        listed = pa.table([lines, batch.column("counts").flatten()], ["phrase", "n"])
        summed = listed.group_by("phrase", use_threads=False).aggregate([("n", "sum")]).combine_chunks()
        words = pc.split_pattern(summed["phrase"], b" ").combine_chunks().flatten().dictionary_encode()
        own = np.array([ids.setdefault(word, len(ids)) for word in words.dictionary.to_pylist()], np.int64)
        phrases = own[words.indices.to_numpy()].reshape(len(summed), -1)
        for phrase, times in zip(zip(*phrases.T.tolist()), summed["n_sum"].to_pylist()):
            trie.add(phrase, times)
        if trie.size > MAX_HELD:
            yield from spill(MAX_HELD // 2)
        if len(ids) > MAX_HELD:
            yield from spill(0)
            ids.clear()
    yield from spill(0)


def _count_by_part(texts: DataFrame, frequent: bytes, size: int) -> DataFrame:
    """Counts of the phrases of ``size`` words that can be frequent; only a part too large to hold lists a phrase again."""
    dealt = texts.mapInArrow(_phrase_dealer(frequent, size), "lang string, part long, phrases string, counts array<int>")
    return dealt.groupBy("lang", "part").applyInArrow(_count_part, _COUNTS)


def count_phrases(docs: DataFrame, min_count: int = 10, longest: int = 3) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``min_count`` times or more in a language, and all words' totals.

    Returns ``(lang, phrase, n)``, single words included, and ``(lang, n)``, the
    number of words. Both are read from files in the shared folder.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text").where(
        F.col("text").isNotNull())
    texts.mapInArrow(_count_words, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    words.where(F.col("n") >= min_count).write.parquet(f"{folder}/counts/size=1")
    frequent = frequency_map(words.where(F.col("n") >= min_count), F.crc32("phrase"))
    for size in range(2, longest + 1):
        hashes = texts.mapInArrow(_hash_counter(frequent, size), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        frequent = frequency_map(hashes.where(F.col("n") >= min_count), F.col("hash"))
        _count_by_part(texts, frequent, size).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(
            F.col("n") >= min_count).write.parquet(f"{folder}/counts/size={size}")
    return spark.read.parquet(f"{folder}/counts").drop("size"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def _parts(first: int | str, size: int | str) -> str:
    return f"array_join(slice(words, {first}, {size}), ' ')"


def mine_collocations(docs: DataFrame, min_count: int = 10, longest: int = 3, absorbed_percent: int = 50,
                      top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words attract each other.

    Takes ``lang, text``. A-Z count as a-z; ``. , ; : ! ?`` and line breaks end a
    piece, and phrases lie within pieces. A phrase with ``a`` occurrences that is
    cut into parts with ``l`` and ``r`` occurrences scores ``floor(1000000 * a * a /
    (l * r))``; its weakest cut counts, the first of equals. A phrase is left out
    if a longer one around it is frequent itself and has at least
    ``absorbed_percent`` of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the words of the
    language. Equal scores are ordered by ``a``, then by the phrase's bytes. Null
    texts have no words, a null language is ``und``, repeated rows count each
    time, and other columns are ignored.
    """
    counts, totals = count_phrases(docs, min_count, longest)
    phrases = counts.where(F.col("phrase").contains(" ")).withColumn("words", F.split("phrase", " ")).withColumnRenamed("n", "a")

    cuts = phrases.select("lang", "phrase", "a", F.expr(
        f"explode(transform(sequence(1, size(words) - 1), k -> struct(k AS k, {_parts(1, 'k')} AS first, "
        f"{_parts('k + 1', 'size(words) - k')} AS rest)))").alias("cut")).select("lang", "phrase", "a", "cut.*")
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("1000000 * cast(a AS decimal(38, 0)) * a div (cast(l AS decimal(19, 0)) * r)")))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select(
        "lang", "phrase", "cut.*")

    inside = phrases.where(F.size("words") > 2).select("lang", "a", F.expr(
        "explode(flatten(transform(sequence(2, size(words) - 1), size_ -> transform(sequence(1, size(words) - size_ + 1), "
        f"at -> {_parts('at', 'size_')}))))").alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    left = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < absorbed_percent * F.col("a")))

    # Parts of a language are ranked first, so that no task sorts all phrases of one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = left.withColumn("part", F.xxhash64("phrase") % 256)
    for keys in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
