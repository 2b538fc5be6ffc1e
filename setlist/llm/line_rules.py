"""Document quality rules: counts within a text, and lines common across texts.

Lines that many documents of one source share are page furniture. They are
counted over all documents and cut out of the texts, and documents that have
too little left are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.textbytes import RangeHash, slices, window_hashes, words
from setlist.session import new_run_dir

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A line is common if more documents of its source have it than this share
#: and this number; a document needs this share of its words outside such lines.
MAX_LINE_SHARE, MIN_LINE_DOCUMENTS, MIN_OWN_SHARE = 0.02, 20, 0.5

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = "doc_id long, text string, " + ", ".join(f"{c} long" for c in [*_COUNTS, "n_common_words"])


def _row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each row inside a window of words that its row has twice or more."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = window_hashes(hashes, REPEAT_WINDOW)
    whole = rows[:len(windows)] == rows[REPEAT_WINDOW - 1:]
    at = np.flatnonzero(whole)
    order = at[np.lexsort((windows[at], rows[at]))]
    same = (windows[order[1:]] == windows[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
    repeated = np.zeros(len(order), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, order[repeated], 1)
    np.add.at(edges, order[repeated] + REPEAT_WINDOW, -1)
    return _row_sums(np.cumsum(edges[:-1]) > 0, first)


def _lines(data, offsets, starts, hashes) -> tuple[np.ndarray, ...]:
    """Row, exact hash, normalised hash, word count, start and end of each line with a word.

    The normalised form is the line's words with A-Z as a-z, whatever white
    space stands between them.
    """
    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))[:len(begins)]
    rows = np.searchsorted(offsets, begins, "right") - 1
    exact = RangeHash(data)(begins, ends - (data[ends - 1] == 10))
    first = np.searchsorted(starts, np.append(begins, len(data)))
    place = np.arange(len(starts), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
    weighted = np.zeros(len(starts) + 1, np.uint64)
    np.cumsum(hashes * (np.uint64(2) * place + np.uint64(1)), out=weighted[1:])
    counts = np.diff(first)
    used = counts > 0
    return rows[used], exact[used], (weighted[first[1:]] - weighted[first[:-1]])[used], counts[used], begins[used], ends[used]


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different lines of each document, by their normalised hashes."""
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            starts, ends, _ = words(data, offsets)
            rows, _, lines, *_ = _lines(data, offsets, starts, RangeHash(data, fold_case=True)(starts, ends))
            order = np.lexsort((lines, rows))
            rows, lines = rows[order], lines[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (lines[1:] != lines[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("source").take(pa.array(row + rows[new])), pa.array(lines[new].view(np.int64))], ["source", "line"])


def _without(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of a run of rows without some of their lines."""
    edges = np.zeros(len(data) + 1, np.int64)
    edges[begins] += 1
    np.subtract.at(edges, ends, 1)
    kept = np.cumsum(edges[:-1]) == 0
    places = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(places), pa.py_buffer(data[kept]))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each text as it is, and cut its common lines."""
    is_symbol = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            n = len(offsets) - 1
            starts, ends, first = words(data, offsets)
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
            sizes = np.concatenate([[0], np.cumsum(letters[ends] - letters[starts])])
            hashes = RangeHash(data, fold_case=True)(starts, ends)
            exact_hashes = RangeHash(data)(starts, ends)
            rows, exact, lines, counts, begins, stops = _lines(data, offsets, starts, hashes)
            order = np.lexsort((exact, rows))
            again = (exact[order[1:]] == exact[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
            first_line = np.searchsorted(rows, np.arange(n + 1))
            common = np.zeros(len(rows), bool)
            for k, known in enumerate(batch.column("common").slice(row, n)):
                if known.is_valid:
                    own = slice(first_line[k], first_line[k + 1])
                    common[own] = np.isin(lines[own].view(np.int64), known.values.to_numpy())
            values = [np.diff(first), sizes[first[1:]] - sizes[first[:-1]], _row_sums(is_symbol[data], offsets),
                      np.bincount(rows[order[1:]][again], minlength=n), _repeated_words(exact_hashes, first),
                      np.bincount(rows[common], counts[common], minlength=n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, n), _without(data, offsets, begins[common], stops[common]),
                 *(pa.array(v.astype(np.int64)) for v in values)], ["doc_id", "text", *_COUNTS, "n_common_words"])


def apply_line_rules(docs: DataFrame) -> DataFrame:
    """Cut lines common in a source out of its documents, and judge each by its counts and what is left.

    Takes ``doc_id, text, source``. Returns a row per input row: ``doc_id``,
    ``text`` without the common lines and their line breaks, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
    an earlier one), ``n_repeat_words`` (words in 8-word windows that the text
    has at least twice), ``n_common_words`` (words in the lines that were cut),
    ``base_failed`` and ``kept``. All counts are of the whole text.

    Null and empty texts have no words, come back empty and fail. A null source
    is a source of its own; repeated ids are judged one by one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    limits = docs.groupBy("source").agg(
        F.greatest(F.lit(MIN_LINE_DOCUMENTS), MAX_LINE_SHARE * F.count("*")).alias("limit"))
    distinct = docs.select("source", "text").mapInArrow(_distinct_lines, "source string, line long")
    common = (distinct.groupBy("source", "line").agg(F.count("*").alias("documents"))
              .where(F.col("documents") > MIN_LINE_DOCUMENTS).join(limits, "source").where("documents > limit")
              .groupBy("source").agg(F.collect_list("line").alias("common")))
    # Read back from files, the table has a known size, and texts are only shuffled if it is large.
    folder = new_run_dir(spark, "common_lines")
    common.write.parquet(f"{folder}/lines")
    measured = docs.join(spark.read.parquet(f"{folder}/lines"), "source", "left").select("doc_id", "text", "common")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    own = F.col("n_words") - F.col("n_common_words")
    return (measured.mapInArrow(_measure, _SCHEMA).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (own >= MIN_OWN_SHARE * F.col("n_words"))))
