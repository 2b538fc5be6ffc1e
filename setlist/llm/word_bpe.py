"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

The vocabulary is a ``tokenizers`` JSON file whose model marks the ends of
words. Words are counted over the corpus; the most frequent ones are merged
once and compiled into a lexicon that tasks map into memory. All other words
are merged by the same exact rules where they occur.
"""

from __future__ import annotations

import json
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from setlist.llm.word_lexicon import Lexicon, compile_lexicon
from setlist.session import new_run_dir

#: Words that the lexicon holds.
LEXICON_WORDS = 60_000
#: Merged words that a task remembers before it starts afresh.
_REMEMBERED = 400_000
#: Rank of pairs that don't merge.
_NEVER = np.iinfo(np.int64).max
#: Words never cross white space, so each stretch without any is handled once.
_STRETCHES = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class WordBpe:
    """The rules of one vocabulary file: words, merges, ids and control tokens."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        names = dict.fromkeys([*letters, *(letter + end for letter in letters)])
        ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(model["merges"])}
        for left, right in ranks:
            names.update(dict.fromkeys((left, right, left + right)))
        number = {name: k for k, name in enumerate(names)}
        pairs = sorted((number[a] << 32 | number[b], rank, number[a + b]) for (a, b), rank in ranks.items())
        # The last entry is beyond all pairs, and stands for pairs that don't merge.
        self._pairs, self._ranks, self._merged = np.array([*pairs, (_NEVER, _NEVER, 0)]).T.copy()
        self._id_of = np.array([ids.get(name, -1) for name in names])
        self._control = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self._control)) + ")") if self._control else None
        self.tokens = {number: token for token, number in (*ids.items(), *self._control.items())}

    def words(self, text: str) -> list[str]:
        """The words to merge, lower-cased; control tokens stay whole, as they are."""
        found = []
        for part in self._split.split(text) if self._split else [text]:
            if part in self._control:
                found.append(part)
            elif part:  # letters are lowered one by one, so a last sigma is like any other
                found += _WORDS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def _pair_at(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the pairs that begin at ``at`` stand in the table of merges."""
        after = np.minimum(at + 1, len(symbols) - 1)
        wanted = symbols[at] << 32 | symbols[after]
        found = np.searchsorted(self._pairs, wanted)
        return np.where((self._pairs[found] == wanted) & (owner[at] == owner[after]) & (at < after), found, len(self._pairs) - 1)

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word: the pair of the least rank merges first, the left one of equals.

        All words advance together, by one merge at a time, until none has a pair left.
        """
        if not words:
            return []
        encoded = [word.encode() for word in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        symbols = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64)
        symbols[np.cumsum(lengths) - 1] += 256
        owner = np.repeat(np.arange(len(words)), lengths)
        pair = self._pair_at(symbols, owner, np.arange(len(symbols)))
        done = []
        while len(symbols):
            rank, starts = self._ranks[pair], np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            kept = least < _NEVER
            done.append((owner[~kept], self._id_of[symbols[~kept]]))
            at = np.flatnonzero(kept & (rank == least))
            at = at[np.diff(owner[at], prepend=-1) > 0]
            symbols[at] = self._merged[pair[at]]
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            symbols, owner, pair = symbols[kept], owner[kept], pair[kept]
            for changed in (at[at > 0] - 1, at):
                pair[changed] = self._pair_at(symbols, owner, changed)
        owner, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        order = order[ids[order] >= 0]
        edges = np.searchsorted(owner[order], np.arange(len(words) + 1))
        ids = ids[order]
        return [np.array([self._control[word]]) if word in self._control else ids[a:b]
                for word, a, b in zip(words, edges, edges[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` with a space between them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _rules(name: str) -> WordBpe:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return WordBpe(file.read())


class _Encoder:
    """Packed ids of stretches of text: from the lexicon, or merged and remembered."""

    def __init__(self, rules: WordBpe, lexicon: Lexicon):
        self._rules, self._lexicon, self._known = rules, lexicon, {}

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        found = [_STRETCHES.findall(text or "") for text in texts]
        if len(self._known) > _REMEMBERED:
            self._known = {}
        fresh = {stretch: self._rules.words(stretch) for stretch in set().union(*found) if stretch not in self._known}
        words = list(set().union(*fresh.values()))
        ids = dict(zip(words, self._lexicon.look_up([w.encode() for w in words])))
        unseen = [word for word in words if ids[word] is None]
        ids.update(zip(unseen, self._rules.merge(unseen)))
        packed = {word: own.astype("<u4").tobytes() for word, own in ids.items()}
        for stretch, parts in fresh.items():
            self._known[stretch] = b"".join(map(packed.__getitem__, parts))
        for stretches in found:
            yield b"".join(map(self._known.__getitem__, stretches))


@lru_cache(maxsize=1)
def _encoder(rules: str, lexicon: str) -> _Encoder:
    return _Encoder(_rules(rules), Lexicon(SparkFiles.get(lexicon)))


def _share(docs: DataFrame, content: bytes, folder: str, label: str) -> str:
    """Write a file to the shared folder, have Spark hand it to all tasks, and return its name there."""
    context = docs.sparkSession.sparkContext
    name = f"{label}-{uuid.uuid4().hex}"
    path = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    stream = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    stream.write(content)
    stream.close()
    context.addFile(f"{folder}/{name}")
    return name


def _frequent_words(docs: DataFrame, rules: str, limit: int) -> list[str]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches: Counter[str] = Counter()

        def by_word() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for stretch, n in stretches.items():
                for word in _rules(rules).words(stretch):
                    words[word] += n
            stretches.clear()
            return pa.RecordBatch.from_pydict({"word": [*words], "n": [*words.values()]})

        for batch in batches:
            for text in batch.column(0).to_pylist():
                stretches.update(_STRETCHES.findall(text or ""))
            if len(stretches) > _REMEMBERED:
                yield by_word()
        if stretches:
            yield by_word()

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in counted.orderBy(F.desc("n"), "word").limit(limit).collect()]


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded`` to ``docs``.

    ``vocabulary`` is the path of the vocabulary file on the driver. Only
    ``text`` is read, and all of it; a null text is empty and has no ids.
    Control tokens in a text are encoded as such. Columns with the new names are
    replaced; all others are kept.
    """
    docs = docs.drop("token_ids", "decoded")
    names = docs.columns
    folder = new_run_dir(docs.sparkSession, "lexicon")
    with open(vocabulary, "rb") as file:
        definition = file.read()
    rules = _share(docs, definition, folder, "vocabulary")
    words = _frequent_words(docs, rules, LEXICON_WORDS)
    frequent = dict(zip((word.encode() for word in words), WordBpe(definition.decode()).merge(words)))
    lexicon = _share(docs, compile_lexicon(frequent), folder, "lexicon")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                packed = list(_encoder(rules, lexicon)(part.column(names.index("text")).to_pylist()))
                decoded = [_rules(rules).decode(np.frombuffer(ids, "<u4")) for ids in packed]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(packed, pa.binary()), pa.array(decoded)],
                                                 [*names, "token_ids", "decoded"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("token_ids", BinaryType()),
                                            StructField("decoded", StringType())]))
