"""Document quality from a conditional random field over lines.

Every line of a text is good or bad. A linear-chain conditional random field
scores each line by its own features and those of the lines next to it, and
each step between lines by a transition weight. Forward and backward passes
give every line's probability of being good; a document's quality is the mean
of these, weighted by length. The field is trained here, in NumPy, on
documents whose label holds for all their lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from setlist.llm.sampling import sampled_texts
from setlist.llm.textbytes import RangeHash, slices, words

_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "mark": b".,;:'()-",
            "shout": b"!?", "symbol": b"#*$%&|<>@^_=+~{}[]\\/"}
#: Upper bounds of the shares that features are cut at.
_STEPS = np.array([0.02, 0.05, 0.1, 0.2, 0.4, 0.7])
#: Training lines of one document; longer ones are trained on in pieces.
_CHAIN = 64


@dataclass
class LineField:
    """Weights of a line's features for being good, and the transition weights."""

    weights: np.ndarray
    steps: np.ndarray


def _line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, bytes and row offsets of all lines; a row without text has one empty line."""
    breaks = np.flatnonzero(data == 10) + 1
    row_of_break = np.searchsorted(offsets, breaks, "left") - 1
    begins = np.sort(np.concatenate([offsets[:-1], breaks[breaks < offsets[row_of_break + 1]]]))
    ends = np.append(begins[1:], len(data))
    first = np.searchsorted(begins, offsets[:-1], "left")
    first = first + np.arange(len(first)) - np.searchsorted(offsets[:-1], offsets[:-1], "left")
    size = np.maximum(1, ends - begins)

    starts, word_ends, _ = words(data, offsets)
    line_words = np.searchsorted(starts, np.append(begins, len(data)))
    count = np.maximum(1, np.diff(line_words))
    hashes = RangeHash(data, fold_case=True)(starts, word_ends)
    summed = lambda flags, edges: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])
    edges = np.append(begins, len(data))
    shares = [summed(np.isin(np.arange(256), np.frombuffer(c, np.uint8))[data], edges) / size for c in _CLASSES.values()]
    same = np.zeros(len(hashes), bool)
    for gap in (1, 2):
        same[gap:] |= hashes[gap:] == hashes[:-gap]
    shares.append(summed(same, line_words) / count)
    cut = np.stack(shares, axis=1)[:, :, None] > _STEPS
    own = np.concatenate([cut.reshape(len(begins), -1), (count[:, None] > [1, 3, 8, 20])], axis=1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first], after[np.append(first[1:], len(begins)) - 1] = 0, 0
    return np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], axis=1), size, np.append(first, len(begins))


def _marginals(scores: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance of being good, and the expected count of each transition.

    ``scores`` are log-odds from the lines' features. All rows advance together,
    line by line; rows are ordered by length, so those that ended drop off.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    emit = np.exp(np.stack([np.minimum(0, -scores), np.minimum(0, scores)], axis=1))
    move = np.exp(steps - steps.max())
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
    for k, n in enumerate(active):
        at = begins[:n] + k
        message = emit[at] * (ahead[at - 1] @ move if k else 1)
        ahead[at] = message / message.sum(axis=1, keepdims=True)
    for k in range(len(active) - 1, 0, -1):
        at = begins[:active[k]] + k
        message = (emit[at] * back[at]) @ move.T
        back[at - 1] = message / message.sum(axis=1, keepdims=True)
    good = ahead * back
    good = good[:, 1] / good.sum(axis=1)
    later = np.setdiff1d(np.arange(len(scores)), first[:-1], assume_unique=True)
    joint = ahead[later - 1][:, :, None] * move * (emit[later] * back[later])[:, None, :]
    return good, (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def train_line_field(labelled: DataFrame, max_documents: int = 3000, rounds: int = 150) -> LineField:
    """Fit the field on ``text`` and ``quality`` (1 good, 0 bad) of at most ``max_documents`` texts.

    Half of them at most are of either label, and the same input always gives
    the same field. Rows with a null in either column are left out; without
    any, every line is even.
    """
    sample = pd.concat([sampled_texts(labelled.where(F.col("quality") == q), "quality", max_documents // 2)
                        for q in (0, 1)])
    features, first, labels, total = [], [np.zeros(1, int)], [], 0
    for row, data, offsets in slices(pa.array(sample["text"], pa.string())):
        found, _, lines = _line_features(data, offsets)
        pieces = np.unique(np.concatenate([np.arange(a, b, _CHAIN) for a, b in zip(lines[:-1], lines[1:])]))
        features.append(found)
        first.append(np.append(pieces[1:], len(found)) + total)
        labels.append(np.repeat(sample["label"].to_numpy()[row:row + len(offsets) - 1], np.diff(lines)))
        total += len(found)
    field = LineField(np.zeros(features[0].shape[1] if features else _line_features(
        np.zeros(0, np.uint8), np.zeros(2, int))[0].shape[1]), np.zeros((2, 2)))
    if not total:
        return field
    x, good, first = np.concatenate(features), np.concatenate(labels).astype(int), np.concatenate(first)
    later = np.setdiff1d(np.arange(total), first[:-1], assume_unique=True)
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[later - 1], good[later]), 1)
    documents = len(first) - 1
    weight = 1 / np.repeat(np.diff(first), np.diff(first))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (field.weights, field.steps)]
    for step in range(1, rounds + 1):  # each document counts alike, however many lines it has
        chance, moves = _marginals(x @ field.weights, first, field.steps)
        slopes = (x.T @ ((chance - good) * weight) / documents + 1e-4 * field.weights,
                  (moves - seen) / total + 1e-2 * field.steps)
        for p, (mean, square), slope in zip((field.weights, field.steps), moments, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            p -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return field


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to the rows of ``docs``.

    Only ``text`` is read, and all of it. A null or empty text is scored as one
    empty line. A column of that name is replaced; all others are kept.
    """
    docs = docs.drop("quality_score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, data, offsets in slices(batch.column(names.index("text"))):
                features, size, first = _line_features(data, offsets)
                good, _ = _marginals(features @ field.weights, first, field.steps)
                scores[row:row + len(offsets) - 1] = (
                    np.add.reduceat(good * size, first[:-1]) / np.add.reduceat(size, first[:-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.clip(scores, 0, 1))], [*names, "quality_score"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("quality_score", DoubleType())]))
