"""Language identification by a small convolutional network over bytes.

Each text is cut into windows of fixed length. Filters of several widths slide
over a window's bytes, the strongest response of each filter is kept, and a
softmax over these gives the window's languages. A document's language is the
one with the largest mean over all its windows, weighted by their length. The
network is trained here, in NumPy, on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from setlist.llm.sampling import sampled_texts
from setlist.llm.textbytes import slices

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 8
UNDETERMINED = "und"
_BATCH = 32
#: Which places under each filter count.
_UNDER = np.arange(max(WIDTHS))[:, None] < np.repeat(WIDTHS, FILTERS)


@dataclass
class LanguageModel:
    """Filter responses by byte, and the softmax layer; ``languages`` are its classes.

    ``responses[k, byte]`` is what a byte adds to each filter at place ``k``
    under it, so that a filter's response is a sum of lookups.
    """

    languages: list[str]
    responses: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def respond(self, windows: np.ndarray) -> np.ndarray:
        """All filters' responses at each place of each window."""
        reach = windows.shape[1] - len(self.responses) + 1
        total = self.responses[0].take(windows[:, :reach], axis=0)
        for k in range(1, len(self.responses)):
            total += self.responses[k].take(windows[:, k:k + reach], axis=0)
        return total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        best = [self.respond(windows[k:k + _BATCH]).max(axis=1) for k in range(0, len(windows), _BATCH)]
        return _softmax(np.tanh(np.concatenate(best)) @ self.weights + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a run of rows, with their row and length; the last of a row is padded by zeros."""
    counts = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[:-1][rows] + nth * WINDOW
    lengths = np.minimum(WINDOW, offsets[1:][rows] - starts)
    at = np.arange(WINDOW)
    padded = np.append(data, np.zeros(WINDOW, np.uint8))
    return np.where(at < lengths[:, None], padded[starts[:, None] + at], 0), rows, lengths


def train_language_model(labelled: DataFrame, max_documents: int = 2000, epochs: int = 8,
                         seed: int = 5) -> LanguageModel:
    """Fit the network on ``text`` and ``lang`` of at most ``max_documents`` texts.

    The same input always gives the same model. Rows with a null text or
    language are left out; without any row, the model knows no language.
    """
    sample = sampled_texts(labelled, "lang", max_documents)
    languages = sorted(sample["label"].unique())
    random = np.random.default_rng(seed)
    model = LanguageModel(languages, (random.normal(0, 0.1, (max(WIDTHS), 256, len(WIDTHS) * FILTERS)) * _UNDER[:, None]).astype(np.float32),
                          random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                          np.zeros(len(languages), np.float32))
    if not languages:
        return model
    found = [[], []]
    for row, data, offsets in slices(pa.array(sample["text"], pa.string())):
        windows, rows, _ = _windows(data, offsets)
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        spread = np.unique(np.concatenate([first, random.permutation(len(rows))[:2 * len(first)]]))
        found[0].append(windows[spread])
        found[1].append(np.searchsorted(languages, sample["label"].to_numpy()[row + rows[spread]]))
    return _fit(model, np.concatenate(found[0]), np.concatenate(found[1]), epochs, random)


def _fit(model: LanguageModel, windows, labels, epochs: int, random) -> LanguageModel:
    """Adam on the cross-entropy, each language with the same total weight."""
    weight = (len(labels) / len(model.languages) / np.bincount(labels, minlength=len(model.languages)))[labels]
    parameters = [model.responses, model.weights, model.bias]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
    step, filters = 0, np.arange(len(WIDTHS) * FILTERS)
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 128)):
            batch, step = windows[chosen], step + 1
            total = model.respond(batch)
            at = total.argmax(axis=1)
            hidden = np.tanh(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
            error = _softmax(hidden @ model.weights + model.bias)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error *= weight[chosen, None] / len(chosen)
            back = (error @ model.weights.T) * (1 - hidden ** 2)
            responses = np.zeros_like(model.responses)
            for k, under in enumerate(_UNDER):
                np.add.at(responses[k], (np.take_along_axis(batch, at + k, axis=1), filters), back * under)
            for p, (mean, square), slope in zip(parameters, moments, (responses, hidden.T @ error, error.sum(axis=0))):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                p -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to the rows of ``docs``.

    Only ``text`` is read, and all of it. Null texts and texts without a letter
    are ``und`` with a score of 0. Columns of ``docs`` with these two names are
    replaced; all others are kept.
    """
    docs = docs.drop("lang_pred", "lang_score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index("text"))
            lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            for row, data, offsets in slices(texts):
                windows, rows, lengths = _windows(data, offsets)
                if len(rows) and model.languages:
                    total = np.zeros((len(offsets) - 1, len(model.languages)))
                    np.add.at(total, rows, model.probabilities(windows) * lengths[:, None])
                    total /= np.maximum(1, np.diff(offsets))[:, None]
                    best[row:row + len(total)], score[row:row + len(total)] = total.argmax(axis=1), total.max(axis=1)
            known = lettered & bool(model.languages)
            labels = np.where(known, np.array(model.languages or [""], object)[best], UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(labels, pa.string()), pa.array(np.where(known, np.minimum(1, score), 0.0))],
                [*names, "lang_pred", "lang_score"])

    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return docs.mapInArrow(run, schema)
