"""Vectorised views of text columns: whole texts as bytes, words and hashes.

Tasks receive Arrow batches of texts. ``slices`` cuts a batch into runs of
rows of a few dozen kilobytes, so that the NumPy temporaries of a task stay small
whatever the batch holds; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 16
#: Word separators: the space and the controls from tab to carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"
_MULTIPLIER = 0x9E3779B97F4A7C15


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, row offsets)`` for runs of rows.

    A run has at most ``limit`` bytes, or one longer text. Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for factor in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
        steps = np.full(size + 1, factor, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20_240_601).integers(1, 1 << 63, 256).astype(np.uint64)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


class RangeHash:
    """64-bit hashes of any byte ranges of one buffer, from prefix sums.

    Equal byte strings have equal hashes wherever they stand. ``fold_case``
    takes A-Z as a-z.
    """

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        size = 1 << max(20, int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(fold_case)[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def fixed(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from every position that has so many."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


_IS_SEPARATOR = np.isin(np.arange(256), np.frombuffer(SEPARATORS, np.uint8))
#: For words without punctuation: all ASCII characters but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a run of rows, and each row's first word.

    Words are maximal runs of bytes without a flag in ``separators``, and end with
    their row. The last array has one more entry than there are rows.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    step = np.diff(inside)
    first, last = step[:-1] == 1, step[1:] == -1
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] |= inside[edges + 1] == 1
    last[edges - 1] |= inside[edges] == 1
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive word hashes, by first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_MULTIPLIER) + hashes[k:k + n]
    return mix(out)
