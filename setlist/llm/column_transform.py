"""Equal windows among many aligned texts, by a transform built column by column.

The texts stand in a matrix so that equal windows begin in the same column. One
symbol of every text is inserted in each round, from the last column to the
first. That keeps the texts in order of what follows, which makes each column
of symbols, in that order, a column of the collection's positional
Burrows-Wheeler transform. The common prefix of neighbours is updated with it:
it grows by one where two texts with the same new symbol become neighbours, on
top of the least common prefix that lay between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first:last + 1]`` for each pair; no range is empty."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), values.dtype)
    table, width = values, 1
    for power in range(int(level.max(initial=-1)) + 1):
        at = np.flatnonzero(level == power)
        out[at] = np.minimum(table[first[at]], table[last[at] - width + 1])
        table, width = np.minimum(table[:-width], table[width:]), 2 * width
    return out


def equal_windows(texts: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(column, order, starts)`` for each column where a window can begin.

    ``texts`` is a matrix of bytes; 255, which UTF-8 never has, stands outside
    a text. ``order`` lists the texts so that those with the same ``width``
    bytes from the column are together, and ``starts`` says where in it each
    such group begins. Texts without a whole window are alone.
    """
    symbols = np.ascontiguousarray(texts.T) + np.uint8(1)
    order = np.arange(texts.shape[0])
    common = np.zeros(len(order), np.uint8)
    for column in range(texts.shape[1] - 1, -1, -1):
        inserted = symbols[column][order]
        moved = np.argsort(inserted, kind="stable")
        inserted = inserted[moved]
        same = 1 + np.flatnonzero((inserted[1:] == inserted[:-1]) & (inserted[1:] > 0))
        following = np.zeros_like(common)
        following[same] = np.minimum(width - 1, _range_minima(common, moved[same - 1] + 1, moved[same])) + 1
        order, common = order[moved], following
        if column <= texts.shape[1] - width:
            yield column, order, np.flatnonzero(common < width)
