"""A minimal acyclic transducer from words to token ids, in one file.

Words are paths from the first state; states with the same continuations are
one, so suffixes are shared. Each arc counts the words that sort before those
behind it, and the sum of these along a path is the word's place in a table of
ids. All parts are plain arrays, so that tasks can map the file into memory.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The transducer of ``entries`` as the bytes of its file."""
    known: dict[tuple, int] = {}
    arcs: list[tuple] = []
    words_of: list[int] = []

    def settle(node: list) -> int:
        """Number a finished state, or find the one that is the same."""
        final, children = node
        state = (final, *children)
        if state not in known:
            known[state] = len(arcs)
            arcs.append(state)
            words_of.append(final + sum(words_of[target] for _, target in children))
        return known[state]

    path, last = [[False, []]], b""
    for word in [*sorted(entries), b""]:
        common = next((k for k, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        for k in range(len(last), common, -1):
            target = settle(path.pop())
            path[-1][1].append((last[k - 1], target))
        path.extend([False, []] for _ in word[common:])
        path[-1][0] |= bool(word)
        last = word
    first = settle(path[0])

    keys, targets, skipped = [], [], []
    for number, (final, *children) in enumerate(arcs):
        before = int(final)
        for symbol, target in children:
            keys.append(number << 8 | symbol)
            targets.append(target)
            skipped.append(before)
            before += words_of[target]
    outputs = [entries[word] for word in sorted(entries)]
    parts = [keys, targets, skipped, [bool(final) for final, *_ in arcs], np.cumsum([0, *map(len, outputs)]),
             [x for ids in outputs for x in ids]]
    parts = [np.asarray(p, np.int64) for p in parts]
    return np.concatenate([[first], [len(p) for p in parts], *parts]).astype(np.int64).tobytes()


class Lexicon:
    """A compiled transducer, read from its memory-mapped file."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, np.int64, "r"))
        self._first, edges = int(data[0]), np.cumsum([7, *data[1:7]])
        self._keys, self._targets, self._skipped, self._final, self._starts, self._ids = (
            data[a:b] for a, b in zip(edges, edges[1:]))

    def look_up(self, words: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, or None; all words advance together, byte by byte."""
        if not words or not len(self._keys):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        state, place = np.full(len(words), self._first), np.zeros(len(words), np.int64)
        active = np.flatnonzero(lengths > 0)
        step = 0
        while len(active):
            wanted = state[active] << 8 | data[starts[active] + step]
            arc = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
            found = self._keys[arc] == wanted
            state[active[~found]] = -1
            active, arc = active[found], arc[found]
            state[active], step = self._targets[arc], step + 1
            place[active] += self._skipped[arc]
            active = active[lengths[active] > step]
        known = (state >= 0) & (self._final[state] > 0) & (lengths > 0)
        return [self._ids[self._starts[p]:self._starts[p + 1]] if k else None for p, k in zip(place, known)]
