"""Count word sequences in bounded memory with a trie of hash containers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class _Branch(dict):
    """A trie node: the next word's id leads to its container or branch."""


class PhraseTrie:
    """Counts of phrases, given as tuples of word ids.

    Phrases first share one hash container. A container that grows beyond
    ``burst`` entries becomes a branch over its phrases' next words, each with a
    container for what follows, so only frequent beginnings get trie nodes.
    """

    def __init__(self, burst: int = 4096):
        self.burst, self.size = burst, 0
        self._root: _Branch = _Branch()

    def add(self, phrase: tuple[int, ...], count: int = 1) -> None:
        parent, key, rest = self._root, phrase[0], phrase[1:]
        node = parent.get(key)
        while type(node) is _Branch and rest:
            parent, key, rest = node, rest[0], rest[1:]
            node = parent.get(key)
        if type(node) is _Branch:
            # The phrase ends at a branch; its count stands beside the next words.
            key, parent, node = None, node, node.get(None)
        if node is None:
            node = parent[key] = {}
        before = len(node)
        node[rest] = node.get(rest, 0) + count
        if len(node) > before:
            self.size += 1
            if before >= self.burst:
                parent[key] = self._burst(node)

    @staticmethod
    def _burst(container: dict) -> _Branch:
        branch = _Branch()
        for rest, count in container.items():
            key, tail = (rest[0], rest[1:]) if rest else (None, ())
            branch.setdefault(key, {})[tail] = count
        return branch

    def spill(self, keep: int, words: Sequence[bytes]) -> Iterator[list[tuple[bytes, int]]]:
        """Take out whole subtrees, the largest first, until at most ``keep`` phrases stay.

        Each subtree is one run of ``(phrase, count)``, sorted, with words joined by spaces.
        """
        sizes = sorted(((self._count(node), key) for key, node in self._root.items()), reverse=True)
        for size, key in sizes:
            if self.size <= keep:
                break
            run = [(b" ".join([words[i] for i in phrase]), count)
                   for phrase, count in self._walk((key,), self._root.pop(key))]
            self.size -= size
            run.sort()
            yield run

    def _count(self, node: dict) -> int:
        return sum(map(self._count, node.values())) if type(node) is _Branch else len(node)

    def _walk(self, prefix: tuple[int, ...], node: dict) -> Iterator[tuple[tuple[int, ...], int]]:
        if type(node) is _Branch:
            for key, child in node.items():
                yield from self._walk(prefix if key is None else (*prefix, key), child)
        else:
            for rest, count in node.items():
                yield prefix + rest, count
