"""Remove passages that an earlier document already has.

A byte goes if a window of ``WINDOW`` bytes around it also starts in a document
with a smaller id. No text is compared with another one whole:

1. Every window has an anchor, its least hashed run of ``ANCHOR`` bytes, so
   equal windows have equal anchors at the same place. Windows in a row with the
   same anchor are one piece of text.
2. Anchors are counted over the corpus; only pieces whose anchor occurs in
   several documents can repeat, and only they travel.
3. Pieces with equal anchors meet in one task, aligned at the anchor. A
   Burrows-Wheeler transform built column by column finds their equal windows.
4. What it found goes back to the documents, which drop the covered bytes.

Texts are spread over groups of a few megabytes, and group and anchor tables
grow with the corpus while each task's share stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from setlist.llm.columns import brought_back, set_aside
from setlist.llm.column_transform import equal_windows
from setlist.llm.textbytes import RangeHash, mix, slices

WINDOW, ANCHOR = 50, 24
#: Places that an anchor can have in a window.
_REACH = WINDOW - ANCHOR + 1
_COLUMNS = WINDOW + _REACH - 1
GROUP_BYTES = 8 << 20
_POSITION = np.uint64((1 << 28) - 1)
_LAST = np.iinfo(np.int64).max


def _least_positions(grams: np.ndarray) -> np.ndarray:
    """Where the least hash of each window stands, the first one if it repeats."""
    low = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= _REACH:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = _REACH - width
    return ((np.minimum(low[:-rest], low[rest:]) if rest else low) & _POSITION).astype(np.int64)


class _Pieces:
    """The pieces of a table of documents: ``row``, ``start`` and ``end`` in its
    text, place of the anchor, and hashes of anchor and piece."""

    def __init__(self, row, start, end, at, anchor, key):
        self.row, self.start, self.end, self.at, self.anchor, self.key = row, start, end, at, anchor, key

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> _Pieces:
        if len(data) < WINDOW:
            return cls(*(np.zeros(0, np.int64) for _ in range(4)), *(np.zeros(0, np.uint64) for _ in range(2)))
        hashes = RangeHash(data)
        grams = hashes.fixed(ANCHOR)
        at = _least_positions(grams)
        valid = np.zeros(len(at) + 2, np.int8)
        np.add.at(valid, np.minimum(offsets[:-1], len(at)), 1)
        np.add.at(valid, np.clip(np.maximum(offsets[1:] - WINDOW + 1, offsets[:-1]), 0, len(at)), -1)
        valid = np.concatenate([[False], np.cumsum(valid[:len(at)]) > 0, [False]])
        change = np.concatenate([[True], at[1:] != at[:-1], [True]])
        start = np.flatnonzero(valid[1:-1] & (change[:-1] | ~valid[:-2]))
        end = np.flatnonzero(valid[1:-1] & (change[1:] | ~valid[2:])) + WINDOW
        return cls(np.searchsorted(offsets, start, "right") - 1, start, end, at[start], mix(grams[at[start]]),
                   hashes(start, end))

    def __getitem__(self, chosen) -> _Pieces:
        return _Pieces(*(x[chosen] for x in vars(self).values()))


def _each_slice(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, _Pieces]]:
    """First row, ids, bytes, row offsets and pieces of each run of documents."""
    ids = table.column("doc_id").fill_null(_LAST).to_numpy()
    for row, data, offsets in slices(table.column("text")):
        yield row, ids[row:row + len(offsets) - 1], data, offsets, _Pieces.of(data, offsets)


def _by_bucket(bucket: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(count + 1))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), order[edges[k]:edges[k + 1]]


def _numbers(column, kind=np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _table(**columns) -> pa.Table:
    kinds = {int: pa.int64(), bytes: pa.binary()}
    return pa.table({k: pa.array(v, kinds[kind]) for k, (kind, v) in columns.items()})


def _anchor_counter(buckets: int):
    """Anchors of a group by bucket, twice if two of its documents have them."""
    def run(table: pa.Table) -> pa.Table:
        found = [(p.anchor, ids[p.row]) for _, ids, _, _, p in _each_slice(table)]
        anchors, owners = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(anchors)
        anchors, owners = anchors[order], owners[order]
        first = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
        several = np.minimum.reduceat(owners, first) < np.maximum.reduceat(owners, first) if len(first) else first > 0
        sent = np.concatenate([anchors[first], anchors[first][several]])
        parts = list(_by_bucket(sent % np.uint64(buckets), buckets))
        group = table.column("group")[0].as_py()
        return _table(bucket=(int, [k for k, _ in parts]), group=(int, [group] * len(parts)),
                      anchors=(bytes, [sent[x].tobytes() for _, x in parts]))
    return run


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each group, those of its anchors that another document has as well."""
    sent = [np.frombuffer(x, np.uint64) for x in table.column("anchors").to_pylist()]
    found, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = found[counts > 1]
    kept = [np.intersect1d(x, shared) for x in sent]
    return _table(group=(int, table.column("group").to_pylist()), anchors=(bytes, [x.tobytes() for x in kept]))


def _candidate_pieces(buckets: int):
    """The group's pieces with shared anchors, each with the least id that has it."""
    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        shared = np.sort(_numbers(replies.column("anchors")))
        rows = {name: [] for name in ("bucket", "group", "keys", "owners", "texts")}
        if not len(table) or not len(shared):
            return _table(**{k: (int if k in ("bucket", "group") else bytes, v) for k, v in rows.items()})
        found = []
        for _, ids, data, _, pieces in _each_slice(table):
            near = np.minimum(np.searchsorted(shared, pieces.anchor), len(shared) - 1)
            pieces = pieces[shared[near] == pieces.anchor]
            order = np.lexsort((ids[pieces.row], pieces.key))
            pieces = pieces[order[np.diff(pieces.key[order], prepend=~pieces.key[order][:1]) != 0]]
            padded = np.concatenate([np.full(_REACH, 255, np.uint8), data, np.full(_COLUMNS, 255, np.uint8)])
            columns = np.arange(_COLUMNS) + (pieces.at - _REACH + 1)[:, None]
            inside = (columns >= pieces.start[:, None]) & (columns < pieces.end[:, None])
            found.append((pieces.anchor, pieces.key, ids[pieces.row],
                          np.where(inside, padded[columns + _REACH], 255).astype(np.uint8)))
        anchors, keys, owners, texts = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((owners, keys))
        order = order[np.diff(keys[order], prepend=~keys[order][:1]) != 0]
        group = table.column("group")[0].as_py()
        for bucket, part in _by_bucket(anchors[order] % np.uint64(buckets), buckets):
            part = order[part]
            packed = pa.compress(texts[part].tobytes(), "zstd", asbytes=True)
            for name, value in zip(rows, (bucket, group, keys[part].tobytes(), owners[part].tobytes(), packed)):
                rows[name].append(value)
        return _table(**{k: (int if k in ("bucket", "group") else bytes, v) for k, v in rows.items()})
    return run


def _repeated_windows(table: pa.Table) -> pa.Table:
    """For each group's pieces, a bit for each column whose window an earlier document has."""
    sent = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    owners = _numbers(table.column("owners"), np.int64)
    texts = np.concatenate([
        np.frombuffer(pa.decompress(x, len(keys) * _COLUMNS, "zstd", asbytes=True), np.uint8).reshape(-1, _COLUMNS)
        for x, keys in zip(table.column("texts").to_pylist(), sent)])
    bits = np.zeros(len(owners), np.uint64)
    for column, order, starts in equal_windows(texts, WINDOW):
        by_order = owners[order]
        least = np.repeat(np.minimum.reduceat(by_order, starts), np.diff(starts, append=len(order)))
        bits[order[least < by_order]] |= np.uint64(1 << column)
    edges = np.cumsum([0, *map(len, sent)])
    found = [(keys[used], bits[a:b][used]) for keys, a, b in zip(sent, edges, edges[1:]) for used in [bits[a:b] > 0]]
    return _table(group=(int, table.column("group").to_pylist()), keys=(bytes, [k.tobytes() for k, _ in found]),
                  bits=(bytes, [b.tobytes() for _, b in found]))


def _covered(ids, data, offsets, pieces: _Pieces, least: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which bytes to drop: all windows of a piece that an earlier document of the
    group has, and otherwise those that were found elsewhere."""
    bits = np.where(ids[pieces.row] > least, ~np.uint64(0), bits)
    edges = np.zeros(len(data) + 1, np.int64)
    used = np.flatnonzero(bits)
    pieces, bits = pieces[used], bits[used]
    first = pieces.at - _REACH + 1
    for column in range(_REACH):
        start = first + column
        hit = start[(bits >> np.uint64(column) & np.uint64(1) > 0) & (start >= pieces.start) & (start + WINDOW <= pieces.end)]
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + WINDOW, -1)
    return np.cumsum(edges[:-1]) > 0


def _whole_characters(dropped: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Keep every byte of a character of which a byte is kept."""
    if not len(data):
        return dropped
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    starts = starts if len(starts) and starts[0] == 0 else np.concatenate([[0], starts])
    return np.repeat(np.logical_and.reduceat(dropped, starts), np.diff(starts, append=len(data)))


def _remover(names: list[str], whole_characters: bool):
    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys, bits = _numbers(replies.column("keys")), _numbers(replies.column("bits"))
        order = np.argsort(keys)
        keys, bits = keys[order], bits[order]
        work = [(*x[1:],) for x in _each_slice(table)]
        every = np.concatenate([p.key for *_, p in work]) if work else keys[:0]
        owner = np.concatenate([ids[p.row] for ids, _, _, p in work]) if work else np.zeros(0, np.int64)
        found, inverse = np.unique(every, return_inverse=True)
        least = np.full(len(found), _LAST)
        np.minimum.at(least, inverse, owner)
        near = np.minimum(np.searchsorted(keys, every), max(0, len(keys) - 1))
        own = np.where(keys[near] == every, bits[near], np.uint64(0)) if len(keys) else np.zeros(len(every), np.uint64)
        kept, spans, done = [], [], 0
        for ids, data, offsets, pieces in work:
            part = slice(done, done + len(pieces.key))
            done = part.stop
            dropped = _covered(ids, data, offsets, pieces, least[inverse[part]], own[part])
            if whole_characters:
                dropped = _whole_characters(dropped, data)
            for a, b in zip(offsets[:-1], offsets[1:]):
                change = np.flatnonzero(np.diff(dropped[a:b], prepend=False, append=False))
                spans.append([{"start": int(x), "end": int(y)} for x, y in change.reshape(-1, 2)])
                kept.append(data[a:b][~dropped[a:b]].tobytes() if len(change) else data[a:b].tobytes())
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([*(table.column(n) for n in names), pa.array(kept, pa.binary()), pa.array(spans, span)],
                        [*names, "kept_bytes", "removed"])
    return run


def remove_repeated_passages(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Add ``kept_bytes`` and ``removed`` (spans ``start, end`` in bytes) to ``docs``.

    Needs ``doc_id`` and ``text``; all other columns are kept, but for ones with
    the two new names. Strings are judged on the texts as given, overlaps count,
    and no match crosses documents. With ``whole_characters``, a character stays
    unless all its bytes go, so that ``kept_bytes`` is valid UTF-8.

    Null texts are empty. Rows with equal ids never repeat each other, and rows
    with a null id count as the last ones.
    """
    columns = docs.drop("kept_bytes", "removed").columns
    docs = set_aside(docs.select(*[F.col(f"`{c}`") for c in columns]))
    names = docs.columns
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    grouped = docs.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(groups)))
    by_group = grouped.groupBy("group")
    anchors = by_group.applyInArrow(_anchor_counter(groups), "bucket long, group long, anchors binary")
    shared = anchors.groupBy("bucket").applyInArrow(_shared_anchors, "group long, anchors binary")
    pieces = by_group.cogroup(shared.groupBy("group")).applyInArrow(
        _candidate_pieces(groups), "bucket long, group long, keys binary, owners binary, texts binary")
    repeated = pieces.groupBy("bucket").applyInArrow(_repeated_windows, "group long, keys binary, bits binary")
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([*grouped.drop("group").schema, StructField("kept_bytes", BinaryType()),
                         StructField("removed", ArrayType(span))])
    removed = by_group.cogroup(repeated.groupBy("group")).applyInArrow(_remover(names, whole_characters), schema)
    return removed.select(*brought_back(columns), "kept_bytes", "removed")
