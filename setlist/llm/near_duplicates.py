"""Near-duplicate documents by MinHash, banding and exact verification.

1. Each text becomes its set of word shingles, and the set a signature of many
   universal-hash minima. Documents with the same set are one class from then on.
2. Classes that agree on a whole band of their signatures are candidates.
   Linking each to the least class of the band, and taking connected components,
   gathers everything that could be alike without listing pairs.
3. Within such a neighbourhood, signatures screen and full shingle sets confirm
   the links; large neighbourhoods are compared block by block.
4. Connected components of the confirmed links are the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.components import connected_components
from setlist.llm.textbytes import RangeHash, mix, slices, window_hashes, words
from setlist.session import shared_dir

#: Two sets with a similarity of 0.8 agree on some band of 5 minima with
#: probability 1 - (1 - 0.8**5)**40, so one link in ten million is overlooked.
BANDS, ROWS_PER_BAND = 40, 5
#: Classes compared at once; a larger neighbourhood is compared in blocks.
BLOCK = 2000
#: Agreement of signatures below which two sets can't be alike: six standard
#: deviations of the estimate under the wanted similarity.
_SCREEN_DEVIATIONS = 6


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11).integers(0, 1 << 63, (2, BANDS * ROWS_PER_BAND)).astype(np.uint64)
    return random[0] * np.uint64(2) + np.uint64(1), random[1]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(hashes, row offsets)``: each row's distinct shingles, sorted.

    A text with fewer than ``width`` words has all its words as one shingle;
    one without words has none. A-Z count as a-z.
    """
    for _, data, offsets in slices(texts):
        starts, ends, first = words(data, offsets)
        hashes = RangeHash(data, fold_case=True)(starts, ends)
        windows = window_hashes(hashes, width)
        sets = []
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                sets.append(np.unique(windows[a:b - width + 1]))
            else:
                sets.append(window_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
        yield np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of minima for each set that isn't empty."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    factors, shifts = _hash_functions()
    out = np.empty((len(starts), len(factors)), np.uint32)
    for k, (a, b) in enumerate(zip(factors, shifts)):
        out[:, k] = np.minimum.reduceat((hashes * a + b) >> np.uint64(32), starts) if len(starts) else 0
    return out


def _fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two 64-bit sums that tell sets apart; zero for empty sets."""
    both = np.zeros((2, len(hashes) + 1), np.uint64)
    np.cumsum(hashes, out=both[0, 1:])
    np.cumsum(mix(hashes ^ np.uint64(0x5DEECE66D)), out=both[1, 1:])
    return (both[:, offsets[1:]] - both[:, offsets[:-1]]).view(np.int64)


def _sketch(width: int):
    """Rows ``doc_id, n_shingles, set_a, set_b, bands`` of a batch of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, offsets in shingle_sets(batch.column("text"), width):
                size = np.diff(offsets)
                minima = signatures(hashes, offsets).reshape(-1, BANDS, ROWS_PER_BAND).astype(np.uint64)
                keys = window_hashes(np.moveaxis(minima, 2, 0), ROWS_PER_BAND)[0]
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                ends = np.cumsum(np.where(size > 0, BANDS, 0))
                set_a, set_b = _fingerprints(hashes, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(size)), pa.array(size), pa.array(set_a), pa.array(set_b),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(keys.ravel()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
                row += len(size)
    return run


def _packed_sets(width: int):
    """Rows ``node, shingles`` with each set as packed 64-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [hashes[a:b].tobytes() for hashes, offsets in shingle_sets(batch.column("text"), width)
                      for a, b in zip(offsets[:-1], offsets[1:])]
            columns = [batch.column(k) for k in ("node", "component", "block")] + [pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "component", "block", "shingles"])
    return run


def _confirmed_links(percent: int):
    """Links that span each group of alike sets among the rows of two blocks."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        nodes, side = rows["node"].to_numpy(), rows["block"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        offsets = np.cumsum([0, *map(len, sets)])
        sizes = np.diff(offsets)
        hashes = np.concatenate(sets)
        minima = signatures(hashes, offsets)
        _, terms = np.unique(hashes, return_inverse=True)
        share = percent / 100
        floor = share - _SCREEN_DEVIATIONS * np.sqrt(share * (1 - share) / minima.shape[1])
        marked = np.zeros(terms.max() + 1, bool)
        unseen = np.ones(len(nodes), bool)
        links = []
        for root in range(len(nodes)):
            if not unseen[root]:
                continue
            unseen[root] = False
            reached = [root]
            while reached:  # breadth first, so each set meets only sets without a group yet
                at = reached.pop()
                rest = np.flatnonzero(unseen & ((side != side[at]) | (key[1] == key[2])))
                rest = rest[(minima[rest] == minima[at]).mean(axis=1) >= floor] if len(rest) else rest
                if not len(rest):
                    continue
                own = terms[offsets[at]:offsets[at + 1]]
                marked[own] = True
                common = np.array([np.count_nonzero(marked[terms[offsets[x]:offsets[x + 1]]]) for x in rest])
                marked[own] = False
                alike = rest[100 * common >= percent * (sizes[rest] + sizes[at] - common)]
                unseen[alike] = False
                reached.extend(alike)
                links.extend((nodes[x], nodes[root]) for x in alike)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text`` of ``docs``. Returns a row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` that
    links reach, or its own) and ``kept`` (whether it is that document).

    Texts without words, null ones included, are linked with nothing. Rows
    that repeat a ``doc_id`` each get a row; a null ``doc_id`` is never kept
    nor linked, and has a null component.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = docs.mapInArrow(
        _sketch(width), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"))
    members = classes.select("node", F.explode("bands").alias("band"))
    least = members.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    nearby = connected_components(members.join(least, "band").select(F.col("node").alias("a"), F.col("least").alias("b")))
    links = _links_within(docs, nearby, width, percent)
    groups = connected_components(links).withColumnRenamed("component", "group")
    labels = classes.select("set_a", "set_b", "node").join(groups, "node", "left").select(
        "set_a", "set_b", F.coalesce("group", "node").alias("component_id"))
    found = usable.drop("bands").join(labels, ["set_a", "set_b"])
    rest = sketches.drop("bands").where("n_shingles = 0 OR doc_id IS NULL").withColumn("component_id", F.col("doc_id"))
    return found.unionByName(rest).select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def _links_within(docs: DataFrame, nearby: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links between the classes of each neighbourhood."""
    sizes = nearby.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = nearby.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    texts = docs.join(placed, docs["doc_id"] == placed["node"]).select("node", "component", "block", "blocks", "text")
    texts = texts.dropDuplicates(["node"])
    blocks = texts.select("node", "component", "block", "text").mapInArrow(
        _packed_sets(width), "node long, component long, block long, shingles binary").join(
            sizes, "component")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = blocks.select("*", other).select(
        "node", "component", "block", "shingles",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return pairs.groupBy("component", "low", "high").applyInPandas(_confirmed_links(percent), "a long, b long")
