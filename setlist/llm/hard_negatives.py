"""Hard negatives for contrastive training: near vectors of other labels.

Anchors and candidates are dealt into blocks, and every block of anchors meets
every block of candidates in a task of its own. A task passes on only the best
few rows for each anchor, which Spark then ranks over all blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setlist.llm.packed_products import packed_products
from setlist.session import new_run_dir

#: Rows of a block of anchors and of one of candidates, and anchors that are scored at once.
ANCHOR_BLOCK, CANDIDATE_BLOCK, SLICE = 8192, 8192, 256
#: Longer vectors could have products beyond 48 bits.
MAX_LENGTH = float(1 << 24)


def _matrix(table: pa.Table, scale: int) -> np.ndarray:
    """Scaled whole components of each row; short vectors end in zeros."""
    vectors = table.column("vector").combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    out = np.zeros((len(sizes), int(table.column("width")[0].as_py())), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _best(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of the ``most`` largest non-negative keys of each row."""
    if keys.shape[1] > most:
        keys = np.partition(keys, keys.shape[1] - most, axis=1)[:, -most:]
    rows, columns = np.nonzero(keys >= 0)
    return rows, keys[rows, columns]


def _scorer(pick: Callable, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score a block of anchors against one of candidates and keep what ``pick`` chooses.

    Scores and candidates are combined into keys that order by score, then by
    the smaller id. ``pick`` gets the keys of some anchors and yields, for each of
    its choices, the anchors' rows, the keys and further columns.
    """
    def score(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("id")
            ids, labels = candidates.column("id").to_numpy(), candidates.column("label").to_numpy()
            queries, others = _matrix(anchors, scale), _matrix(candidates, scale)
            backwards = np.arange(len(ids))[::-1]
            low = -int(MAX_LENGTH) ** 2
            for at in range(0, anchors.num_rows, SLICE):
                part = anchors.slice(at, SLICE)
                # Keys are scores above the least possible one, times the block's size, plus the place from the end.
                keys = (packed_products(queries[at:at + SLICE], others) - low) * CANDIDATE_BLOCK + backwards
                same = part.column("label").to_numpy()[:, None] == labels
                own = part.column("id").to_numpy()
                for rows, best, extra in pick(part, keys, same, own[:, None] == ids, low):
                    found.append(pa.table({"anchor_id": own[rows], **extra, "id": ids[len(ids) - 1 - best % CANDIDATE_BLOCK],
                                           "score": best // CANDIDATE_BLOCK + low}))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in pick.columns})
    return score


def _positives(most: int) -> Callable:
    def pick(part, keys, same, itself, low):
        rows, best = _best(np.where(same & ~itself, keys, -1), most)
        yield rows, best, {}
    pick.columns = ["anchor_id", "id", "score"]
    return pick


def _negatives(most: int, least_percent: int, most_percent: int) -> Callable:
    def pick(part, keys, same, itself, low):
        keys = np.where(same, -1, keys)
        positives = part.column("positives").combine_chunks()
        owner = np.repeat(np.arange(part.num_rows), np.diff(positives.offsets.to_numpy()))
        ids, scores = (positives.flatten().field(k).to_numpy() for k in ("id", "score"))
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        for k in range(place.max(initial=-1) + 1):
            own = np.flatnonzero(place == k)
            score = scores[own]
            # The least and the greatest whole score within the band, and from them the bounds of the keys.
            first = (-(-least_percent * score // 100) - low) * CANDIDATE_BLOCK
            last = (most_percent * score // 100 - low + 1) * CANDIDATE_BLOCK
            near = keys[owner[own]]
            rows, best = _best(np.where((near >= first[:, None]) & (near < last[:, None]), near, -1), most)
            yield owner[own][rows], best, {"positive_id": ids[own][rows], "positive_score": score[rows]}
    pick.columns = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    return pick


def _against_all(anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], pick: Callable, scale: int) -> DataFrame:
    """Let every block of anchors meet every block of candidates."""
    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy(
            F.col("a").cast("long").alias("a"), F.col("c").cast("long").alias("c"))
    left = dealt(anchors, "a", blocks[0], "c", blocks[1])
    right = dealt(vectors, "c", blocks[1], "a", blocks[0])
    return left.cogroup(right).applyInArrow(_scorer(pick, scale), ", ".join(f"{c} long" for c in pick.columns))


def _ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest others within a band of scores.

    Takes ``vec_id, embedding, label``; ``is_anchor`` marks the anchors among these
    rows. Components become ``floor(scale * x)``, and a row's score is its exact
    inner product with the anchor. Higher scores come first, then smaller ids.
    A positive's negatives have from ``least_percent`` to ``most_percent`` of its
    score and another label than the anchor.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows with a null id, label, vector or component take no
    part, nor do those with a component that isn't finite or a scaled length of
    2^24 or more. Of several rows with one id, the one with the least label, then
    the least vector, counts. Shorter vectors are taken to end in zeros. Other
    columns are ignored.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    usable = vectors.withColumn("anchor", is_anchor).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (length * scale < MAX_LENGTH - scale))
    usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), "anchor")).alias("row")
    ).select("id", "row.*").write.parquet(folder)
    counts = spark.read.parquet(folder).agg(F.count("*").alias("all"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    # Hashed blocks differ in size, so they are made small enough for their largest to fit.
    blocks = (1 + counts["anchors"] // (ANCHOR_BLOCK // 2), 1 + counts["all"] // (CANDIDATE_BLOCK // 2))

    def stored(rows: str) -> DataFrame:
        return spark.read.parquet(folder).where(rows).drop("anchor").withColumn("width", F.lit(counts["width"] or 0))

    nearest = _ranked(_against_all(stored("anchor"), stored("true"), blocks, _positives(positives), scale), ["anchor_id"], positives)
    chosen = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _against_all(stored("anchor").join(chosen, "id"), stored("true"), blocks, _negatives(negatives, least_percent, most_percent), scale)
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
