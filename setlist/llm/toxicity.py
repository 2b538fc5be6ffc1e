"""Toxicity from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Word pairs back off to words, words to their first letters, and these to counts
over both classes. As Kneser and Ney propose, the lower orders count in how many
contexts an expression occurs, here in how many different texts. Discounts are
as large as the counts' sampling error. What is discounted goes to the shared
backoff, which is equally likely in both classes, so that rare expressions and
chance don't tell them apart. What remains are log-ratios of few expressions,
a table that is joined to the expressions of each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm.frequency_map import can_be_frequent, frequency_map
from setlist.llm.textbytes import NOT_ALPHANUMERIC, RangeHash, slices, words
from setlist.session import new_run_dir

#: Stands before the first and after the last word of a text. Both numbers only have to differ from hashes.
EDGE, BEGINNING = 0x2545F4914F6CDD1D, 0x1B03738712FAD5C9
#: Kinds of expressions, and what turns their hashes into numbers that are not negative.
BEGINNINGS, WORDS, PAIRS = range(3)
MAX_HASH = (1 << 63) - 1
#: Bytes of a word that stand for it where it is rare.
STEM_BYTES = 5
#: The discount of a count: one, so many standard errors, and a share of what is expected. The share keeps
#: slight differences between common words out, however many texts show them.
DISCOUNT, ERRORS, SLIGHT = 1.0, 3.0, 0.5
#: Expressions in fewer texts are left to the backoff altogether.
MIN_TEXTS = 3
#: Texts of the shared backoff that are added to each count.
SHARED_TEXTS = 2.0
#: One labelled text in so many is held back from the counts, to fit the scale of the scores.
HELD_BACK = 5
#: Rows of up to three numbers that are sent to all executors. A larger table is joined by a shuffle.
MAX_BROADCAST_ROWS = 2_000_000


@dataclass
class ToxicityModel:
    """Log-ratios by word or pair, and how a text's mean ratio becomes a score."""

    ratios: DataFrame
    slope: float = 0.0
    offset: float = 0.0


def _expressions(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """The row of each word, and for words' beginnings, words and pairs the hashes of what is backed off to and of the last part.

    The edge that ends a text counts as its last word and also begins the next.
    """
    for row, data, offsets in slices(texts):
        starts, ends, first = words(data, offsets, NOT_ALPHANUMERIC)
        hashed = RangeHash(data, fold_case=True)
        word = np.insert(hashed(starts, ends), first, np.uint64(EDGE)).view(np.int64)
        stem = np.insert(hashed(starts, np.minimum(ends, starts + STEM_BYTES)), first, np.uint64(EDGE)).view(np.int64) ^ BEGINNING
        before, word, stem = word[:-1], word[1:], stem[1:]
        yield (np.repeat(row + np.arange(len(offsets) - 1), np.diff(first) + 1),
               [(np.zeros_like(stem), stem), (stem, word), (before, word)])


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal rows side by side, and where each run of them starts."""
    order = np.lexsort(columns)
    new = np.ones(len(order), bool)
    new[1:] = np.any([column[order[1:]] != column[order[:-1]] for column in columns], axis=0)
    return order, np.flatnonzero(new)


def _count_texts(kinds: tuple[int, ...], frequent: bytes | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The number of toxic and of all texts with each expression of some kinds, by runs of texts.

    With a map, only expressions of two frequent words are counted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent or b"", np.uint8)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for rows, orders in _expressions(batch.column("text")):
                for kind in kinds:
                    context, last = orders[kind]
                    own = rows
                    if frequent:
                        both = can_be_frequent(bits, context & MAX_HASH) & can_be_frequent(bits, last & MAX_HASH)
                        own, context, last = rows[both], context[both], last[both]
                    if not len(own):
                        continue
                    order, first = _runs(last, context, own)
                    once = order[first]
                    order, first = _runs(last[once], context[once])
                    found = once[order]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(first), kind, np.int32)), pa.array(context[found[first]]), pa.array(last[found[first]]),
                         pa.array(np.add.reduceat(toxic[own[found]].astype(np.int64), first)),
                         pa.array(np.diff(np.append(first, len(found))))], ["kind", "context", "last", "toxic", "texts"])
    return count


def _with_labels(labelled: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Leave out texts that have no label, as far as a map of the labelled ones tells."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = can_be_frequent(np.frombuffer(labelled, np.uint8), batch.column("hash").to_numpy() & MAX_HASH)
            yield batch.filter(pa.array(known))
    return keep


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each text has each expression, with the words of the whole text."""
    for batch in batches:
        for rows, ((_, stem), (_, word), (before, _)) in _expressions(batch.column("text")):
            length = np.bincount(rows)
            for keys in (stem, word, _pair_key(before, word)):
                order, first = _runs(keys, rows)
                own = rows[order[first]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(own)), batch.column("hash").take(pa.array(own)),
                     pa.array(keys[order[first]]), pa.array(np.diff(np.append(first, len(order)))), pa.array(length[own])],
                    ["doc_id", "hash", "key", "n", "words"])


def _pair_key(before, word):
    """One number for a pair, of columns or of arrays."""
    return before.bitwiseXOR(F.shiftleft(word, 1)) if isinstance(before, Column) else before ^ (word << 1)


def _log_ratio(backoff: Column, prior: float) -> Column:
    """How much likelier an expression is among toxic texts, from its counts and the log-ratio that it backs off to.

    ``prior`` is the log-odds of toxic texts. The difference between the toxic count and the one that the backoff
    expects is discounted; an expression whose difference is all discounted has the backoff's ratio.
    """
    share = 1 / (1 + F.exp(-(backoff + prior)))
    expected = F.col("texts") * share
    beyond = F.abs(F.col("toxic") - expected) - ERRORS * F.sqrt(expected * (1 - share)) - SLIGHT * expected - DISCOUNT
    smoothed = (expected + F.signum(F.col("toxic") - expected) * beyond + SHARED_TEXTS * share) / (F.col("texts") + SHARED_TEXTS)
    return F.when(beyond > 0, F.log(smoothed / (1 - smoothed)) - prior).otherwise(backoff)


def _log_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """``key, ratio`` of each expression that differs from its backoff, from the counts in the folder."""
    def counts(kind: int) -> DataFrame:
        return spark.read.parquet(f"{folder}/counts").where(F.col("kind") == kind)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Read back from files, a table has a known size, and Spark broadcasts it only if it is small."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    total = counts(WORDS).where(F.col("last") == EDGE).agg(F.sum("toxic"), F.sum("texts")).first()
    toxic, texts = (value or 0 for value in total)
    if not 0 < toxic < texts:
        return spark.createDataFrame([(EDGE, 0.0)], "key long, ratio double")
    prior = float(np.log(toxic / (texts - toxic)))

    def known(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0.0))

    stems = stored(counts(BEGINNINGS).select(F.col("last").alias("stem"), _log_ratio(F.lit(0.0), prior).alias("ratio")).where("ratio <> 0"), "stems")
    words = stored(
        counts(WORDS).join(stems, F.col("context") == F.col("stem"), "left").select(
            F.col("last").alias("word"), known("ratio").alias("backoff"), _log_ratio(known("ratio"), prior).alias("ratio"))
        .where("ratio <> 0 OR backoff <> 0"), "words")
    before, word = (words.select(F.col("word").alias(name), F.col("ratio").alias(f"{name}_ratio")) for name in ("context", "last"))
    both = known("context_ratio") + known("last_ratio")
    pairs = counts(PAIRS).join(before, "context", "left").join(word, "last", "left").select(
        _pair_key(F.col("context"), F.col("last")).alias("key"), (_log_ratio(both, prior) - both).alias("ratio"))
    return (stems.select(F.col("stem").alias("key"), "ratio")
            .unionByName(words.select(F.col("word").alias("key"), (F.col("ratio") - F.col("backoff")).alias("ratio")))
            .unionByName(pairs).where(F.col("key") != EDGE).where("ratio <> 0")
            .unionByName(spark.createDataFrame([(EDGE, 0.0)], "key long, ratio double")))


def _sent_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def _mean_ratios(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """``doc_id, hash, texts, ratio``: the log-ratio by word of each text, and how many rows repeat it."""
    keys = docs.select("doc_id", F.xxhash64("text").alias("hash"), "text").mapInArrow(
        _count_keys, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, hash long, key long, n long, words long")
    # Every text has the edge, so none is lost in the join.
    texts = F.sum(F.when(F.col("key") == EDGE, F.col("n")))
    return keys.join(_sent_if_small(ratios), "key").groupBy("doc_id", "hash").agg(
        texts.alias("texts"), (F.sum(F.col("ratio") * F.col("n")) / (texts * F.max("words"))).alias("ratio"))


def _fit_scale(ratios: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small pull towards a flat one."""
    spread = float(ratios.std()) or 1.0
    inputs = np.stack([ratios / spread, np.ones(len(ratios))], axis=1)
    weights, pull = np.zeros(2), np.diag([0.1, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ weights))
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + pull, inputs.T @ (toxic - p) - pull @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0] / spread), float(weights[1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, calibration: int = 5000) -> ToxicityModel:
    """Learn from all ``doc_id, text`` that have a label in ``doc_id, toxic``. Copies under other ids count once.

    A fifth of the texts is kept out of the counts. At most ``calibration`` of them,
    those with the least hashes, fit the scale of the scores. Rows with a null id, text
    or label are left out. Without texts of both labels all scores are equal.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "toxicity")
    usable = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("hash"), "text")
    # Texts are chosen by their hashes; then only chosen ones are shuffled, to meet their labels.
    (usable.select("doc_id", "hash").join(labels.where(F.col("toxic").isNotNull()), "doc_id")
     .groupBy("hash", F.col("toxic").cast("int").alias("toxic")).agg(F.min("doc_id").alias("doc_id")).write.parquet(f"{folder}/chosen"))
    chosen = spark.read.parquet(f"{folder}/chosen")
    labelled = frequency_map(chosen, F.col("hash").bitwiseAND(F.lit(MAX_HASH)))
    usable.mapInArrow(_with_labels(labelled), usable.schema).join(_sent_if_small(chosen), ["doc_id", "hash"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    held_back = F.pmod("hash", F.lit(HELD_BACK)) == 0
    counted = texts.where(~held_back).select("text", "toxic")

    def counts(count: Callable) -> DataFrame:
        found = counted.mapInArrow(count, "kind int, context long, last long, toxic long, texts long")
        return found.groupBy("kind", "context", "last").agg(
            F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).where(F.col("texts") >= MIN_TEXTS)

    counts(_count_texts((BEGINNINGS, WORDS))).write.parquet(f"{folder}/counts/part=1")
    words = spark.read.parquet(f"{folder}/counts/part=1").where(F.col("kind") == WORDS)
    frequent = frequency_map(words, F.col("last").bitwiseAND(F.lit(MAX_HASH)))
    counts(_count_texts((PAIRS,), frequent)).write.parquet(f"{folder}/counts/part=2")
    _log_ratios(spark, folder).write.parquet(f"{folder}/ratios")
    model = ToxicityModel(spark.read.parquet(f"{folder}/ratios"))

    sample = texts.where(held_back).orderBy("hash", "toxic").limit(calibration)
    rated = _mean_ratios(sample, model.ratios).join(sample.select("doc_id", "toxic"), "doc_id").select("ratio", "toxic").toPandas()
    if rated["toxic"].nunique() == 2:
        model.slope, model.offset = _fit_scale(rated["ratio"].to_numpy(), rated["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, toxicity`` for each row of ``doc_id, text``, from 0 to 1.

    Every word of a text counts, and the mean over its words decides, so length
    doesn't. Words are runs of letters and digits, with A-Z as a-z. Null and empty
    texts have a ratio of 0. Repeated rows each come back; other columns don't.
    """
    rated = _mean_ratios(docs, model.ratios).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("texts"))))
    return rated.select("doc_id", (1 / (1 + F.exp(-(model.slope * F.col("ratio") + model.offset)))).alias("toxicity"))
