"""Shards of near equal bytes by sampled splitters.

Records are ordered by a key that keeps equal texts side by side. A sample
drawn in proportion to size yields quantile boundaries, which cut the order
into many small ranges; texts longer than a range get one of their own, and ranges
that turn out overfull are sampled again and cut further. The exact bytes and rows of every range then place each record,
so that tasks only ever sort one range and the driver sees range totals alone.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlist.session import shared_dir

#: Rows that one range should hold; the number of ranges follows the input.
ROWS_PER_RANGE = 500_000
LEAST_RANGES = 64
#: Sampled keys for each wanted range.
_SAMPLES = 40
#: A range is overfull beyond this many times its fair share of the bytes.
_OVERFULL = 3
#: Equal texts share a shard unless they fill more than this part of one.
_GROUP_SHARE = 0.01
_LOW_BITS = 32


def _records(docs: DataFrame) -> DataFrame:
    """Size, checksum and order key of each row; texts stay behind.

    The high half of the key comes from the text and the low half from the id,
    so a group of equal texts is one stretch of the order that can still be cut.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    high = F.shiftleft(F.shiftright(F.xxhash64(text), _LOW_BITS), _LOW_BITS)
    low = F.xxhash64(F.lit(7), "doc_id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), high.bitwiseOR(low).alias("key"))


def _sampled_keys(records: DataFrame, bytes_per_sample: float, salt: int) -> np.ndarray:
    """Keys drawn with a chance in proportion to size, the same ones on every run."""
    draw = F.pmod(F.xxhash64(F.lit(salt), "key", "size"), F.lit(1 << 30)) / float(1 << 30)
    rows = records.where(draw * bytes_per_sample < F.col("size")).select("key").toPandas()
    return np.sort(rows["key"].to_numpy(np.int64))


def _splitters(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Quantiles of sampled keys, moved to the start of a text's stretch.

    A boundary stays within the stretch if another one fell into it as well:
    then the text is so common that it has to be cut.
    """
    if not len(keys):
        return keys
    chosen = keys[np.linspace(0, len(keys) - 1, ranges + 1).astype(int)[1:-1]]
    starts = (chosen >> _LOW_BITS) << _LOW_BITS
    found, counts = np.unique(starts, return_counts=True)
    common = np.isin(starts, found[counts > 1])
    return np.unique(np.concatenate([starts, chosen[common]]))


def _around_long(records: DataFrame, fair: float) -> np.ndarray:
    """Where the stretches of texts above a fair share begin and end; there are fewer of them than ranges."""
    start = F.shiftleft(F.shiftright("key", _LOW_BITS), _LOW_BITS)
    starts = records.where(F.col("size") > fair).select(start.alias("key")).distinct().toPandas()["key"].to_numpy(np.int64)
    last = np.iinfo(np.int64).max - (1 << _LOW_BITS)
    return np.union1d(starts, starts[starts <= last] + (1 << _LOW_BITS))


def _ranged(records: DataFrame, splitters: np.ndarray) -> DataFrame:
    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), "right").astype(np.int32))

    return records.withColumn("range", range_of("key"))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal out ``docs`` so that the bytes of the shards are nearly equal.

    Takes ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``,
    ``size`` (UTF-8 bytes plus 1; a null text has none), ``text_crc32``,
    ``shard`` from 0 and ``slot``, the row's gapless place in its shard.

    Shards differ by no more than two texts or one group of equal texts, where
    groups above a hundredth of a shard are cut. Repeated rows each get a slot,
    null ids are ordinary ones, and an empty input gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    records = _records(docs).checkpoint()
    total, rows = records.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(LEAST_RANGES, rows // ROWS_PER_RANGE)
    fair = max(1, total) / ranges
    splitters = np.union1d(_splitters(_sampled_keys(records, fair / _SAMPLES, 0), ranges), _around_long(records, fair))
    for salt in count(1):
        ranged = _ranged(records, splitters)
        totals = ranged.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"),
            (F.min("key") < F.max("key")).alias("divisible")).toPandas().sort_values("range")
        overfull = totals[(totals["bytes"] > _OVERFULL * fair) & totals["divisible"]]
        if overfull.empty:
            break
        inside = ranged.where(F.col("range").isin([int(x) for x in overfull["range"]]))
        keys = _sampled_keys(inside, fair / _SAMPLES, salt)
        finer = np.union1d(splitters, keys[_SAMPLES // 2::_SAMPLES])
        if len(finer) == len(splitters):
            break  # the totals belong to these splitters
        splitters = finer
    before = pd.DataFrame({"range": totals["range"], "bytes_before": totals["bytes"].cumsum() - totals["bytes"],
                           "rows_before": totals["rows"].cumsum() - totals["rows"]})
    offsets = spark.createDataFrame(before, "range int, bytes_before long, rows_before long")

    order = Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32", "size")
    same_text = Window.partitionBy("range", F.shiftright("key", _LOW_BITS))
    earlier = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = (_ranged(records, splitters).join(F.broadcast(offsets), "range")
              .withColumn("place", F.row_number().over(order) - 1 + F.col("rows_before"))
              .withColumn("start", earlier + F.col("bytes_before"))
              .withColumn("group_start", F.min("start").over(same_text))
              .withColumn("group_size", F.sum("size").over(same_text)))
    whole = F.col("group_size") <= _GROUP_SHARE * total / shards
    at = F.when(whole, F.col("group_start")).otherwise(F.col("start"))
    placed = placed.withColumn("shard", F.floor(at * shards / F.lit(max(1, total))).cast("int"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
