"""Deduplication keyed by an explicit input ordinal, and gap-free record ids.

"First" always means the lowest ordinal (``row_ord``), never whatever row a
shuffle happens to deliver first. Survivors are picked with grouped
``min``/``max_by`` over a struct, which Spark combines map-side before the
shuffle, so a key holding a large share of the rows collapses to one row
per task instead of landing whole on a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

def _unpack(agg: DataFrame, keys: Sequence[str], packed: str, columns: Sequence[str]) -> DataFrame:
    rest = [c for c in columns if c not in keys]
    return agg.select(*keys, *[F.col(packed)[c].alias(c) for c in rest]).select(*columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = "row_ord") -> DataFrame:
    """Keep, per ``keys``, the row with the lowest ``order`` (which must be unique)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    agg = df.groupBy(*keys).agg(F.min(F.struct(order, *rest)).alias("_first"))
    return _unpack(agg, keys, "_first", df.columns)


def best_per_key(
    df: DataFrame, keys: Sequence[str], score: str, order: str = "row_ord"
) -> DataFrame:
    """Keep, per ``keys``, the row with the highest ``score``; ties to the lowest ``order``."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(F.col(score), -F.col(order))).alias("_best")
    )
    return _unpack(agg, keys, "_best", df.columns)


def dedup_exact(df: DataFrame, columns: Sequence[str] | None = None, order: str | None = None) -> DataFrame:
    """One row per group of rows equal in ``columns`` (nulls equal nulls).

    With ``order`` the survivor keeps its lowest ordinal; without it the
    result is a plain ``distinct`` of ``columns``.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c != order]
    if order is None:
        return df.select(*columns).distinct()
    agg = df.groupBy(*columns).agg(F.min(order).alias(order))
    return agg.select(*[c for c in df.columns if c in columns or c == order])


def duplicate_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: rows beyond the first per group of ``columns`` (nulls equal)."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def prefix_offsets(
    df: DataFrame,
    order: str,
    size: str | None = None,
    partition: Sequence[str] = (),
    name: str = "_start",
    width: int = 1 << 16,
) -> DataFrame:
    """Add ``name``: the sum of ``size`` (1 per row when None) over the rows
    that come before each row in ``order`` within ``partition``.

    ``order`` is a non-null integer ordinal, unique within ``partition``. A
    running sum over a whole partition would put every row of a large
    partition into one task; instead rows are cut into ``width``-wide
    ordinal ranges, the small table of per-range sums is prefix-summed, and
    the running sum is finished inside each range, so no task sorts more
    than ``width`` rows of one partition.
    """
    step = F.lit(1).cast("bigint") if size is None else F.col(size).cast("bigint")
    extra = {"_range": F.floor(F.col(order) / F.lit(width)), "_step": step}
    # The partition columns travel as one struct key: struct join keys match
    # null fields, so rows of a null partition key are numbered, not dropped.
    part = ["_part"] if partition else []
    if partition:
        extra["_part"] = F.struct(*partition)
    tagged = df.withColumns(extra)
    ranges = tagged.groupBy(*part, "_range").agg(F.sum("_step").alias("_range_sum"))
    earlier_ranges = Window.partitionBy(*part).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranges = ranges.select(
        *part, "_range",
        F.coalesce(F.sum("_range_sum").over(earlier_ranges), F.lit(0)).alias("_range_start"),
    )
    earlier_rows = Window.partitionBy(*part, "_range").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = tagged.join(ranges, [*part, "_range"]).withColumn(
        name,
        (F.col("_range_start") + F.coalesce(F.sum("_step").over(earlier_rows), F.lit(0))).cast("bigint"),
    )
    return out.select(*df.columns, name)


def assign_record_id(df: DataFrame, order: str, name: str = "record_id") -> DataFrame:
    """Prepend a gap-free, 0-based id following the unique ordinal ``order``."""
    numbered = prefix_offsets(df, order, name=name)
    return numbered.select(name, *df.columns)
