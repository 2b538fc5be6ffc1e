"""Bit maps of fixed size that tell tasks what can be frequent.

A map has a bit for the hash of each frequent item. Whatever lacks its bit is not
frequent; a rare item that shares a bit with a frequent one passes as well, and
exact counts sort it out later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a map (16 MB), and of each part that Spark builds.
MAP_BITS, PART_BITS = 1 << 27, 1 << 15


def frequency_map(rows: DataFrame, hashed: Column) -> bytes:
    """The map of ``hashed``, a whole number that is not negative, over all rows."""
    bit = hashed % MAP_BITS
    parts = rows.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / PART_BITS).cast("long").alias("part")).agg(
        F.expr(f"bitmap_construct_agg(bit % {PART_BITS})").alias("bits"))
    whole = bytearray(MAP_BITS // 8)
    for part in parts.collect():
        start = part["part"] * PART_BITS // 8
        whole[start:start + PART_BITS // 8] = part["bits"]
    return bytes(whole)


def can_be_frequent(frequent: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit in a map, read as ``uint8``."""
    bit = hashed % MAP_BITS
    return (frequent[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
