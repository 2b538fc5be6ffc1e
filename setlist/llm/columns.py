"""Carry columns through an operation that has names of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USED = ("doc_id", "text")


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``rest``, a structure of all other columns."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*USED, (F.struct(*others) if others else F.lit(None).cast("int")).alias("rest"))


def brought_back(columns: Sequence[str]) -> list[Column]:
    """The columns that ``set_aside`` was given, in their order."""
    return [F.col(c) if c in USED else F.col(f"rest.`{c}`").alias(c) for c in columns]
