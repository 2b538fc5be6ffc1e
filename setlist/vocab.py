"""The lookup lists of the ``vocab`` table.

``vocab`` holds the rows of several lists (genres with their category, credit
role words, classical categories, the four general-field categories and CSV
null tokens). Lists that become regular expressions or ``isin`` literals are
fetched to the driver, each for itself; genres are joined and never fetched.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, functions as F

GENRE = "genre"
ROLE = "role"
CLASSICAL = "classical"
BIG_FOUR = "big_four"
NULL_TOKEN = "null_token"


def kind_rows(vocab: DataFrame, kind: str) -> DataFrame:
    """Rows of one kind, as ``(pos, term, grp)``."""
    return vocab.where(F.col("kind") == kind).select("pos", "term", "grp")


_LISTS: "weakref.WeakKeyDictionary[DataFrame, dict[str, list[str]]]" = weakref.WeakKeyDictionary()


def terms(vocab: DataFrame, kind: str) -> list[str]:
    """Terms of one kind in ``pos`` order, remembered per frame."""
    lists = _LISTS.setdefault(vocab, {})
    if kind not in lists:
        lists[kind] = [r["term"] for r in kind_rows(vocab, kind).orderBy("pos").collect()]
    return list(lists[kind])


def genre_map(vocab: DataFrame) -> DataFrame:
    """``(term, grp)`` with one row per genre term; the lowest ``pos`` wins."""
    return (
        kind_rows(vocab, GENRE)
        .groupBy("term")
        .agg(F.min_by("grp", "pos").alias("grp"))
    )


def big_four(vocab: DataFrame) -> DataFrame:
    """``(category, pos)`` of the four general-field categories."""
    return kind_rows(vocab, BIG_FOUR).select(F.col("term").alias("category"), "pos")
