"""Award table cleaning: artist recovery and the analysis view."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from setlist import vocab as V
from setlist.functions.credits import fill_new_artist, resolve_artist
from setlist.functions.text import strip_ws
from setlist.operators.cleaning import drop_uncredited, require_columns
from setlist.schemas import AWARD_DATA_COLUMNS

VARIOUS_ARTISTS = "(Various Artists)"
VARIOUS_ARTISTS_CLEAN = "Various Artists"
ANALYSIS_COLUMNS = ["year", "category", "nominee", "artist", "winner"]


def with_nominee(awards: DataFrame) -> DataFrame:
    return awards.where(F.col("nominee").isNotNull())


def credited_awards(awards: DataFrame, vocab: DataFrame) -> DataFrame:
    """Rows with a nominee, minus uncredited rows of the classical categories."""
    require_columns(awards, ["row_ord", *AWARD_DATA_COLUMNS])
    return drop_uncredited(with_nominee(awards), V.terms(vocab, V.CLASSICAL))


def resolve_award_artist(awards: DataFrame, vocab: DataFrame) -> DataFrame:
    """All columns of the credited rows, with ``artist`` recovered from the credits."""
    return with_resolved_artist(credited_awards(awards, vocab), vocab)


def with_resolved_artist(credited: DataFrame, vocab: DataFrame) -> DataFrame:
    return credited.withColumn("artist", resolve_artist(V.terms(vocab, V.ROLE)))


def clean_awards(awards: DataFrame, vocab: DataFrame, keep_row_ord: bool = False) -> DataFrame:
    """Rows with a recoverable artist, in six columns; nothing is deduplicated."""
    return finish_awards(resolve_award_artist(awards, vocab), keep_row_ord)


def finish_awards(resolved: DataFrame, keep_row_ord: bool = False) -> DataFrame:
    """Keep rows whose artist was recovered; six columns, compilations renamed."""
    resolved = resolved.where(F.col("artist").isNotNull())
    artist = F.when(F.col("artist") == VARIOUS_ARTISTS, F.lit(VARIOUS_ARTISTS_CLEAN)).otherwise(
        F.col("artist")
    )
    return resolved.select(
        *(["row_ord"] if keep_row_ord else []),
        "year", "title", "category", "nominee", artist.alias("artist"),
        F.col("winner").alias("is_nominated"),
    )


def new_artists_filled(awards: DataFrame) -> DataFrame:
    """Rows with a nominee; a missing artist of Best New Artist becomes the nominee."""
    return with_nominee(awards).withColumn("artist", fill_new_artist())


def prepare_awards_for_analysis(awards: DataFrame) -> DataFrame:
    """Exact repeats removed on five columns, then text stripped."""
    distinct = new_artists_filled(awards).select(*ANALYSIS_COLUMNS).distinct()
    return distinct.withColumns({c: strip_ws(c) for c in ("category", "nominee", "artist")}).select(
        *ANALYSIS_COLUMNS
    )
