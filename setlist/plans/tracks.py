"""Track catalogue cleaning and the analysis view.

``clean_tracks`` needs only two shuffles: keeping the first row per track id
already removes exact repeats (the first row of an id is also the first of
its copies), and keeping the most popular row per (title, artists) pair,
ties to the lowest ordinal, already keeps the first row of every
(title, artists, danceability, energy, explicit, popularity, genre) group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from setlist import vocab as V
from setlist.functions import features as X
from setlist.functions.text import is_missing
from setlist.operators.cleaning import drop_rows_any_null, is_floating, require_columns
from setlist.operators.dedup import best_per_key, first_per_key
from setlist.schemas import TRACK_DATA_COLUMNS

CORE_ATTRIBUTES = ["track_name", "artists", "danceability", "energy", "explicit", "popularity", "track_genre"]
CLEAN_COLUMNS = [
    "track_id", "artists", "album_name", "track_name", "popularity", "explicit", "danceability",
    "energy", "genre_category", "duration_minutes", "duration_label", "popularity_tier",
    "inferred_mood", "likely_live",
]


def complete_tracks(tracks: DataFrame) -> DataFrame:
    """Rows with no null, nor NaN, in any data column (``row_ord`` aside)."""
    require_columns(tracks, ["row_ord", *TRACK_DATA_COLUMNS])
    return drop_rows_any_null(tracks, TRACK_DATA_COLUMNS)


def unique_track_ids(complete: DataFrame) -> DataFrame:
    """First complete row per ``track_id`` (a multi-genre track keeps its first genre)."""
    return first_per_key(complete, ["track_id"])


def most_popular_versions(df: DataFrame) -> DataFrame:
    """Most popular row per exact ``(track_name, artists)``, ties to the lowest ordinal."""
    return best_per_key(df, ["track_name", "artists"], "popularity")


def with_genre_category(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``genre_category``: exact, case-sensitive genre lookup, else ``Other``.

    A listed genre without a category keeps the null.
    """
    genres = V.genre_map(vocab)
    joined = df.join(genres, df["track_genre"] == genres["term"], "left")
    return joined.withColumn("genre_category", F.when(F.col("term").isNull(), F.lit("Other")).otherwise(F.col("grp"))).drop(
        "term", "grp"
    )


def derive_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "duration_minutes": X.duration_minutes("duration_ms"),
        "duration_label": X.duration_label("duration_ms"),
        "popularity_tier": X.popularity_tier("popularity"),
        "inferred_mood": X.inferred_mood("valence"),
        "likely_live": X.likely_live("liveness"),
    })


def clean_from_unique_ids(unique_ids: DataFrame, vocab: DataFrame, keep_row_ord: bool = False) -> DataFrame:
    """The clean tracks from the first complete row of each track id."""
    out = derive_features(with_genre_category(most_popular_versions(unique_ids), vocab))
    return out.select(*(["row_ord"] if keep_row_ord else []), *CLEAN_COLUMNS)


# Inputs of the clean columns and labels; the other audio columns only take
# part in the completeness check, so they are dropped before either shuffle.
CLEAN_INPUTS = [
    "row_ord", "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms",
    "explicit", "danceability", "energy", "liveness", "valence", "track_genre",
]


def clean_tracks(tracks: DataFrame, vocab: DataFrame, keep_row_ord: bool = False) -> DataFrame:
    """Complete rows, one per track id and per title-artist pair, with labels.

    Survivors are decided by ``row_ord`` and ``popularity`` alone, so the
    columns the result does not use are projected away first and never
    shuffled.
    """
    needed = complete_tracks(tracks).select(*CLEAN_INPUTS)
    return clean_from_unique_ids(unique_track_ids(needed), vocab, keep_row_ord)


def dropped_tracks(tracks: DataFrame) -> DataFrame:
    """``row_ord, track_id, reason, missing_columns, preferred_row_ord`` for each row that ``clean_tracks`` leaves out.

    ``incomplete`` rows lack a value, ``repeated_id`` rows follow a complete row of
    their id, and ``other_version`` rows lost to another row of the same title and
    artists. The preferred row of a repeated id may be such a version itself.
    """
    missing = [F.when(is_missing(c, is_floating(tracks, c)), F.lit(c)) for c in TRACK_DATA_COLUMNS]
    incomplete = tracks.select("row_ord", "track_id", F.lit("incomplete").alias("reason"), F.concat_ws(",", *missing).alias("missing_columns"),
                               F.lit(None).cast("long").alias("preferred_row_ord")).where("missing_columns <> ''")
    needed = complete_tracks(tracks).select("row_ord", "track_id", "track_name", "artists", "popularity")
    first = needed.groupBy("track_id").agg(F.min("row_ord").alias("preferred_row_ord"))
    versions = unique_track_ids(needed)
    best = most_popular_versions(versions).select("track_name", "artists", F.col("row_ord").alias("preferred_row_ord"))

    def losers(rows: DataFrame, reason: str) -> DataFrame:
        return rows.where("row_ord <> preferred_row_ord").select(
            "row_ord", "track_id", F.lit(reason).alias("reason"), F.lit(None).cast("string").alias("missing_columns"), "preferred_row_ord")

    return (incomplete.unionByName(losers(needed.join(first, "track_id"), "repeated_id"))
            .unionByName(losers(versions.join(best, ["track_name", "artists"]), "other_version")))


def clean_features(tracks: DataFrame, features: list[str]) -> DataFrame:
    """``row_ord, track_id`` and raw features of the rows that ``clean_tracks`` keeps."""
    deciding = ["row_ord", "track_id", "track_name", "artists", "popularity"]
    needed = complete_tracks(tracks).select(*deciding, *[c for c in features if c not in deciding])
    return most_popular_versions(unique_track_ids(needed)).select("row_ord", "track_id", *features)


def distinct_complete_tracks(tracks: DataFrame) -> DataFrame:
    """Complete rows with exact repeats (all data columns) removed."""
    return complete_tracks(tracks).select(*TRACK_DATA_COLUMNS).distinct()


def prepare_tracks_for_analysis(tracks: DataFrame) -> DataFrame:
    """Complete, exactly-deduplicated rows with ``duration_sec``; repeated ids stay."""
    return distinct_complete_tracks(tracks).withColumn("duration_sec", X.duration_sec("duration_ms"))


def unique_core_attributes(df: DataFrame) -> DataFrame:
    """First row per core attribute group (title, artists, features, genre)."""
    return first_per_key(df, CORE_ATTRIBUTES)
