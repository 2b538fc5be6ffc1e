"""Artist profiles and the merged catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from setlist.functions.text import normalize_key, strip_ws
from setlist.operators import enrich as E
from setlist.operators.joins import NOT_APPLICABLE, join_followers, join_tracks_awards
from setlist.plans.awards import clean_awards
from setlist.plans.tracks import CLEAN_COLUMNS, clean_tracks

ARTIST_LIMIT = 100
MERGED_COLUMNS = ["record_id", *CLEAN_COLUMNS, "title", "category", "is_nominated", "followers"]


def fetch_artist_profiles(track_responses: DataFrame, artist_responses: DataFrame,
                          artist_limit: int | None = ARTIST_LIMIT) -> DataFrame:
    """Profiles of the (capped) artist ids named in successful track answers."""
    ids = E.cap_ids(E.track_artist_ids(track_responses), artist_limit)
    return E.flatten_artist_profiles(artist_responses, ids)


def artist_followers(profiles: DataFrame) -> DataFrame:
    return profiles.select("artist_id", "artist_name", "followers")


def merge_catalog(tracks_clean: DataFrame, awards_clean: DataFrame, profiles: DataFrame,
                  matched_flag: str | None = None) -> DataFrame:
    """Tracks left-joined to awards by title and to followers by primary artist.

    ``tracks_clean`` and ``awards_clean`` carry their input ``row_ord``;
    ``record_id`` numbers the rows 0..n-1 by (track ordinal, award ordinal).
    """
    tracks = tracks_clean.withColumnRenamed("row_ord", "track_ord")
    awards = awards_clean.withColumnRenamed("row_ord", "award_ord")
    paired = join_tracks_awards(tracks, awards, "track_ord", "award_ord", matched_flag=matched_flag)
    extra = [matched_flag] if matched_flag else []
    return join_followers(paired, profiles).select(*MERGED_COLUMNS, *extra)


def merged_from_inputs(tracks: DataFrame, awards: DataFrame, vocab: DataFrame,
                       track_responses: DataFrame, artist_responses: DataFrame,
                       matched_flag: str | None = None, artist_limit: int | None = ARTIST_LIMIT) -> DataFrame:
    return merge_catalog(
        clean_tracks(tracks, vocab, keep_row_ord=True),
        clean_awards(awards, vocab, keep_row_ord=True),
        fetch_artist_profiles(track_responses, artist_responses, artist_limit),
        matched_flag=matched_flag,
    )


def _award_names(text: str):
    """The whole text and its parts between ``;`` or ``,``, normalised, without empty ones."""
    parts = F.concat(F.array(F.col(text)), F.split(text, "[;,]"))
    return F.array_remove(F.transform(parts, normalize_key), "")


def check_award_matches(tracks_clean: DataFrame, awards_clean: DataFrame) -> DataFrame:
    """Each pair of a track and an award that share a title, and whether they also share an artist.

    Both sides carry their input ``row_ord``. Covers and namesakes match by title alone.
    """
    tracks = tracks_clean.select("track_id", "artists", normalize_key("track_name").alias("title_key"))
    awards = awards_clean.select(F.col("row_ord").alias("award_row_ord"), F.col("artist").alias("award_artist"),
                                 normalize_key("nominee").alias("title_key"))
    return tracks.join(awards, "title_key").select(
        "track_id", "award_row_ord", "artists", "award_artist",
        F.coalesce(F.arrays_overlap(_award_names("artists"), _award_names("award_artist")), F.lit(False)).alias("artist_agrees"))


def award_outcome_by_genre(tracks_clean: DataFrame, awards_clean: DataFrame) -> DataFrame:
    """Per genre category, clean tracks whose title won an award or was only nominated, and their shares.

    Awards are reduced to one row per title before the join, so each track counts once.
    """
    titles = awards_clean.groupBy(normalize_key("nominee").alias("title_key")).agg(
        F.max(F.coalesce("is_nominated", F.lit(False))).alias("has_won"))
    outcome = tracks_clean.select("genre_category", normalize_key("track_name").alias("title_key")).join(titles, "title_key", "left")
    counts = outcome.groupBy("genre_category").agg(
        F.count("*").alias("tracks"), F.count_if("has_won").alias("won"), F.count_if(~F.col("has_won")).alias("nominated_only"))
    return counts.withColumns({f"{c}_pct": 100.0 * F.col(c) / F.col("tracks") for c in ("won", "nominated_only")})


def artist_directory(tracks_clean: DataFrame, awards_clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """All artists of the three sources with their tracks, award nominations and followers.

    Names are matched without case and padding. Each source gives rows with its own
    figures, and one grouping brings them together, so a name in only one stays.
    """
    names = F.transform(F.split("artists", ";"), strip_ws)
    keys = F.transform("names", normalize_key)
    # The first spelling of each name in a credit.
    credits = tracks_clean.select(names.alias("names"), "popularity").withColumn("keys", keys).select(
        "*", F.posexplode("keys").alias("place", "artist")).where(F.array_position("keys", F.col("artist")) == F.col("place") + 1)
    absent = F.lit(None)
    from_tracks = credits.select(
        "artist", F.element_at("names", F.col("place") + 1).alias("spelling"), "popularity", F.lit(0).alias("nominated"),
        F.lit(0).alias("won"), absent.cast("string").alias("artist_id"), absent.cast("long").alias("followers"))
    from_awards = awards_clean.distinct().select(
        normalize_key("artist").alias("artist"), strip_ws("artist").alias("spelling"), absent.cast("long").alias("popularity"),
        F.lit(1).alias("nominated"), F.coalesce(F.col("is_nominated").cast("int"), F.lit(0)).alias("won"),
        absent.cast("string").alias("artist_id"), absent.cast("long").alias("followers"))
    from_profiles = profiles.select(
        normalize_key("artist_name").alias("artist"), strip_ws("artist_name").alias("spelling"), absent.cast("long").alias("popularity"),
        F.lit(0).alias("nominated"), F.lit(0).alias("won"), "artist_id", "followers")
    return from_tracks.unionByName(from_awards).unionByName(from_profiles).where("artist <> ''").groupBy("artist").agg(
        F.min("spelling").alias("spelling"), F.count("popularity").alias("tracks"), F.avg("popularity").alias("mean_popularity"),
        F.sum("nominated").alias("nominations"), F.sum("won").alias("wins"), F.min_by("followers", "artist_id").alias("followers"))


def with_award_category(merged: DataFrame) -> DataFrame:
    """Merged rows whose category is a real award category (not the filler)."""
    return merged.where(F.col("category") != NOT_APPLICABLE)
