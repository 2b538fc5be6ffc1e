"""The catalogue's two left joins.

Neither join is hinted: Catalyst and adaptive execution broadcast a side
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and fall back to a sort-merge join otherwise, with skewed partitions split
at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from setlist.functions.text import normalize_key, primary_artist_key
from setlist.operators.cleaning import fill_defaults
from setlist.operators.dedup import prefix_offsets

NOT_APPLICABLE = "No Aplicable"


AWARD_COLUMNS = ("title", "category", "is_nominated")


def join_tracks_awards(tracks: DataFrame, awards: DataFrame, track_order: str | None = None,
                       award_order: str | None = None, id_name: str = "record_id",
                       matched_flag: str | None = None) -> DataFrame:
    """Left-join tracks to awards on normalised title = normalised nominee.

    One row per matching (track, award) pair, plus one row per track with no
    match; null keys never match. Unmatched award fields get defaults.

    With ``track_order`` and ``award_order`` (unique ordinals of each side)
    the rows also get a gap-free ``id_name`` following (track ordinal,
    award ordinal). A track's rows are contiguous, so a row's id is the
    number of rows of earlier tracks plus the award's rank among the awards
    sharing its title key; both are prefix sums over unique ordinals and no
    step ever sorts the joined rows or a whole group of one title.
    """
    left = tracks.withColumn("_title_key", normalize_key("track_name"))
    right = awards.withColumn("_nominee_key", normalize_key("nominee")).where(
        F.col("_nominee_key").isNotNull()
    )
    numbered = track_order is not None and award_order is not None
    if numbered:
        right = prefix_offsets(right, award_order, partition=["_nominee_key"], name="_award_rank")
        per_title = right.groupBy("_nominee_key").agg(F.count(F.lit(1)).alias("_matches"))
        left = left.join(per_title, left["_title_key"] == per_title["_nominee_key"], "left").drop(
            "_nominee_key"
        ).withColumn("_rows", F.greatest(F.coalesce(F.col("_matches"), F.lit(0)), F.lit(1)))
        left = prefix_offsets(left, track_order, size="_rows", name="_track_start").drop(
            "_matches", "_rows"
        )
    extra = ["_award_rank"] if numbered else []
    right = right.select("_nominee_key", *AWARD_COLUMNS, *extra)
    joined = left.join(right, left["_title_key"] == right["_nominee_key"], "left")
    if matched_flag:
        joined = joined.withColumn(matched_flag, F.col("_nominee_key").isNotNull())
    if numbered:
        joined = joined.withColumn(
            id_name, F.col("_track_start") + F.coalesce(F.col("_award_rank"), F.lit(0))
        ).drop("_track_start", "_award_rank")
    joined = joined.drop("_title_key", "_nominee_key")
    return fill_defaults(
        joined, {"title": NOT_APPLICABLE, "category": NOT_APPLICABLE, "is_nominated": False}
    )


def followers_by_name(profiles: DataFrame) -> DataFrame:
    """``(_name_key, followers)``: per normalised name, the smallest artist id decides."""
    keyed = profiles.select(
        normalize_key("artist_name").alias("_name_key"), "artist_id", "followers"
    ).where(F.col("_name_key").isNotNull())
    return keyed.groupBy("_name_key").agg(
        F.min(F.struct("artist_id", "followers"))["followers"].alias("followers")
    )


def join_followers(df: DataFrame, profiles: DataFrame, artists_column: str = "artists", sep: str = ",") -> DataFrame:
    """Add ``followers`` by primary artist (text before ``sep``); 0 when unmatched."""
    keyed = df.withColumn("_artist_key", primary_artist_key(artists_column, sep))
    lookup = followers_by_name(profiles)
    joined = keyed.join(lookup, keyed["_artist_key"] == lookup["_name_key"], "left")
    return joined.drop("_artist_key", "_name_key").withColumn(
        "followers", F.coalesce(F.col("followers"), F.lit(0)).cast("bigint")
    )
