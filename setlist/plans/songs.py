"""Songs: their versions, their pages and better genre labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from setlist import vocab as V
from setlist.functions.text import normalize_key, strip_ws
from setlist.operators.groups import linked_items, shared_groups
from setlist.operators.joins import followers_by_name
from setlist.plans.network import credited_names
from setlist.session import new_run_dir

#: What follows a song's own title: a remark in brackets or after a dash.
VERSION_REMARK = r"(?s)(\(| - ).*"
OTHER = "Other"


def base_title(title: str) -> Column:
    """The normalised title without a remark about the version, or the whole title if nothing else is left."""
    base = strip_ws(F.regexp_replace(title, VERSION_REMARK, ""))
    return normalize_key(F.when(base == "", F.col(title)).otherwise(base))


def song_versions(tracks_clean: DataFrame) -> DataFrame:
    """``track_id, song_id, versions, main_track_id``: tracks of one base title that share artists, also through other tracks."""
    spark, folder = tracks_clean.sparkSession, new_run_dir(tracks_clean.sparkSession, "songs")
    tracks_clean.select("track_id", "popularity", "track_name", "artists").write.parquet(f"{folder}/tracks")
    tracks = spark.read.parquet(f"{folder}/tracks")
    names = F.array_distinct(F.transform(F.split("artists", ";"), normalize_key))
    credits = tracks.select("track_id", base_title("track_name").alias("title"), F.explode(names).alias("name")).where("name <> ''")
    songs = linked_items(shared_groups(credits, ["title", "name"]), "track_id", ["title", "name"])

    # Most tracks are the only version of their song and need no figures of others.
    linked = tracks.select("track_id", "popularity").join(songs.withColumnRenamed("least", "song_id"), "track_id")
    figures = linked.groupBy("song_id").agg(
        F.count("*").alias("versions"), F.min_by("track_id", F.struct(-F.col("popularity"), "track_id")).alias("main_track_id"))
    found = linked.select("track_id", "song_id").join(figures, "song_id")
    return tracks.select("track_id").join(found, "track_id", "left").select(
        "track_id", F.coalesce("song_id", "track_id").alias("song_id"), F.coalesce("versions", F.lit(1).cast("long")).alias("versions"),
        F.coalesce("main_track_id", "track_id").alias("main_track_id"))


def catalog_documents(tracks_clean: DataFrame, awards_clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """One record per track with its artists, their followers and the awards of its title nested inside.

    ``awards_clean`` carries its input ``row_ord``. Awards are gathered once per title, not per track.
    """
    followers = followers_by_name(profiles)
    credits = tracks_clean.select("track_id", F.posexplode(credited_names()).alias("place", "name"))
    artists = credits.join(followers, normalize_key("name") == F.col("_name_key"), "left").groupBy("track_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "name", "followers"))).alias("artists"))
    distinct = awards_clean.groupBy(*[c for c in awards_clean.columns if c != "row_ord"]).agg(F.min("row_ord").alias("row_ord"))
    awards = distinct.groupBy(normalize_key("nominee").alias("title_key")).agg(F.array_sort(F.collect_list(F.struct(
        "row_ord", F.col("year").cast("long").alias("year"), "category", "artist", F.col("is_nominated").alias("won")))).alias("awards"))

    def entries(column: str, *fields: str) -> Column:
        """The list without what it was sorted by; an empty one instead of null."""
        kept = F.transform(column, lambda entry: F.struct(*[entry[f].alias(f) for f in fields]))
        return F.coalesce(kept, F.array()).alias(column)

    return (tracks_clean.select("track_id", "track_name", "popularity", "genre_category").join(artists, "track_id", "left")
            .join(awards, normalize_key("track_name") == F.col("title_key"), "left")
            .select("track_id", "track_name", "popularity", "genre_category", entries("artists", "name", "followers"),
                    entries("awards", "year", "category", "artist", "won")))


def suggest_genre_category(tracks: DataFrame, tracks_clean: DataFrame, vocab: DataFrame) -> DataFrame:
    """A genre category for each clean track labelled ``Other``: ``track_id, suggested, source, votes, all_votes``.

    Other listings of the track decide; without any, the labelled tracks of its artists.
    These are counted per artist before they meet the tracks to label.
    """
    open_tracks = tracks_clean.where(F.col("genre_category") == OTHER)
    listed = tracks.select("track_id", F.col("track_genre").alias("term")).distinct().join(V.genre_map(vocab), "term").where(
        F.col("grp").isNotNull()).join(open_tracks.select("track_id"), "track_id").select(
        "track_id", F.lit("listings").alias("source"), F.col("grp").alias("category"), F.lit(1).cast("long").alias("n"))
    labelled = tracks_clean.where(F.col("genre_category") != OTHER).select(
        F.explode(credited_names()).alias("name"), F.col("genre_category").alias("category")).groupBy("name", "category").agg(
        F.count("*").alias("n"))
    by_artist = open_tracks.select("track_id", F.explode(credited_names()).alias("name")).join(labelled, "name").select(
        "track_id", F.lit("artists").alias("source"), "category", "n")
    votes = listed.unionByName(by_artist).groupBy("track_id", "source", "category").agg(F.sum("n").alias("n"))
    winners = votes.groupBy("track_id", "source").agg(
        F.min_by("category", F.struct(-F.col("n"), "category")).alias("suggested"), F.max("n").alias("votes"), F.sum("n").alias("all_votes"))
    chosen = winners.groupBy("track_id").agg(F.max_by(F.struct("suggested", "source", "votes", "all_votes"), "source").alias("best"))
    return open_tracks.select("track_id").join(chosen, "track_id", "left").select(
        "track_id", "best.suggested", "best.source", *[F.coalesce(f"best.{c}", F.lit(0)).cast("long").alias(c) for c in ("votes", "all_votes")])
