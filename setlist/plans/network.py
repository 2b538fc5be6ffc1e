"""The network of artists who are credited together."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from setlist.functions.text import strip_ws
from setlist.session import new_run_dir, shared_dir

#: Share of an artist's influence that comes from partners.
DAMPING = 0.85
#: Rounds between two looks at the change, and the greatest relative change of a round that ends the search.
ROUNDS, SETTLED = 5, 5e-5


def credited_names(artists: str = "artists"):
    """The different names of a credit, split at ``;`` and stripped."""
    return F.array_remove(F.array_distinct(F.transform(F.split(artists, ";"), strip_ws)), "")


def collaborations(tracks: DataFrame) -> DataFrame:
    """``artist_a, artist_b, tracks`` for each pair credited together, the smaller name first.

    Each name of a credit meets the later ones in a row of its own. These rows are
    spread before they are unfolded, so that a credit of many names is no one task's work.
    """
    names = tracks.select(F.array_sort(credited_names()).alias("names")).where(F.size("names") > 1)
    first = names.select("names", F.posexplode("names").alias("at", "artist_a")).where(F.col("at") + 1 < F.size("names"))
    later = first.select("artist_a", F.expr("slice(names, at + 2, size(names))").alias("later")).repartition("artist_a", F.size("later"))
    return later.select("artist_a", F.explode("later").alias("artist_b")).groupBy("artist_a", "artist_b").agg(
        F.count("*").alias("tracks"))


def influence(pairs: DataFrame) -> DataFrame:
    """``artist, partners, influence`` of each artist in ``pairs``, from ``collaborations``.

    An artist gives influence to partners in proportion to the common tracks.
    Rounds start from each artist's share of all links, which is near the solution,
    and end when no value changes by more than ``SETTLED`` in a round. Every few
    rounds the values are checkpointed, which also cuts their lineage.
    """
    spark, folder = pairs.sparkSession, new_run_dir(pairs.sparkSession, "network")
    shared_dir(spark)
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    links = pairs.select(F.col("artist_a").alias("artist"), F.col("artist_b").alias("partner"), "tracks").unionByName(
        pairs.select(F.col("artist_b").alias("artist"), F.col("artist_a").alias("partner"), "tracks"))
    links.groupBy("artist").agg(F.sum("tracks").alias("weight"), F.count("*").alias("partners")).write.parquet(f"{folder}/artists")
    artists = spark.read.parquet(f"{folder}/artists")
    total = artists.agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).first()
    if not total["n"]:
        return artists.select("artist", "partners", F.lit(0.0).alias("influence"))
    links.join(artists.select(F.col("artist").alias("partner"), "weight"), "partner").select(
        "artist", "partner", (F.col("tracks") / F.col("weight")).alias("share")).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    values = artists.select("artist", (F.col("weight") / total["weight"]).alias("influence"))
    while True:
        for _ in range(ROUNDS):
            before = values
            given = shares.join(values.withColumnRenamed("artist", "partner"), "partner")
            values = given.groupBy("artist").agg(
                ((1 - DAMPING) / total["n"] + DAMPING * F.sum(F.col("influence") * F.col("share"))).alias("influence"))
        moved = values.join(before.withColumnRenamed("influence", "before"), "artist").checkpoint()
        values = moved.drop("before")
        if moved.agg(F.max(F.abs(F.col("influence") / F.col("before") - 1))).first()[0] < SETTLED:
            return artists.join(values, "artist").select("artist", "partners", "influence")
