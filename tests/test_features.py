from pyspark.sql import functions as F

from setlist.functions import features as X
from setlist.functions.text import normalize_key, primary_artist_key, strip_ws
from setlist.plans.tracks import with_genre_category
from setlist.schemas import VOCAB


def test_duration_bands(spark):
    df = spark.createDataFrame([(59999,), (60000,), (299999,), (149999,), (150000,), (300000,), (300001,), (-1,)], "d long")
    got = {r.d: (r.m, r.l) for r in df.select("d", X.duration_minutes("d").alias("m"), X.duration_label("d").alias("l")).collect()}
    assert got[59999] == (0, "Short") and got[60000] == (1, "Short") and got[299999] == (4, "Medium")
    assert got[149999][1] == "Short" and got[150000][1] == "Medium" and got[300000][1] == "Medium"
    assert got[300001][1] == "Long" and got[-1][0] == -1


def test_popularity_and_mood_bands(spark):
    pop = spark.createDataFrame([(30,), (31,), (70,), (71,), (0,)], "p long")
    assert {r.p: r.t for r in pop.select("p", X.popularity_tier("p").alias("t")).collect()} == {
        30: "Niche", 31: "Moderate", 70: "Moderate", 71: "Popular", 0: "Niche"}
    val = spark.createDataFrame([(0.3,), (0.305,), (0.31,), (0.6,), (0.601,)], "v double")
    assert {r.v: r.m for r in val.select("v", X.inferred_mood("v").alias("m")).collect()} == {
        0.3: "Melancholic", 0.305: "Upbeat", 0.31: "Neutral", 0.6: "Neutral", 0.601: "Upbeat"}
    live = spark.createDataFrame([(0.8,), (0.801,)], "l double")
    assert [r.x for r in live.orderBy("l").select(X.likely_live("l").alias("x")).collect()] == [False, True]


def test_genre_lookup_is_exact(spark):
    vocab = spark.createDataFrame(
        [("genre", 1, "k-pop", "Pop"), ("genre", 2, "indie", "Rock/Metal"), ("role", 1, "artist", None)], VOCAB)
    tracks = spark.createDataFrame([("k-pop",), ("indie",), ("Pop",), ("polka",), (" k-pop",)], "track_genre string")
    got = {r.track_genre: r.genre_category for r in with_genre_category(tracks, vocab).collect()}
    assert got == {"k-pop": "Pop", "indie": "Rock/Metal", "Pop": "Other", "polka": "Other", " k-pop": "Other"}


def test_strip_and_keys_handle_unicode_space(spark):
    df = spark.createDataFrame([("  Rain　\t",), ("\x1fSun\x1c",), (None,), ("A, B;C",)], "s string")
    out = df.select(strip_ws("s").alias("s"), normalize_key("s").alias("k"), primary_artist_key("s").alias("p")).collect()
    assert [r.s for r in out] == ["Rain", "Sun", None, "A, B;C"]
    assert [r.k for r in out] == ["rain", "sun", None, "a, b;c"]
    assert out[3].p == "a"
