"""The merged catalogue: title join, follower join and record numbering."""

from setlist.plans.catalog import merge_catalog
from setlist.schemas import ARTIST_PROFILES


def _tracks(spark, rows):
    cols = ("row_ord long, track_id string, artists string, album_name string, track_name string, "
            "popularity long, explicit boolean, danceability double, energy double, genre_category string, "
            "duration_minutes long, duration_label string, popularity_tier string, inferred_mood string, "
            "likely_live boolean")
    return spark.createDataFrame(
        [(o, f"t{o}", a, "Al", n, 1, False, 0.5, 0.5, "Pop", 3, "Medium", "Niche", "Neutral", False) for o, n, a in rows], cols)


def _awards(spark, rows):
    return spark.createDataFrame(
        [(o, 2000, f"Awards {o}", c, n, "X", w) for o, n, c, w in rows],
        "row_ord long, year long, title string, category string, nominee string, artist string, is_nominated boolean")


def test_merge_fixture(spark):
    tracks = _tracks(spark, [(0, "Rain", "Ann, Bo"), (1, "rain", "Ann;Bo"), (2, "Sun", "Cy")])
    awards = _awards(spark, [(10, "  RAIN ", "X", True), (11, "Rain", "Y", False)])
    profiles = spark.createDataFrame([("a2", "ANN", 7, 1, ""), ("a3", "Ann", 9, 1, ""), ("a1", "Cy", None, 1, "")], ARTIST_PROFILES)
    got = merge_catalog(tracks, awards, profiles).orderBy("record_id").collect()
    assert [(r.record_id, r.track_name, r.category, r.is_nominated, r.followers) for r in got] == [
        (0, "Rain", "X", True, 7), (1, "Rain", "Y", False, 7), (2, "rain", "X", True, 0),
        (3, "rain", "Y", False, 0), (4, "Sun", "No Aplicable", False, 0)]
    assert len(got[0]) == 19


def test_null_keys_never_match_and_empty_sides(spark):
    tracks = _tracks(spark, [(0, "Rain", None), (1, "Sun", "Bo")])
    awards = _awards(spark, [(5, None, "X", True)])
    profiles = spark.createDataFrame([("a1", None, 5, 1, ""), ("a2", "bo", None, 1, "")], ARTIST_PROFILES)
    got = merge_catalog(tracks, awards, profiles).orderBy("record_id").collect()
    assert [(r.record_id, r.title, r.followers) for r in got] == [(0, "No Aplicable", 0), (1, "No Aplicable", 0)]
    empty = spark.createDataFrame([], ARTIST_PROFILES)
    assert merge_catalog(tracks, awards.limit(0), empty).count() == 2
