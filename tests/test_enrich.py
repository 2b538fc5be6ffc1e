"""Lookup planning, answer flattening and error rows over made-up payloads."""

import datetime as dt
import json

from pyspark.sql import functions as F

from setlist.operators import enrich as E
from setlist.plans.catalog import fetch_artist_profiles
from setlist.schemas import ARTIST_RESPONSES, TRACK_RESPONSES

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def test_batches_of_fifty(spark):
    keys = spark.createDataFrame([(f"id{i:03d}", i * 2) for i in range(101)], "track_id string, first_row_ord long")
    got = E.key_batches(keys, "first_row_ord", 50).groupBy("batch_no").count().orderBy("batch_no").collect()
    assert [(r.batch_no, r["count"]) for r in got] == [(1, 50), (2, 50), (3, 1)]


def _track_rows(spark):
    tracks_ok = [{"id": "t1", "artists": [{"id": "a1"}, None, {"id": ""}, {"id": "a2"}, {"id": "a1"}]}, None,
                 {"id": "t2", "artists": None}]
    rows = [
        (1, 1, ["t1", "t2", "t3"], 200, None, T0, T0, tracks_ok),
        (2, 2, ["t4"], 429, 5, T0, T0, None),
        (3, 2, ["t4"], 200, None, T0 + dt.timedelta(minutes=1), T0, [{"id": "t4", "artists": [{"id": "a3"}]}]),
        (4, 3, ["t5"], 503, None, T0, T0, None),
    ]
    return spark.createDataFrame(rows, TRACK_RESPONSES)


def _artist_rows(spark):
    good = json.dumps({"artists": [
        {"id": "a1", "name": "Ann", "followers": {"total": 10}, "popularity": 5, "genres": ["pop", "rock"]},
        None, {"id": "", "name": "x"}, {"id": "a2", "name": "Bo"},
        {"id": "a3", "name": "Cy", "followers": None, "genres": None}]})
    newer = json.dumps({"artists": [{"id": "a1", "name": "Ann", "followers": {"total": 12}, "popularity": 6, "genres": []}]})
    rows = [
        (10, 1, ["a1", "a2", "a3"], 200, None, T0, T0, good),
        (11, 1, ["a1"], 200, None, T0 + dt.timedelta(hours=1), T0, newer),
        (12, 2, ["a9"], 200, None, T0, T0, '{"artists": [{"id": "a9"'),
        (13, 3, ["a9"], 429, 3, T0, T0, '{"error": {"status": 429}}'),
        (14, 4, ["a9"], 200, None, T0, T0, None),
        (14, 4, ["a9"], 200, None, T0, T0, None),
    ]
    return spark.createDataFrame(rows, ARTIST_RESPONSES)


def test_track_artist_ids_skip_nulls_and_empties(spark):
    got = sorted(r.artist_id for r in E.track_artist_ids(_track_rows(spark)).collect())
    assert got == ["a1", "a2", "a3"]


def test_profiles_take_latest_answer_and_cap(spark):
    got = {r.artist_id: r for r in fetch_artist_profiles(_track_rows(spark), _artist_rows(spark)).collect()}
    assert set(got) == {"a1", "a2", "a3"}
    assert (got["a1"].followers, got["a1"].genres, got["a1"].popularity) == (12, "", 6)
    assert (got["a2"].followers, got["a2"].genres) == (None, "")
    assert got["a3"].followers is None
    capped = fetch_artist_profiles(_track_rows(spark), _artist_rows(spark), artist_limit=2)
    assert sorted(r.artist_id for r in capped.collect()) == ["a1", "a2"]


def test_error_rows(spark):
    got = {(r.source, r.request_id): (r.reason, r.resolved)
           for r in E.lookup_error_rows(_track_rows(spark), _artist_rows(spark)).collect()}
    assert got == {("track", 2): ("rate_limited", True), ("track", 4): ("server_error", False),
                   ("artist", 12): ("bad_body", False), ("artist", 13): ("rate_limited", False),
                   ("artist", 14): ("bad_body", False)}


def test_missing_lookups(spark):
    tracks = spark.createDataFrame([(0, "t1"), (1, "t2"), (2, "t4"), (3, "t9"), (4, None), (5, "t9")], "row_ord long, track_id string")
    got = sorted((r.track_id, r.first_row_ord) for r in E.missing_track_lookups(tracks, _track_rows(spark)).collect())
    assert got == [("t9", 3)]
