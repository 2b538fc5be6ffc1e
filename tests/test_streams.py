"""Streams over landed files: exactly-once output across restarts."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from setlist.operators.enrich import distinct_track_ids
from setlist.plans.tracks import clean_tracks
from setlist.schemas import TRACK_RESPONSES, TRACKS, VOCAB
from setlist.streaming import jobs as S
from setlist.streaming.state import BUCKETS, best_per_key, first_per_key


def _land(df, folder, i):
    df.coalesce(1).write.parquet(os.path.join(folder, f"batch={i:05d}"))


def _slices(df, order, n):
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    width = (hi - lo) // n + 1
    return [df.where((F.col(order) >= lo + i * width) & (F.col(order) < lo + (i + 1) * width)) for i in range(n)]


def test_new_track_ids_and_clean_tracks_survive_restarts(spark, sf001):
    tracks = spark.read.schema(TRACKS).parquet(f"{sf001}/tracks.parquet").where("row_ord < 3000")
    vocab = spark.read.schema(VOCAB).parquet(f"{sf001}/vocab.parquet")
    base = tempfile.mkdtemp(prefix="streams-", dir="/tmp")
    landing = os.path.join(base, "landing")
    parts = _slices(tracks, "row_ord", 4)
    for step in (range(0, 2), range(2, 4)):
        for i in step:
            _land(parts[i], landing, i)
        S.run_until_idle(S.start_new_track_ids(S.read_landing(spark, landing, TRACKS), f"{base}/ids", f"{base}/ck-ids"))
        S.run_until_idle(S.start_clean_tracks(S.read_landing(spark, landing, TRACKS), f"{base}/clean", f"{base}/ck-clean"))
        S.run_until_idle(S.start_clean_tracks_best(spark, f"{base}/clean", f"{base}/ck-clean"))
    # Rerunning with nothing new landed changes nothing.
    S.run_until_idle(S.start_new_track_ids(S.read_landing(spark, landing, TRACKS), f"{base}/ids", f"{base}/ck-ids"))
    ids = S.read_new_track_ids(spark, f"{base}/ids")
    assert ids.count() == ids.select("track_id").distinct().count()
    assert sorted(ids.collect()) == sorted(distinct_track_ids(tracks).collect())
    got = S.read_clean_tracks(spark, f"{base}/clean", vocab)
    assert sorted(got.collect()) == sorted(clean_tracks(tracks, vocab).collect())


def test_dedup_keeps_late_rows_and_drops_redeliveries(spark):
    t0 = dt.datetime(2026, 3, 1, 10)
    rows = [(1, 1, ["a"], 200, None, t0, t0, None), (2, 2, ["b"], 429, 3, t0, t0, None),
            (1, 1, ["a"], 200, None, t0, t0, None), (3, 3, ["c"], 200, None, t0, t0 + dt.timedelta(days=2), None)]
    base = tempfile.mkdtemp(prefix="dedup-", dir="/tmp")
    landing = os.path.join(base, "landing")
    _land(spark.createDataFrame(rows[:2], TRACK_RESPONSES), landing, 0)
    S.run_until_idle(S.start_dedup_responses(S.read_landing(spark, landing, TRACK_RESPONSES), f"{base}/out", f"{base}/ck"))
    _land(spark.createDataFrame(rows[2:], TRACK_RESPONSES), landing, 1)
    S.run_until_idle(S.start_dedup_responses(S.read_landing(spark, landing, TRACK_RESPONSES), f"{base}/out", f"{base}/ck"))
    got = sorted(r.request_id for r in S.read_responses(spark, f"{base}/out").collect())
    assert got == [1, 2, 3]


def test_state_is_kept_by_bucket_and_only_winners_are_emitted(spark):
    base = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    landing, seen = os.path.join(base, "landing"), []
    schema = "key STRING, score BIGINT, n BIGINT"
    for i, rows in enumerate(([(f"k{k}", k % 7, n) for k in range(3000) for n in (2, 1)],
                              [("k0", 0, 0), ("k1", 1, 5), ("k2", 9, 5), ("k2", 8, 4), ("new", 1, 3), (None, 1, 3), (None, 1, 4)],
                              [(None, 1, 3), ("k2", 9, 5)])):
        _land(spark.createDataFrame(rows, schema), landing, i)
        stream = spark.readStream.schema(schema).parquet(landing).select("key", "score", "n")
        for name, df in (("best", best_per_key(stream, ["key"], [("score", True), ("n", False)])), ("first", first_per_key(stream, ["key"], "n"))):
            query = S._write(df, f"{base}/{name}", f"{base}/ck-{name}", True)
            S.run_until_idle(query)
            seen += [s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]]
    assert 0 < max(seen) <= BUCKETS
    start = [(f"k{k}", k % 7, 1) for k in range(3000)]
    best, first = (Counter(map(tuple, spark.read.parquet(f"{base}/{name}").collect())) for name in ("best", "first"))
    assert best == Counter([*start, ("k0", 0, 0), ("k2", 9, 5), ("new", 1, 3), (None, 1, 3)])
    assert first == Counter([*start, ("new", 1, 3), (None, 1, 3)])
