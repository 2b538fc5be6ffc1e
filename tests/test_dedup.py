"""Track deduplication, gap-free numbering and their invariants."""

import random

from pyspark.sql import functions as F

from setlist.operators.dedup import assign_record_id, dedup_exact, prefix_offsets
from setlist.plans.tracks import (
    clean_tracks, complete_tracks, distinct_complete_tracks, most_popular_versions,
    unique_core_attributes, unique_track_ids,
)
from setlist.schemas import TRACKS, VOCAB


def _track(o, tid, name, artists, pop, genre):
    return (o, tid, artists, "Album", name, pop, 200000, False, 0.5, 0.5, 1, -5.0, 1, 0.1, 0.1, 0.0,
            0.1, 0.5, 120.0, 4, genre)


FIXTURE = [
    _track(0, "t1", "Rain", None, 50, "pop"),
    _track(1, "t1", "Rain", "Ann", 50, "rock"),
    _track(2, "t1", "Rain", "Ann", 50, "rock"),
    _track(3, "t1", "Rain", "Ann", 99, "jazz"),
    _track(4, "t2", "Rain", "Ann", 50, "rock"),
    _track(5, "t3", "Rain", "Ann", 80, "folk"),
    _track(6, "t4", "Rain", "Ann", 80, "pop"),
    _track(7, "t5", "rain", "Ann", 10, "pop"),
]


def _vocab(spark):
    return spark.createDataFrame([("genre", 1, "pop", "Pop"), ("genre", 2, "folk", "Folk/Country")], VOCAB)


def test_track_fixture_survivors(spark):
    tracks = spark.createDataFrame(FIXTURE, TRACKS)
    got = clean_tracks(tracks, _vocab(spark), keep_row_ord=True).orderBy("row_ord").collect()
    assert [(r.row_ord, r.track_id, r.genre_category) for r in got] == [(5, "t3", "Folk/Country"), (7, "t5", "Pop")]


def test_nan_counts_as_missing(spark):
    row = list(_track(9, "t9", "Sun", "Bo", 1, "pop"))
    row[8] = float("nan")
    tracks = spark.createDataFrame(FIXTURE + [tuple(row)], TRACKS)
    assert complete_tracks(tracks).where("track_id = 't9'").count() == 0


def test_two_shuffle_form_equals_four_step_form(spark, sf001):
    tracks = spark.read.schema(TRACKS).parquet(f"{sf001}/tracks.parquet")
    long_form = most_popular_versions(
        unique_core_attributes(unique_track_ids(dedup_exact(complete_tracks(tracks), order="row_ord")))
    )
    short_form = most_popular_versions(unique_track_ids(complete_tracks(tracks)))
    assert sorted(long_form.select("row_ord").collect()) == sorted(short_form.select("row_ord").collect())
    assert distinct_complete_tracks(tracks).count() >= short_form.count()


def test_result_does_not_depend_on_partitioning(spark, sf001):
    tracks = spark.read.schema(TRACKS).parquet(f"{sf001}/tracks.parquet")
    vocab = spark.read.schema(VOCAB).parquet(f"{sf001}/vocab.parquet")
    a = clean_tracks(tracks, vocab, keep_row_ord=True)
    b = clean_tracks(tracks.repartition(13, "artists"), vocab, keep_row_ord=True)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(clean_tracks(tracks, vocab).collect()) == sorted(clean_tracks(tracks.coalesce(1), vocab).collect())


def test_prefix_offsets_match_brute_force_with_hot_and_null_partitions(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        draw = rng.random()
        key = "hot" if draw < 0.4 else None if draw < 0.5 else f"k{rng.randrange(20)}"
        rows.append((key, i * 3 + rng.randrange(3), rng.randrange(1, 4)))
    df = spark.createDataFrame(rows, "k string, o long, s long")
    got = {(r.k, r.o): r.start for r in prefix_offsets(df, "o", "s", ["k"], "start", width=8).collect()}
    for k in {r[0] for r in rows}:
        running = 0
        for _, o, s in sorted(r for r in rows if r[0] == k):
            assert got[(k, o)] == running
            running += s


def test_assign_record_id_is_gap_free(spark):
    df = spark.createDataFrame([(o,) for o in random.Random(3).sample(range(10_000), 500)], "o long")
    got = assign_record_id(df, "o").collect()
    assert sorted(r.record_id for r in got) == list(range(500))
    assert [r.o for r in sorted(got, key=lambda r: r.record_id)] == sorted(r.o for r in got)
