"""Jobs over the cleaned tables, compared with plain Python over the same rows."""

import json
import os
from collections import defaultdict

import pytest

from setlist import jobs
from setlist.plans.catalog import artist_directory
from setlist.sources.tables import Tables

FOLDERS = ["sf0.001", "odd"]
FEATURES = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo"]


@pytest.fixture(scope="module", params=FOLDERS)
def catalog(spark, request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    tracks, awards = jobs._clean_sides(spark, folder)
    return folder, tracks.collect(), awards.collect()


def _key(text):
    return text.lower().strip() if text is not None else None


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dropped_tracks_and_clean_tracks_are_all_tracks(spark, catalog):
    folder, clean, _ = catalog
    kept, best = {r.row_ord for r in clean}, {(r.track_name, r.artists): r.row_ord for r in clean}
    want, first = [], {}
    for r in sorted(Tables(spark, folder).tracks.collect(), key=lambda r: r.row_ord):
        missing = [c for c in r.asDict() if c != "row_ord" and (r[c] is None or c in FEATURES and r[c] != r[c])]
        if missing:
            want.append((r.row_ord, r.track_id, "incomplete", ",".join(missing), None))
        elif r.track_id in first:
            want.append((r.row_ord, r.track_id, "repeated_id", None, first[r.track_id]))
        else:
            first[r.track_id] = r.row_ord
            if r.row_ord not in kept:
                want.append((r.row_ord, r.track_id, "other_version", None, best[r.track_name, r.artists]))
    assert _rows(jobs.dropped_tracks(spark, folder)) == sorted(want, key=repr)
    assert {w[2] for w in want} == {"incomplete", "repeated_id", "other_version"}


def test_award_matches_and_outcomes(spark, catalog):
    folder, clean, awards = catalog
    by_title = defaultdict(list)
    for a in awards:
        by_title[_key(a.nominee)].append(a)

    def names(text):
        return {_key(n) for n in [text, *text.replace(",", ";").split(";")]} - {""}

    matches = [(t.track_id, a.row_ord, t.artists, a.artist, bool(names(t.artists) & names(a.artist)))
               for t in clean for a in by_title.get(_key(t.track_name), [])]
    assert _rows(jobs.check_award_matches(spark, folder)) == sorted(matches, key=repr)

    genres = defaultdict(lambda: [0, 0, 0])
    for t in clean:
        found = by_title.get(_key(t.track_name), [])
        won = any(a.is_nominated for a in found)
        for place, counts in enumerate((True, won, bool(found) and not won)):
            genres[t.genre_category][place] += counts
    want = [(g, n, won, only, 100 * won / n, 100 * only / n) for g, (n, won, only) in genres.items()]
    assert _rows(jobs.award_outcome_by_genre(spark, folder)) == sorted(want, key=repr)


def test_the_cube_has_every_combination_and_subtotal(spark, catalog):
    folder, clean, _ = catalog
    groups = defaultdict(list)
    for t in clean:
        labels = (t.genre_category, t.duration_label, t.popularity_tier, t.inferred_mood)
        for left_out in range(16):
            groups[tuple("All" if left_out >> k & 1 else label for k, label in enumerate(labels))].append(t)
    rows = jobs.dashboard_cube(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        own = groups[tuple(r)[:4]]
        assert tuple(r)[4:7] == (len(own), sum(t.explicit for t in own), sum(t.likely_live for t in own))
        assert tuple(r)[7:] == pytest.approx([sum(t[c] for t in own) / len(own) for c in ("popularity", "danceability", "energy")])
    if folder.endswith("odd"):
        assert None in {r.genre_category for r in rows}


def _entries(spark, folder):
    """Each artist's answers in order, the first usable entry of each."""
    answers = {r.request_id: r for r in Tables(spark, folder).artist_responses.collect()}
    found = defaultdict(list)
    for r in sorted(answers.values(), key=lambda r: (r.fetched_at, r.request_id)):
        try:
            entries = json.loads(r.body)["artists"] if r.status == 200 else []
        except (TypeError, ValueError, KeyError):
            continue
        seen = set()
        for e in entries or []:
            if e and e.get("id") and e["id"] not in seen:
                seen.add(e["id"])
                found[e["id"]].append((r.fetched_at, (e.get("name"), (e.get("followers") or {}).get("total"), e.get("popularity"),
                                                      ", ".join(e.get("genres") or []))))
    return found


def test_profile_history_has_a_row_for_each_run(spark, catalog):
    folder, want = catalog[0], []
    for artist, answers in _entries(spark, folder).items():
        runs = []
        for at, values in answers:
            if runs and runs[-1][1] == values:
                runs[-1][2] += 1
            else:
                runs.append([at, values, 1])
        for k, (at, values, n) in enumerate(runs):
            before = runs[k - 1][1][1] if k else None
            want.append((artist, k + 1, *values, at, runs[k + 1][0] if k + 1 < len(runs) else None, n,
                         values[1] - before if before is not None and values[1] is not None else None))
    assert _rows(jobs.artist_profile_history(spark, folder)) == sorted(want, key=repr)


def test_returning_values_start_a_new_version(spark):
    from datetime import datetime

    from setlist.operators.enrich import profile_history
    # Made-up answers, the latest first; one is delivered twice.
    rows = [("a", "A", n, 1, "", datetime(2026, 3, day), day, 0) for day, n in ((4, 5), (3, None), (2, 5), (1, 5), (2, 5))]
    entries = spark.createDataFrame(rows, "artist_id string, artist_name string, followers long, popularity long, genres string, "
                                          "fetched_at timestamp, request_id long, entry_pos long")
    got = [(r.version, r.followers, r.answers, r.followers_gained) for r in profile_history(entries).orderBy("version").collect()]
    assert got == [(1, 5, 2, None), (2, None, 1, None), (3, 5, 1, None)]


def test_the_directory_joins_three_sources(spark, catalog):
    folder, clean, awards = catalog
    spellings, popularity = defaultdict(set), defaultdict(list)
    nominations, wins, followers = defaultdict(int), defaultdict(int), {}
    for t in clean:
        for name in {_key(n): n for n in t.artists.split(";")}:
            popularity[name].append(t.popularity)
        for n in t.artists.split(";"):
            spellings[_key(n)].add(n.strip())
    for a in {tuple(a)[1:] for a in awards}:
        spellings[_key(a[4])].add(a[4].strip())
        nominations[_key(a[4])] += 1
        wins[_key(a[4])] += a[5] is True
    for _, answers in sorted(_entries(spark, folder).items(), key=lambda e: e[0].encode()):
        name, total = answers[-1][1][:2]
        if name is not None:
            spellings[_key(name)].add(name.strip())
            followers.setdefault(_key(name), total)
    spellings.pop("", None)
    rows = {r.artist: r for r in jobs.artist_directory(spark, folder).collect()}
    assert set(rows) == set(spellings)
    for name, r in rows.items():
        own = popularity[name]
        assert r.spelling in spellings[name]
        assert (r.tracks, r.nominations, r.wins, r.followers) == (len(own), nominations[name], wins[name], followers.get(name))
        assert r.mean_popularity == (pytest.approx(sum(own) / len(own)) if own else None)


def test_names_of_one_source_stay_in_the_directory(spark):
    tracks = spark.createDataFrame([("Track Only; ALL three;all Three ", 10), ("all three", 20)], "artists string, popularity long")
    award = (2000, "t", "c", "n")
    awards = spark.createDataFrame([(*award, " All Three", True), (*award, " All Three", True), (*award, "award only", None)],
                                   "year int, title string, category string, nominee string, artist string, is_nominated boolean")
    profiles = spark.createDataFrame([("b", "all three", 5), ("a", "All Three", None), ("c", "Profile only", 7)],
                                     "artist_id string, artist_name string, followers long")
    got = {r.artist: tuple(r)[2:] for r in artist_directory(tracks, awards, profiles).collect()}
    assert got == {"track only": (1, 10, 0, 0, None), "all three": (2, 15, 1, 1, None), "award only": (0, None, 1, 0, None),
                   "profile only": (0, None, 0, 0, 7)}
