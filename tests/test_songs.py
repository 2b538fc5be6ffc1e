"""Jobs about songs, compared with plain Python over the same rows."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from setlist import jobs
from setlist.operators.groups import linked_items, shared_groups
from setlist.operators.moments import moments
from setlist.plans import drivers
from setlist.plans.songs import song_versions
from setlist.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def catalog(spark, request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    tracks, awards = jobs._clean_sides(spark, folder)
    return folder, tracks.collect(), awards.collect()


def _key(text):
    return text.lower().strip()


def _names(artists):
    return list(dict.fromkeys(n for n in (part.strip() for part in artists.split(";")) if n))


def _smallest(texts):
    return min(texts, key=str.encode)


def _songs(tracks):
    """Merge tracks of one base title and a common name until nothing changes."""
    song, groups = {t.track_id: t.track_id for t in tracks}, defaultdict(list)
    for t in tracks:
        base = min((t.track_name.split(mark)[0] for mark in ("(", " - ")), key=len)
        for name in _names(t.artists):
            groups[_key(base if base.strip() else t.track_name), _key(name)].append(t.track_id)
    changed = True
    while changed:
        changed = False
        for members in groups.values():
            least = _smallest(song[m] for m in members)
            for m in members:
                changed |= song[m] != least
                song[m] = least
    versions = defaultdict(list)
    for t in tracks:
        versions[song[t.track_id]].append(t)
    return {(t.track_id, s, len(own), min(own, key=lambda v: (-v.popularity, v.track_id.encode())).track_id)
            for s, own in versions.items() for t in own}


def test_song_versions(spark, catalog):
    folder, tracks, _ = catalog
    assert set(map(tuple, jobs.song_versions(spark, folder).collect())) == _songs(tracks)


def test_versions_are_found_through_other_tracks(spark):
    rows = [("d", "Song", "A;B", 1), ("c", "SONG (Live)", "b ; C", 5), ("b", "song - Remaster", "c;D", 5), ("a", " song", "d", 2),
            ("e", "Song", "E", 9), ("f", "(Intro)", "A", 3), ("g", "(Outro)", "A", 3), ("h", "Song", ";", 3), ("i", "So-ng", "A", 3)]
    frame = spark.createDataFrame(rows, "track_id string, track_name string, artists string, popularity long")
    got = {r.track_id: tuple(r)[1:] for r in song_versions(frame).collect()}
    assert {got[k] for k in "abcd"} == {("a", 4, "b")}
    assert all(got[k] == (k, 1, k) for k in "efghi") and len(got) == 9


def test_long_chains_become_one_group(spark):
    rows = [(f"i{k:03}", g) for k in range(120) for g in (k, k + 1)] + [("x", 900), ("y", 900), ("z", 901)]
    got = dict(map(tuple, linked_items(spark.createDataFrame(rows, "item string, g long"), "item", ["g"]).collect()))
    assert got == {f"i{k:03}": "i000" for k in range(120)} | {"x": "x", "y": "x", "z": "z"}


def test_catalog_documents(spark, catalog):
    folder, tracks, awards = catalog
    from setlist.operators import enrich
    followers = {}
    for p in sorted(enrich.latest_per_artist(enrich.artist_entries(Tables(spark, folder).artist_responses)).collect(),
                    key=lambda p: p.artist_id.encode(), reverse=True):
        if p.artist_name is not None:
            followers[_key(p.artist_name)] = p.followers
    by_title = defaultdict(dict)
    for a in sorted(awards, key=lambda a: a.row_ord):
        by_title[_key(a.nominee)].setdefault(tuple(a)[1:], (a.year, a.category, a.artist, a.is_nominated))
    want = {t.track_id: (t.track_name, t.popularity, t.genre_category, [(n, followers.get(_key(n))) for n in _names(t.artists)],
                         list(by_title.get(_key(t.track_name), {}).values())) for t in tracks}
    got = jobs.catalog_documents(spark, folder).collect()
    assert {r.track_id: (*r[1:4], [tuple(a) for a in r.artists], [tuple(a) for a in r.awards]) for r in got} == want
    assert len(got) == len(want) and any(r.awards for r in got) and any(not r.awards for r in got)


def test_suggested_genre_categories(spark, catalog):
    folder, tracks, _ = catalog
    tables = Tables(spark, folder)
    genres = {}
    for v in sorted((v for v in tables.vocab.collect() if v.kind == "genre"), key=lambda v: v.pos):
        genres.setdefault(v.term, v.grp)
    listed, by_name = defaultdict(set), defaultdict(Counter)
    for r in tables.tracks.collect():
        listed[r.track_id].add(r.track_genre)
    for t in tracks:
        if t.genre_category not in (None, "Other"):
            for name in _names(t.artists):
                by_name[name][t.genre_category] += 1
    want = {}
    for t in (t for t in tracks if t.genre_category == "Other"):
        votes, source = Counter(genres[g] for g in listed[t.track_id] if genres.get(g) is not None), "listings"
        if not votes:
            votes, source = sum((by_name[n] for n in _names(t.artists)), Counter()), "artists"
        best = min(votes, key=lambda c: (-votes[c], c.encode()), default=None)
        want[t.track_id] = (best, source if votes else None, votes[best], sum(votes.values()))
    got = jobs.suggest_genre_category(spark, folder).collect()
    assert {r.track_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_popularity_drivers_match_a_dense_fit(spark, catalog):
    folder, tracks, _ = catalog
    kept = {t.row_ord for t in tracks}
    rows = [r for r in Tables(spark, folder).tracks.collect() if r.row_ord in kept and all(np.isfinite(r[c]) for c in drivers.AUDIO_FEATURES)]
    x = np.array([[1.0, *(r[c] for c in drivers.AUDIO_FEATURES)] for r in rows])
    y = np.array([r.popularity for r in rows], float)
    solution = np.linalg.lstsq(x, y, rcond=None)[0]
    error = float(((y - x @ solution) ** 2).sum())
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * error / (len(y) - 10))
    for k, r in enumerate(jobs.popularity_drivers(spark, folder).collect(), 1):
        assert r.feature == drivers.AUDIO_FEATURES[k - 1]
        assert np.allclose(tuple(r)[1:], [solution[k], solution[k] * x[:, k].std(ddof=1), errors[k], 1 - error / ((y - y.mean()) ** 2).sum()], rtol=1e-6)


@pytest.mark.parametrize("rows,case", [(0, "none"), (9, "few"), (10, "exact"), (40, "constant"), (40, "double"), (40, "level")])
def test_fits_that_lack_something(spark, rows, case):
    values = np.random.default_rng(1).normal(size=(rows, 10))
    if case == "constant":
        values[:, 2] = 0.1
    if case == "double":
        values[:, 3] = 2 * values[:, 4] + 1
    if case == "level":
        values[:, 9] = 7
    columns = [f"c{k}" for k in range(10)]
    fitted = drivers.least_squares(moments(spark.createDataFrame(values.tolist(), ", ".join(f"{c} double" for c in columns)), columns))
    if case in ("exact", "level"):
        assert all(f[0] is not None for f in fitted)
        assert all((f[2] is None) == (case == "exact") and (f[3] is None) == (case == "level") for f in fitted)
    else:
        assert fitted == [(None,) * 4] * 9


def test_only_groups_with_several_members_are_linked(spark):
    members = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("a", 3)], "item string, team long")
    assert sorted(map(tuple, shared_groups(members, ["team"]).collect())) == [("a", 1), ("b", 1)]
