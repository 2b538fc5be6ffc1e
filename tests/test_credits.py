"""Artist recovery from award credit text."""

from setlist.plans.awards import clean_awards, resolve_award_artist
from setlist.schemas import AWARDS, VOCAB

ROLES = ["artist", "artists", "composer", "conductor", "conductor/soloist", "choir director",
         "chorus master", "graphic designer", "soloist", "soloists", "ensembles"]

CASES = [
    (None, "N"),
    ("Ann, producer (The Owls) (Bo)", "The Owls"),
    ("(Various Artists)", "Various Artists"),
    ("Ann ()", ""),
    ("Ann Lee", "Ann Lee"),
    ("Ann (live", "Ann (live"),
    ("Ann Lee ; Bo, producer", "Ann Lee"),
    ("; Bo, composer", ""),
    ("Various Artists; Bo, composer", "Bo"),
    ("Ann, Conductor; Bo, soloist; Cy, producer", "Ann, Bo"),
    ("Ann, Bo, composers", "Ann, Bo"),
    ("Ann, artistic director", "Ann"),
    ("Ann, artists, Bo, composer", "Ann, s, Bo"),
    ("Ann, producer", None),
    ("Ann (a\nb) (Cy)", "Cy"),
    (" Zoë ; Bo, producer", "Zoë"),
]


def _vocab(spark):
    rows = [("role", i + 1, r, None) for i, r in enumerate(ROLES)]
    rows.append(("classical", 1, "Best New Classical Artist", None))
    return spark.createDataFrame(rows, VOCAB)


def _awards(spark, workers_list, category="Best Song", artist=None):
    rows = [(i, 2000, "T", "p", "u", category, "N", artist, w, "img", True) for i, w in enumerate(workers_list)]
    return spark.createDataFrame(rows, AWARDS)


def test_credit_cascade(spark):
    awards = _awards(spark, [w for w, _ in CASES])
    got = {r.row_ord: r.artist for r in resolve_award_artist(awards, _vocab(spark)).collect()}
    for i, (workers, want) in enumerate(CASES):
        assert got[i] == want, (workers, got[i], want)


def test_existing_artist_wins_and_classical_rule(spark):
    vocab = _vocab(spark)
    kept = _awards(spark, ["Ann Lee"], artist="Given")
    assert resolve_award_artist(kept, vocab).collect()[0].artist == "Given"
    rows = [
        (0, 2000, "T", "p", "u", "Best New Classical Artist", "N", None, None, "i", True),
        (1, 2000, "T", "p", "u", None, "N", None, None, "i", True),
        (2, 2000, "T", "p", "u", "Best New Classical Artist", None, None, "x", "i", True),
    ]
    got = resolve_award_artist(spark.createDataFrame(rows, AWARDS), vocab).collect()
    assert [(r.row_ord, r.artist) for r in got] == [(1, "N")]


def test_clean_awards_columns_and_compilations(spark):
    awards = _awards(spark, ["(Various Artists)", "Ann, producer", "x (Various Artists)"])
    got = clean_awards(awards, _vocab(spark)).collect()
    assert [r.artist for r in got] == ["Various Artists", "Various Artists"]
    assert got[0].asDict() == {"year": 2000, "title": "T", "category": "Best Song", "nominee": "N",
                               "artist": "Various Artists", "is_nominated": True}
    raw = _awards(spark, [None], artist="(Various Artists)")
    assert clean_awards(raw, _vocab(spark)).collect()[0].artist == "Various Artists"
