"""Reference SQL (DuckDB dialect) for the reports, used to test them."""

from setlist.plans.awards_sql import AWARDS_FILLED_SQL, AWARDS_VIEW_SQL, RESOLVE_AWARD_ARTIST_SQL, strip_sql
from setlist.plans.catalog_sql import MERGE_CATALOG_SQL
from setlist.plans.reports import (
    AUDIO_FEATURES, COHORT_COLUMNS, CORRELATION_COLUMNS, DESCRIBE_COLUMNS,
    DISTINCT_AWARD_COLUMNS, DISTINCT_TRACK_COLUMNS,
)
from setlist.plans.tracks_sql import COMPLETE_TRACKS_SQL, TRACKS_VIEW_SQL, is_nan_sql
from setlist.schemas import AWARDS, TRACK_DATA_COLUMNS, TRACKS

_FLOATING = {"danceability", "energy", "loudness", "speechiness", "acousticness",
             "instrumentalness", "liveness", "valence", "tempo"}


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {is_nan_sql(c)})" if c in _FLOATING else f"({c} IS NULL)"


def _profile(table: str, schema) -> str:
    parts = []
    for i, f in enumerate(schema.fields):
        t = f.dataType.simpleString().upper()
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {i + 1}::INT AS position, "
            f"'{t}' AS data_type, count(*) FILTER (WHERE NOT {_missing(f.name)})::BIGINT AS non_null, "
            f"count(*)::BIGINT AS table_rows, {len(schema.fields)}::INT AS table_columns FROM {table}"
        )
    return " UNION ALL ".join(parts)


TABLE_PROFILE_SQL = _profile("tracks", TRACKS) + " UNION ALL " + _profile("awards", AWARDS)

NULL_COUNTS_SQL = f"""
SELECT table_name, column_name, (table_rows - non_null)::BIGINT AS nulls FROM ({TABLE_PROFILE_SQL})
"""


def _audit(table: str, schema) -> str:
    parts = []
    for i, f in enumerate(schema.fields):
        text = f.dataType.simpleString() == "string"
        longest = f"max(length({f.name}))::BIGINT" if text else "NULL::BIGINT"
        parts.append(
            f"SELECT '{f.name}' AS column_name, {i + 1}::INT AS position, "
            f"count(*) FILTER (WHERE NOT {_missing(f.name)})::BIGINT AS non_null, "
            f"count(*) FILTER (WHERE {_missing(f.name)})::BIGINT AS nulls, "
            f"count(DISTINCT {f.name}) FILTER (WHERE NOT {_missing(f.name)})::BIGINT AS distinct_values, "
            f"{longest} AS longest_text FROM {table}"
        )
    return " UNION ALL ".join(parts)


TRACKS_QUALITY_AUDIT_SQL = _audit("tracks", TRACKS)
AWARDS_QUALITY_AUDIT_SQL = _audit("awards", AWARDS)

DUPLICATE_TRACK_ID_COUNT_SQL = f"""
SELECT (count(*) - count(DISTINCT track_id))::BIGINT AS duplicate_track_ids FROM ({COMPLETE_TRACKS_SQL})
"""

_TRACK_COLS = ", ".join(TRACK_DATA_COLUMNS)
DUPLICATE_ROW_COUNT_SQL = f"""
SELECT 'tracks' AS table_name,
  (SELECT count(*) FROM ({COMPLETE_TRACKS_SQL})) - (SELECT count(*) FROM (SELECT DISTINCT {_TRACK_COLS} FROM ({COMPLETE_TRACKS_SQL})))
  AS duplicate_rows
UNION ALL
SELECT 'awards', (SELECT count(*) FROM ({AWARDS_FILLED_SQL}))
  - (SELECT count(*) FROM (SELECT DISTINCT year, category, nominee, artist, winner FROM ({AWARDS_FILLED_SQL})))
"""
DUPLICATE_ROW_COUNT_SQL = f"SELECT table_name, duplicate_rows::BIGINT AS duplicate_rows FROM ({DUPLICATE_ROW_COUNT_SQL})"

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'tracks' AS table_name, '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS distinct_values FROM ({TRACKS_VIEW_SQL})"
     for c in DISTINCT_TRACK_COLUMNS]
    + [f"SELECT 'awards', '{c}', count(DISTINCT {c})::BIGINT FROM ({AWARDS_VIEW_SQL})" for c in DISTINCT_AWARD_COLUMNS]
)

VALUE_SHARES_SQL = f"""
SELECT 'tracks' AS table_name, 'explicit' AS column_name, CAST(explicit AS VARCHAR) AS value, count(*)::BIGINT AS rows,
  100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM ({TRACKS_VIEW_SQL}) WHERE explicit IS NOT NULL GROUP BY explicit
UNION ALL
SELECT 'awards', 'winner', CAST(winner AS VARCHAR), count(*)::BIGINT, 100.0::DOUBLE * count(*) / sum(count(*)) OVER ()
FROM ({AWARDS_VIEW_SQL}) WHERE winner IS NOT NULL GROUP BY winner
"""


def _describe(view: str, columns, where: str = "TRUE") -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
            f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
            f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
            f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM ({view}) WHERE {where}"
        )
    return " UNION ALL ".join(parts)


DESCRIBE_NUMERIC_SQL = _describe(TRACKS_VIEW_SQL, DESCRIBE_COLUMNS)
POPULAR_COHORT_SUMMARY_SQL = _describe(TRACKS_VIEW_SQL, COHORT_COLUMNS, "popularity > 90")

COHORT_MEAN_COMPARISON_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) FILTER (WHERE popularity > 90) AS mean_popular, "
    f"avg({c}) FILTER (WHERE popularity <= 90) AS mean_rest FROM ({TRACKS_VIEW_SQL})"
    for c in AUDIO_FEATURES
)

AWARD_YEAR_RANGE_SQL = f"SELECT min(year) AS min_year, max(year) AS max_year FROM ({AWARDS_VIEW_SQL})"

NOMINATIONS_PER_YEAR_SQL = f"""
SELECT year, count(*)::BIGINT AS rows FROM ({AWARDS_VIEW_SQL}) WHERE year IS NOT NULL GROUP BY year
"""

BIG_FOUR_SQL = "SELECT term AS category, pos FROM vocab WHERE kind = 'big_four'"

BIG_FOUR_COUNTS_SQL = f"""
SELECT b.category, b.pos, (SELECT count(*) FROM ({AWARDS_VIEW_SQL}) v WHERE v.category = b.category)::BIGINT AS rows
FROM ({BIG_FOUR_SQL}) b
"""

BIG_FOUR_WIN_RATE_SQL = f"""
WITH r AS (SELECT * FROM ({AWARDS_VIEW_SQL}) WHERE category IN (SELECT category FROM ({BIG_FOUR_SQL})) AND artist IS NOT NULL),
s AS (SELECT artist, count(*)::BIGINT AS nominations, count(*) FILTER (WHERE winner)::BIGINT AS wins,
        count(winner) AS decided FROM r GROUP BY artist ORDER BY nominations DESC, artist LIMIT 10)
SELECT artist, row_number() OVER (ORDER BY win_rate DESC NULLS LAST, nominations DESC, artist)::INT AS rank,
  nominations, wins, win_rate
FROM (SELECT *, CASE WHEN decided > 0 THEN 100.0::DOUBLE * wins / decided END AS win_rate FROM s)
"""


def top_sql(view: str, column: str, k: int, where: str = "TRUE") -> str:
    return f"""
SELECT {column}, row_number() OVER (ORDER BY rows DESC, {column})::INT AS rank, rows FROM (
  SELECT {column}, count(*)::BIGINT AS rows FROM ({view}) WHERE {column} IS NOT NULL AND {where}
  GROUP BY {column} ORDER BY rows DESC, {column} LIMIT {k})
"""


_BIG4 = f"category IN (SELECT category FROM ({BIG_FOUR_SQL}))"
TOP_CATEGORIES_SQL = top_sql(AWARDS_VIEW_SQL, "category", 10)
TOP_CATEGORIES_20_SQL = top_sql(AWARDS_VIEW_SQL, "category", 20)
TOP_CATEGORIES_MISSING_ARTIST_SQL = top_sql("SELECT * FROM awards", "category", 10, "nominee IS NOT NULL AND artist IS NULL")
TOP_NOMINATED_ARTISTS_SQL = top_sql(AWARDS_VIEW_SQL, "artist", 10)
TOP_NOMINATED_ARTISTS_20_SQL = top_sql(AWARDS_VIEW_SQL, "artist", 20, "artist <> '(Various Artists)'")
TOP_WINNING_ARTISTS_SQL = top_sql(AWARDS_VIEW_SQL, "artist", 20, "winner AND artist <> '(Various Artists)'")
BIG_FOUR_TOP_NOMINEES_SQL = top_sql(AWARDS_VIEW_SQL, "artist", 10, _BIG4)
BIG_FOUR_TOP_WINNERS_SQL = top_sql(AWARDS_VIEW_SQL, "artist", 10, _BIG4 + " AND winner")
TOP_GENRES_SQL = top_sql(TRACKS_VIEW_SQL, "track_genre", 10)
TOP_GENRES_20_SQL = top_sql(TRACKS_VIEW_SQL, "track_genre", 20)
TOP_TRACK_ARTISTS_SQL = top_sql(TRACKS_VIEW_SQL, "artists", 10)

TRACKS_MISSING_ARTISTS_SQL = "SELECT * FROM tracks WHERE artists IS NULL"
AWARDS_MISSING_NOMINEE_SQL = "SELECT * FROM awards WHERE nominee IS NULL"
PREVIEW_TRACKS_SQL = "SELECT * FROM tracks ORDER BY row_ord LIMIT 5"
PREVIEW_AWARDS_SQL = "SELECT * FROM awards ORDER BY row_ord LIMIT 5"
DANCEABILITY_ENERGY_POINTS_SQL = f"SELECT danceability, energy FROM ({TRACKS_VIEW_SQL})"


def histogram_sql(values: str, bins: int, feature: str | None = None) -> str:
    """Brute-force histogram: each value is placed by comparing it to the bin edges."""
    feat = f"'{feature}' AS feature, " if feature else ""
    return f"""
WITH v AS ({values}),
s AS (SELECT CASE WHEN max(x) = min(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN max(x) = min(x) THEN min(x) + 0.5 ELSE max(x) END AS hi FROM v),
e AS (SELECT b.range::INT AS bin, lo + b.range * ((hi - lo) / {bins}) AS lower,
             lo + (b.range + 1) * ((hi - lo) / {bins}) AS upper, hi FROM s, range({bins}) b)
SELECT {feat}e.bin, e.lower, e.upper,
  (SELECT count(*) FROM v WHERE v.x >= e.lower AND (v.x < e.upper OR (e.bin = {bins - 1} AND v.x <= e.hi)))::BIGINT AS rows
FROM e
"""


POPULARITY_HISTOGRAM_SQL = histogram_sql(f"SELECT popularity::DOUBLE AS x FROM ({TRACKS_VIEW_SQL})", 50)
DURATION_HISTOGRAM_SQL = histogram_sql(
    f"SELECT duration_sec AS x FROM ({TRACKS_VIEW_SQL}) WHERE duration_sec < 600", 50)
FEATURE_HISTOGRAMS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({histogram_sql(f'SELECT {c}::DOUBLE AS x FROM ({TRACKS_VIEW_SQL})', 30, c)})"
    for c in AUDIO_FEATURES
)

POPULARITY_KDE_SQL = f"""
WITH v AS (SELECT popularity::DOUBLE AS p FROM ({TRACKS_VIEW_SQL})),
s AS (SELECT count(*) AS n, min(p) AS lo, max(p) AS hi, stddev_samp(p) AS sd FROM v),
h AS (SELECT *, sd * pow(n::DOUBLE, -0.2) AS bw FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT g.range::INT AS point, lo + g.range * (hi - lo) / 199 AS x, lo, hi, bw FROM h, range(200) g)
SELECT point, x, ((hi - lo) / 50) / bw * sum(exp(-0.5 * ((x - p) / bw) * ((x - p) / bw)) / sqrt(2 * pi())) AS density_count
FROM g, v GROUP BY point, x, lo, hi, bw
"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + ("CASE WHEN stddev_samp({a}) > 0 THEN 1.0::DOUBLE END" if a == b else f"corr({a}::DOUBLE, {b}::DOUBLE)").format(a=a)
    + f" AS corr FROM ({TRACKS_VIEW_SQL})"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)


def box_sql(view: str, group: str, value: str) -> str:
    return f"""
WITH v AS (SELECT {group} AS g, {value}::DOUBLE AS x FROM ({view}) WHERE {group} IS NOT NULL AND {value} IS NOT NULL),
q AS (SELECT g, count(*)::BIGINT AS rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g)
SELECT q.g AS {group}, rows, q1, median, q3, q3 - q1 AS iqr,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM q JOIN v ON q.g = v.g GROUP BY q.g, rows, q1, median, q3
"""


POPULARITY_BOX_BY_EXPLICIT_SQL = box_sql(TRACKS_VIEW_SQL, "explicit", "popularity")

_TOP5 = top_sql(TRACKS_VIEW_SQL, "track_genre", 5)
TOP_GENRE_DANCEABILITY_BOX_SQL = f"""
SELECT t.track_genre, t.rank, t.rows, b.q1, b.median, b.q3, b.iqr, b.whisker_low, b.whisker_high, b.outliers
FROM ({_TOP5}) t JOIN ({box_sql(TRACKS_VIEW_SQL, "track_genre", "danceability")}) b ON t.track_genre = b.track_genre
"""


UNRESOLVED_AWARD_CREDITS_SQL = f"""
SELECT a.row_ord, a.year, a.category, a.nominee, a.workers
FROM awards a JOIN ({RESOLVE_AWARD_ARTIST_SQL}) r ON a.row_ord = r.row_ord WHERE r.artist IS NULL
"""

FOLLOWER_COVERAGE_SQL = f"""
SELECT genre_category, count(*)::BIGINT AS records, count(*) FILTER (WHERE followers > 0)::BIGINT AS with_followers,
  100.0::DOUBLE * count(*) FILTER (WHERE followers > 0) / count(*) AS pct_with_followers
FROM ({MERGE_CATALOG_SQL.replace("ORDER BY artist_id LIMIT 100", "")}) GROUP BY genre_category
"""

CATEGORY_WIN_RATES_SQL = f"""
SELECT category, count(*)::BIGINT AS nominations, count(*) FILTER (WHERE winner)::BIGINT AS wins,
  CASE WHEN count(winner) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE winner) / count(winner) END AS win_rate
FROM ({AWARDS_VIEW_SQL}) WHERE category IS NOT NULL GROUP BY category
"""

TOP_INDIVIDUAL_ARTISTS_SQL = top_sql(
    f"SELECT unnest(list_distinct(list_transform(string_split(artists, ';'), lambda x: {strip_sql('x')}))) AS artist "
    f"FROM ({TRACKS_VIEW_SQL})",
    "artist", 10, "artist <> ''")

POPULARITY_BY_AWARD_OUTCOME_SQL = f"""
WITH t AS (
  SELECT track_id, max(is_nominated::INT) AS won, max(matched::INT) AS matched,
    max(popularity) AS popularity, max(danceability) AS danceability, max(energy) AS energy,
    max(popularity_tier) AS popularity_tier
  FROM ({MERGE_CATALOG_SQL.replace("SELECT (row_number()", "SELECT j.award_ord IS NOT NULL AS matched, (row_number()")})
  GROUP BY track_id
)
SELECT CASE WHEN won = 1 THEN 'won' WHEN matched = 1 THEN 'nominated' ELSE 'unmatched' END AS outcome,
  count(*)::BIGINT AS tracks, avg(popularity)::DOUBLE AS mean_popularity,
  avg(danceability)::DOUBLE AS mean_danceability, avg(energy)::DOUBLE AS mean_energy,
  100.0::DOUBLE * count(*) FILTER (WHERE popularity_tier = 'Popular') / count(*) AS pct_popular
FROM t GROUP BY 1
"""
