"""Reference SQL (DuckDB dialect) for lookups and the merged catalogue."""

from setlist.plans.awards_sql import CLEAN_AWARDS_WITH_ORD_SQL, strip_sql
from setlist.plans.tracks_sql import CLEAN_TRACKS_WITH_ORD_SQL

TRACK_ARTIST_IDS_SQL = """
SELECT DISTINCT a.id AS artist_id FROM (
  SELECT unnest(t.artists) AS a FROM (
    SELECT unnest(tracks) AS t FROM track_responses WHERE status = 200) WHERE t IS NOT NULL)
WHERE a IS NOT NULL AND a.id IS NOT NULL AND a.id <> ''
"""

_ENTRY_TYPE = ('[{"id":"VARCHAR","name":"VARCHAR","followers":{"total":"BIGINT"},'
               '"popularity":"BIGINT","genres":["VARCHAR"]}]')

GOOD_BODY_SQL = ("(body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' "
                 "AND coalesce(json_type(body, '$.artists') = 'ARRAY', false))")

ARTIST_ENTRIES_SQL = f"""
SELECT e.id AS artist_id, e.name AS artist_name, e.followers.total AS followers,
  e.popularity AS popularity, coalesce(array_to_string(e.genres, ', '), '') AS genres,
  fetched_at, request_id, entry_pos
FROM (
  SELECT request_id, fetched_at, unnest(a) AS e, generate_subscripts(a, 1) AS entry_pos FROM (
    SELECT request_id, fetched_at, from_json(json_extract(body, '$.artists'), '{_ENTRY_TYPE}') AS a
    FROM artist_responses WHERE status = 200 AND {GOOD_BODY_SQL}))
WHERE e IS NOT NULL AND e.id IS NOT NULL AND e.id <> ''
"""

FETCH_ARTIST_PROFILES_SQL = f"""
WITH capped AS (SELECT artist_id FROM ({TRACK_ARTIST_IDS_SQL}) ORDER BY artist_id LIMIT 100)
SELECT artist_id, artist_name, followers, popularity, genres
FROM ({ARTIST_ENTRIES_SQL})
WHERE artist_id IN (SELECT artist_id FROM capped)
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, request_id DESC, entry_pos) = 1
"""

ARTIST_FOLLOWERS_SQL = f"SELECT artist_id, artist_name, followers FROM ({FETCH_ARTIST_PROFILES_SQL})"


def _key(expr: str) -> str:
    return strip_sql(f"lower({expr})")


MERGE_CATALOG_SQL = f"""
WITH t AS ({CLEAN_TRACKS_WITH_ORD_SQL}),
a AS ({CLEAN_AWARDS_WITH_ORD_SQL}),
p AS ({FETCH_ARTIST_PROFILES_SQL}),
f AS (
  SELECT k, followers FROM (SELECT {_key('artist_name')} AS k, artist_id, followers FROM p)
  WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY artist_id) = 1
),
j AS (
  SELECT t.*, a.row_ord AS award_ord, coalesce(a.title, 'No Aplicable') AS title,
    coalesce(a.category, 'No Aplicable') AS category, coalesce(a.is_nominated, false) AS is_nominated
  FROM t LEFT JOIN a ON {_key('t.track_name')} = {_key('a.nominee')}
)
SELECT (row_number() OVER (ORDER BY j.row_ord, j.award_ord NULLS FIRST) - 1)::BIGINT AS record_id,
  track_id, artists, album_name, track_name, popularity, explicit, danceability, energy,
  genre_category, duration_minutes, duration_label, popularity_tier, inferred_mood, likely_live,
  title, category, is_nominated, coalesce(f.followers, 0)::BIGINT AS followers
FROM j LEFT JOIN f ON {_key("split_part(j.artists, ',', 1)")} = f.k
"""

GENRE_DISTRIBUTION_SQL = f"""
SELECT genre_category, count(*)::BIGINT AS rows, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM ({MERGE_CATALOG_SQL}) GROUP BY genre_category
"""

NOMINATIONS_BY_CATEGORY_SQL = f"""
SELECT category, count(*)::BIGINT AS rows, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM ({MERGE_CATALOG_SQL}) WHERE category <> 'No Aplicable' GROUP BY category
"""

TOP_ARTISTS_BY_FOLLOWERS_SQL = f"""
SELECT artists, row_number() OVER (ORDER BY followers DESC, artists)::INT AS rank, followers,
  followers / 1000000.0::DOUBLE AS followers_millions
FROM (SELECT artists, max(followers)::BIGINT AS followers FROM ({MERGE_CATALOG_SQL})
      WHERE followers > 0 GROUP BY artists ORDER BY followers DESC, artists LIMIT 10)
"""

PLAN_TRACK_LOOKUP_BATCHES_SQL = """
SELECT track_id, first_row_ord, seq, (seq // 50 + 1)::BIGINT AS batch_no FROM (
  SELECT track_id, first_row_ord, (row_number() OVER (ORDER BY first_row_ord) - 1)::BIGINT AS seq
  FROM (SELECT track_id, min(row_ord) AS first_row_ord FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id))
"""

MISSING_TRACK_LOOKUPS_SQL = """
SELECT track_id, min(row_ord) AS first_row_ord FROM tracks
WHERE track_id IS NOT NULL AND track_id NOT IN (
  SELECT t.id FROM (SELECT unnest(tracks) AS t FROM track_responses WHERE status = 200)
  WHERE t IS NOT NULL AND t.id IS NOT NULL)
GROUP BY track_id
"""

LOOKUP_ERROR_ROWS_SQL = f"""
WITH r AS (
  SELECT 'track' AS source, request_id, batch_no, status, retry_after, fetched_at,
    status <> 200 AS failed, CASE WHEN status <> 200 THEN (CASE WHEN status = 429 THEN 'rate_limited'
      WHEN status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other_status' END) END AS reason
  FROM track_responses
  UNION ALL
  SELECT 'artist', request_id, batch_no, status, retry_after, fetched_at,
    status <> 200 OR NOT {GOOD_BODY_SQL},
    CASE WHEN status = 429 THEN 'rate_limited' WHEN status BETWEEN 500 AND 599 THEN 'server_error'
      WHEN status <> 200 THEN 'other_status' WHEN NOT {GOOD_BODY_SQL} THEN 'bad_body' END
  FROM artist_responses
)
SELECT DISTINCT f.source, f.request_id, f.batch_no, f.status, f.retry_after, f.fetched_at, f.reason,
  EXISTS (SELECT 1 FROM r g WHERE NOT g.failed AND g.source = f.source AND g.batch_no = f.batch_no
          AND g.fetched_at > f.fetched_at) AS resolved
FROM r f WHERE f.failed
"""
