"""Reference SQL (DuckDB dialect) for the award jobs, used to test them."""

# Unicode white space plus U+001C..U+001F, spelled out because RE2's \s is ASCII only.
WS_CLASS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


AWARDS_FILLED_SQL = """
SELECT * REPLACE (CASE WHEN artist IS NULL AND category = 'Best New Artist' THEN nominee ELSE artist END
  AS artist)
FROM awards WHERE nominee IS NOT NULL
"""

AWARDS_VIEW_SQL = f"""
SELECT year, {strip_sql('category')} AS category, {strip_sql('nominee')} AS nominee,
  {strip_sql('artist')} AS artist, winner
FROM (SELECT DISTINCT year, category, nominee, artist, winner FROM ({AWARDS_FILLED_SQL}))
"""

PREPARE_AWARDS_FOR_ANALYSIS_SQL = AWARDS_VIEW_SQL

_ROLES = "(SELECT string_agg(term, '|' ORDER BY pos) FROM vocab WHERE kind = 'role')"

RESOLVE_AWARD_ARTIST_SQL = f"""
WITH credited AS (
  SELECT * FROM awards
  WHERE nominee IS NOT NULL
    AND NOT (artist IS NULL AND workers IS NULL
             AND coalesce(category IN (SELECT term FROM vocab WHERE kind = 'classical'), false))
),
parts AS (
  SELECT *, {strip_sql("split_part(workers, ';', 1)")} AS seg,
    regexp_extract_all(workers, '(?i)([^;]+?){WS_CLASS}*,{WS_CLASS}*(?:' || {_ROLES} || ')', 1) AS found
  FROM credited
)
SELECT row_ord, coalesce(
  artist,
  CASE WHEN workers IS NULL THEN nominee END,
  CASE WHEN regexp_matches(workers, '\\(([^\\n]*?)\\)') THEN regexp_extract(workers, '\\(([^\\n]*?)\\)', 1) END,
  CASE WHEN NOT regexp_matches(workers, '[;,]') THEN workers END,
  CASE WHEN NOT contains(seg, ',') AND NOT regexp_matches(lower(seg), {_ROLES}) THEN seg END,
  CASE WHEN len(found) > 0 THEN array_to_string(list_transform(found, lambda x: {strip_sql('x')}), ', ') END
) AS artist
FROM parts
"""

CLEAN_AWARDS_WITH_ORD_SQL = f"""
SELECT a.row_ord, year, title, category, nominee,
  CASE WHEN r.artist = '(Various Artists)' THEN 'Various Artists' ELSE r.artist END AS artist,
  winner AS is_nominated
FROM awards a JOIN ({RESOLVE_AWARD_ARTIST_SQL}) r ON a.row_ord = r.row_ord
WHERE r.artist IS NOT NULL
"""

CLEAN_AWARDS_SQL = f"SELECT * EXCLUDE (row_ord) FROM ({CLEAN_AWARDS_WITH_ORD_SQL})"
