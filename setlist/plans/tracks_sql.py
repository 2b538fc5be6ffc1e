"""Reference SQL (DuckDB dialect) for the track jobs, used to test them.

Each constant computes the same rows as the job of the same name over
views named after the input tables.
"""

from setlist.schemas import TRACK_DATA_COLUMNS

_FLOATS = ["danceability", "energy", "loudness", "speechiness", "acousticness",
           "instrumentalness", "liveness", "valence", "tempo"]



def is_nan_sql(c: str) -> str:
    """NaN test that DuckDB cannot fold away from Parquet column statistics."""
    return f"(lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))"


COMPLETE_TRACKS_SQL = "SELECT * FROM tracks WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in TRACK_DATA_COLUMNS] + [f"NOT {is_nan_sql(c)}" for c in _FLOATS]
)

CLEAN_TRACKS_WITH_ORD_SQL = f"""
WITH complete AS ({COMPLETE_TRACKS_SQL}),
unique_id AS (
  SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_ord) = 1
),
best AS (
  SELECT * FROM unique_id
  QUALIFY row_number() OVER (PARTITION BY track_name, artists ORDER BY popularity DESC, row_ord) = 1
),
genres AS (SELECT term, grp FROM vocab WHERE kind = 'genre'
  QUALIFY row_number() OVER (PARTITION BY term ORDER BY pos) = 1)
SELECT row_ord, track_id, artists, album_name, track_name, popularity, explicit, danceability, energy,
  CASE WHEN g.term IS NULL THEN 'Other' ELSE g.grp END AS genre_category,
  CAST(floor(duration_ms / 60000) AS BIGINT) AS duration_minutes,
  CASE WHEN duration_ms < 150000 THEN 'Short' WHEN duration_ms <= 300000 THEN 'Medium' ELSE 'Long' END
    AS duration_label,
  CASE WHEN popularity <= 30 THEN 'Niche' WHEN popularity BETWEEN 31 AND 70 THEN 'Moderate'
    ELSE 'Popular' END AS popularity_tier,
  CASE WHEN valence <= 0.3::DOUBLE THEN 'Melancholic'
    WHEN valence BETWEEN 0.31::DOUBLE AND 0.6::DOUBLE THEN 'Neutral' ELSE 'Upbeat' END AS inferred_mood,
  liveness > 0.8::DOUBLE AS likely_live
FROM best LEFT JOIN genres g ON best.track_genre = g.term
"""

CLEAN_TRACKS_SQL = f"SELECT * EXCLUDE (row_ord) FROM ({CLEAN_TRACKS_WITH_ORD_SQL})"

GENRE_CATEGORY_SHARES_SQL = f"""
SELECT genre_category, count(*)::BIGINT AS tracks,
  100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM ({CLEAN_TRACKS_SQL}) GROUP BY genre_category
"""

TRACKS_VIEW_SQL = f"""
SELECT DISTINCT {", ".join(TRACK_DATA_COLUMNS)}, duration_ms / 1000.0::DOUBLE AS duration_sec
FROM ({COMPLETE_TRACKS_SQL})
"""

PREPARE_TRACKS_FOR_ANALYSIS_SQL = TRACKS_VIEW_SQL
