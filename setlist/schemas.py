"""Declared schemas of the catalogue inputs and outputs.

Inputs are always read with these schemas, never inferred, so a missing or
retyped column fails at read time instead of somewhere downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_SIMPLE = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
}


def struct(spec: str) -> T.StructType:
    """Build a flat, all-nullable ``StructType`` from ``"name TYPE, ..."``."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE[type_name.upper()], True))
    return T.StructType(fields)


TRACK_COLUMNS = (
    "track_id STRING, artists STRING, album_name STRING, track_name STRING, popularity BIGINT, "
    "duration_ms BIGINT, explicit BOOLEAN, danceability DOUBLE, energy DOUBLE, key BIGINT, "
    "loudness DOUBLE, mode BIGINT, speechiness DOUBLE, acousticness DOUBLE, "
    "instrumentalness DOUBLE, liveness DOUBLE, valence DOUBLE, tempo DOUBLE, "
    "time_signature BIGINT, track_genre STRING"
)
TRACKS = struct("row_ord BIGINT, " + TRACK_COLUMNS)
TRACK_DATA_COLUMNS = [f.name for f in TRACKS.fields if f.name != "row_ord"]

AWARDS = struct(
    "row_ord BIGINT, year BIGINT, title STRING, published_at STRING, updated_at STRING, "
    "category STRING, nominee STRING, artist STRING, workers STRING, img STRING, winner BOOLEAN"
)
AWARD_DATA_COLUMNS = [f.name for f in AWARDS.fields if f.name != "row_ord"]

VOCAB = struct("kind STRING, pos BIGINT, term STRING, grp STRING")

ARTIST_REF = T.StructType([T.StructField("id", T.StringType(), True)])
TRACK_ANSWER = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("artists", T.ArrayType(ARTIST_REF, True), True),
    ]
)

_RESPONSE_HEAD = [
    T.StructField("request_id", T.LongType(), True),
    T.StructField("batch_no", T.LongType(), True),
    T.StructField("requested_ids", T.ArrayType(T.StringType(), True), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("retry_after", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
]
TRACK_RESPONSES = T.StructType(
    _RESPONSE_HEAD + [T.StructField("tracks", T.ArrayType(TRACK_ANSWER, True), True)]
)
ARTIST_RESPONSES = T.StructType(_RESPONSE_HEAD + [T.StructField("body", T.StringType(), True)])

# One entry of the ``artists`` array of an artist lookup answer.
ARTIST_ENTRY = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField(
            "followers", T.StructType([T.StructField("total", T.LongType(), True)]), True
        ),
        T.StructField("popularity", T.LongType(), True),
        T.StructField("genres", T.ArrayType(T.StringType(), True), True),
    ]
)
ARTIST_BODY = T.StructType([T.StructField("artists", T.ArrayType(ARTIST_ENTRY, True), True)])

CLEAN_TRACKS = struct(
    "track_id STRING, artists STRING, album_name STRING, track_name STRING, popularity BIGINT, "
    "explicit BOOLEAN, danceability DOUBLE, energy DOUBLE, genre_category STRING, "
    "duration_minutes BIGINT, duration_label STRING, popularity_tier STRING, "
    "inferred_mood STRING, likely_live BOOLEAN"
)
CLEAN_AWARDS = struct(
    "year BIGINT, title STRING, category STRING, nominee STRING, artist STRING, is_nominated BOOLEAN"
)
ARTIST_PROFILES = struct(
    "artist_id STRING, artist_name STRING, followers BIGINT, popularity BIGINT, genres STRING"
)
MERGED = struct(
    "record_id BIGINT, track_id STRING, artists STRING, album_name STRING, track_name STRING, "
    "popularity BIGINT, explicit BOOLEAN, danceability DOUBLE, energy DOUBLE, "
    "genre_category STRING, duration_minutes BIGINT, duration_label STRING, "
    "popularity_tier STRING, inferred_mood STRING, likely_live BOOLEAN, title STRING, "
    "category STRING, is_nominated BOOLEAN, followers BIGINT"
)

TABLE_SCHEMAS = {
    "tracks": TRACKS,
    "awards": AWARDS,
    "vocab": VOCAB,
    "track_responses": TRACK_RESPONSES,
    "artist_responses": ARTIST_RESPONSES,
}
