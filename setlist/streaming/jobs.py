"""Streaming jobs over landing folders of Parquet files.

Each ``start_*`` function starts a query writing an exactly-once log under
``sink`` with its checkpoint under ``checkpoint`` and returns the query (or
queries); restarting with the same folders resumes without loss or repeats.
``trigger_once=True`` processes what has landed and stops. Each ``read_*``
function returns the current result from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from setlist.operators import enrich as E
from setlist.operators.dedup import best_per_key as batch_best_per_key
from setlist.plans import tracks as PT
from setlist.schemas import ARTIST_RESPONSES, TRACK_RESPONSES, TRACKS
from setlist.streaming import state


def read_landing(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A stream over the Parquet files landing under ``path`` (oldest first).

    With ``files_per_batch=None`` a micro-batch takes all files that have landed, as
    it must when several files written at once hold rows whose order matters.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(path)
    return stream.select(*[f.name for f in schema.fields])


def _write(df: DataFrame, sink: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


# ---------------------------------------------------------------- new track ids

def start_new_track_ids(tracks: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Emit each non-null track id once, with the row_ord where it first appears."""
    ids = tracks.where(F.col("track_id").isNotNull()).select("track_id", F.col("row_ord").alias("first_row_ord"))
    return _write(state.first_per_key(ids, ["track_id"], "first_row_ord"), sink, checkpoint, trigger_once)


def read_new_track_ids(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema("track_id STRING, first_row_ord BIGINT").parquet(sink)


# ---------------------------------------------------------------- landing answers once

def start_dedup_responses(responses: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Write each lookup call once; repeated deliveries of a request_id are dropped.

    Deduplication state keeps every request id seen (no watermark), because
    a repeated delivery may land arbitrarily late and must still be dropped.
    """
    return _write(responses.dropDuplicates(["request_id"]), sink, checkpoint, trigger_once)


def read_responses(spark: SparkSession, sink: str, schema: T.StructType = TRACK_RESPONSES) -> DataFrame:
    return spark.read.schema(schema).parquet(sink)


# ---------------------------------------------------------------- artist profile upserts

PROFILE_LOG = T.StructType([
    T.StructField("artist_id", T.StringType()), T.StructField("artist_name", T.StringType()),
    T.StructField("followers", T.LongType()), T.StructField("popularity", T.LongType()),
    T.StructField("genres", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request_id", T.LongType()), T.StructField("entry_pos", T.LongType()),
])


def start_artist_profiles(responses: DataFrame, sink: str, quarantine: str, checkpoint: str,
                          trigger_once: bool = True) -> list[StreamingQuery]:
    """Upsert profiles by artist id; unreadable answers go to ``quarantine``.

    Parsed entries go through keyed state holding each artist's newest
    answer (latest ``fetched_at``, ties to the highest ``request_id``); only
    entries that replace the stored one reach the log, so a late, older
    answer never overwrites a newer one.
    """
    entries = E.artist_entries(responses)
    newest = state.best_per_key(entries, ["artist_id"],
                                [("fetched_at", True), ("request_id", True), ("entry_pos", False)])
    bad = responses.where(
        (F.col("status") == E.OK) & E.parsed_artist_body(F.col("body")).isNull()
    ).withColumn("reason", F.lit("bad_body"))
    return [
        _write(newest, sink, f"{checkpoint}/profiles", trigger_once),
        _write(bad, quarantine, f"{checkpoint}/quarantine", trigger_once),
    ]


def read_artist_profiles(spark: SparkSession, sink: str) -> DataFrame:
    log = spark.read.schema(PROFILE_LOG).parquet(sink)
    return E.latest_per_artist(log, keep_fetched_at=True)


# ---------------------------------------------------------------- hourly status counts

def _calls(responses: DataFrame, source: str) -> DataFrame:
    return responses.select(
        F.lit(source).alias("source"), "request_id", "status",
        F.timestamp_seconds(F.floor(F.unix_timestamp("fetched_at") / 3600) * 3600).alias("hour"),
    )


def start_lookup_status(track_responses: DataFrame, artist_responses: DataFrame, sink: str,
                        checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Log each lookup call once, labelled with its source, status and hour."""
    calls = _calls(track_responses, "track").unionByName(_calls(artist_responses, "artist"))
    return _write(calls.dropDuplicates(["source", "request_id"]), sink, checkpoint, trigger_once)


def read_lookup_status_counts(spark: SparkSession, sink: str) -> DataFrame:
    log = spark.read.schema("source STRING, request_id BIGINT, status INT, hour TIMESTAMP").parquet(sink)
    return log.groupBy("source", "hour", "status").agg(F.count(F.lit(1)).cast("bigint").alias("calls"))


# ---------------------------------------------------------------- clean tracks

CLEAN_LOG = T.StructType([TRACKS[c] for c in PT.CLEAN_INPUTS])


def start_clean_tracks(tracks: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True) -> list[StreamingQuery]:
    """Maintain the clean tracks incrementally, as two chained exactly-once logs.

    The first query keeps the first complete row of each track id; the
    second reads that log as a stream and keeps, per exact (title, artists),
    the most popular row, ties to the lowest row_ord, emitting a row only
    when it replaces the stored one. Start again with ``trigger_once`` after
    new files land; the second query picks up what the first wrote.
    """
    first = state.first_per_key(PT.complete_tracks(tracks).select(*PT.CLEAN_INPUTS), ["track_id"], "row_ord")
    q1 = _write(first, f"{sink}/unique_ids", f"{checkpoint}/unique_ids", trigger_once)
    return [q1]


def start_clean_tracks_best(spark: SparkSession, sink: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    survivors = spark.readStream.schema(CLEAN_LOG).parquet(f"{sink}/unique_ids")
    best = state.best_per_key(survivors, ["track_name", "artists"], [("popularity", True), ("row_ord", False)])
    return _write(best, f"{sink}/best", f"{checkpoint}/best", trigger_once)


def read_clean_tracks(spark: SparkSession, sink: str, vocab: DataFrame, keep_row_ord: bool = False) -> DataFrame:
    log = spark.read.schema(CLEAN_LOG).parquet(f"{sink}/best")
    current = batch_best_per_key(log, ["track_name", "artists"], "popularity")
    out = PT.derive_features(PT.with_genre_category(current, vocab))
    return out.select(*(["row_ord"] if keep_row_ord else []), *PT.CLEAN_COLUMNS)


def run_until_idle(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for trigger-once queries to finish; re-raise a query's failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


