"""Artist enrichment over landed lookup answers.

Lookups are planned as numbered batches of ids, answers land as rows of
``track_responses`` (nested arrays) and ``artist_responses`` (raw JSON text).
Everything here is expressed as explodes, semi/anti joins and grouped
aggregates over those tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from setlist.operators.dedup import assign_record_id
from setlist.schemas import ARTIST_BODY

OK = 200


def distinct_track_ids(tracks: DataFrame) -> DataFrame:
    """``(track_id, first_row_ord)``: non-null ids with their lowest ``row_ord``."""
    return (
        tracks.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.min("row_ord").alias("first_row_ord"))
    )


def key_batches(keys: DataFrame, order: str, size: int = 50) -> DataFrame:
    """Number keys ``seq`` 0..n-1 in ``order`` and cut them into batches of ``size``.

    ``batch_no = floor(seq / size) + 1``, so 101 keys give 50, 50 and 1.
    """
    numbered = assign_record_id(keys, order, name="seq")
    return numbered.select(
        *keys.columns, "seq", (F.floor(F.col("seq") / size) + 1).cast("bigint").alias("batch_no")
    )


def track_artist_ids(track_responses: DataFrame) -> DataFrame:
    """Distinct non-empty artist ids named in successful track answers."""
    tracks = track_responses.where(F.col("status") == OK).select(
        F.explode("tracks").alias("t")
    )
    artists = tracks.where(F.col("t").isNotNull()).select(F.explode("t.artists").alias("a"))
    ids = artists.where(F.col("a").isNotNull()).select(F.col("a.id").alias("artist_id"))
    return ids.where(F.col("artist_id").isNotNull() & (F.col("artist_id") != "")).distinct()


def cap_ids(ids: DataFrame, limit: int | None, key: str = "artist_id") -> DataFrame:
    """The ``limit`` smallest ids in byte order (all of them when ``limit`` is None)."""
    if limit is None:
        return ids
    return ids.orderBy(key).limit(limit)


def parsed_artist_body(body: Column) -> Column:
    """The ``artists`` array of an answer body; null unless the body is a JSON
    object whose ``artists`` is an array (malformed text parses to null)."""
    return F.from_json(body, ARTIST_BODY)["artists"]


def artist_entries(artist_responses: DataFrame) -> DataFrame:
    """Usable artist entries of successful answers, one row per entry.

    ``(artist_id, artist_name, followers, popularity, genres, fetched_at,
    request_id, entry_pos)``; null entries and entries without a non-empty id
    are skipped. ``genres`` is the list joined by ``", "``, ``''`` when
    absent. ``entry_pos`` is the entry's place in its answer.
    """
    answers = artist_responses.where(F.col("status") == OK).select(
        "request_id", "fetched_at", F.posexplode(parsed_artist_body(F.col("body"))).alias("entry_pos", "e")
    )
    usable = answers.where(
        F.col("e").isNotNull() & F.col("e.id").isNotNull() & (F.col("e.id") != "")
    )
    return usable.select(
        F.col("e.id").alias("artist_id"),
        F.col("e.name").alias("artist_name"),
        F.col("e.followers.total").alias("followers"),
        F.col("e.popularity").alias("popularity"),
        F.coalesce(F.concat_ws(", ", F.col("e.genres")), F.lit("")).alias("genres"),
        "fetched_at",
        "request_id",
        F.col("entry_pos").cast("bigint").alias("entry_pos"),
    )


PROFILE_COLUMNS = ["artist_id", "artist_name", "followers", "popularity", "genres"]


def latest_per_artist(entries: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One entry per artist: latest ``fetched_at``, ties to the highest
    ``request_id``, then to the first entry of that answer."""
    fields = PROFILE_COLUMNS[1:] + (["fetched_at"] if keep_fetched_at else [])
    agg = entries.groupBy("artist_id").agg(
        F.max_by(F.struct(*fields), F.struct("fetched_at", "request_id", -F.col("entry_pos"))).alias("_p")
    )
    return agg.select("artist_id", *[F.col("_p")[c].alias(c) for c in fields])


def profile_history(entries: DataFrame) -> DataFrame:
    """Every version of each artist's profile with the time it was valid.

    A version is a run of answers, ordered by ``fetched_at`` and ``request_id``,
    that agree in all values; one that returns to earlier values is new. Repeated
    deliveries of an answer count once. Answers of one artist are ordered in one
    task; they are as many as the lookups made for that artist.
    """
    values = PROFILE_COLUMNS[1:]
    answers = entries.groupBy("artist_id", "request_id").agg(
        F.min_by(F.struct("fetched_at", *values), "entry_pos").alias("answer")).select("artist_id", "request_id", "answer.*")
    in_order = Window.partitionBy("artist_id").orderBy("fetched_at", "request_id")
    state = F.struct(*values)
    starts = F.coalesce(~F.lag(state).over(in_order).eqNullSafe(state), F.lit(True))
    runs = answers.withColumn("starts", starts.cast("long")).withColumn("version", F.sum("starts").over(in_order))
    versions = runs.groupBy("artist_id", "version").agg(
        *[F.first(c).alias(c) for c in values], F.min("fetched_at").alias("valid_from"), F.count("*").alias("answers"))
    by_version = Window.partitionBy("artist_id").orderBy("version")
    return versions.select(
        "artist_id", "version", *values, "valid_from", F.lead("valid_from").over(by_version).alias("valid_to"), "answers",
        (F.col("followers") - F.lag("followers").over(by_version)).alias("followers_gained"))


def flatten_artist_profiles(artist_responses: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Artist profiles from the answers, restricted to ``ids`` when given."""
    entries = artist_entries(artist_responses)
    if ids is not None:
        entries = entries.join(ids.select("artist_id"), "artist_id", "left_semi")
    return latest_per_artist(entries)


def _failure_reason(status: Column) -> Column:
    return (
        F.when(status == 429, "rate_limited")
        .when(status.between(500, 599), "server_error")
        .otherwise("other_status")
    )


def _classified(responses: DataFrame, source: str, body_checked: bool) -> DataFrame:
    ok_status = F.col("status") == OK
    if body_checked:
        good_body = parsed_artist_body(F.col("body")).isNotNull()
        failed = ~ok_status | ~F.coalesce(good_body, F.lit(False))
        reason = F.when(~ok_status, _failure_reason(F.col("status"))).otherwise("bad_body")
    else:
        failed = ~ok_status
        reason = _failure_reason(F.col("status"))
    return responses.select(
        F.lit(source).alias("source"), "request_id", "batch_no", "status", "retry_after",
        "fetched_at", failed.alias("_failed"), F.when(failed, reason).alias("reason"),
    )


def lookup_error_rows(track_responses: DataFrame, artist_responses: DataFrame) -> DataFrame:
    """Failed or unreadable answers, one row per ``(source, request_id)``.

    ``resolved`` tells whether a later good answer exists for the same
    source and batch. Repeated deliveries collapse to one row.
    """
    rows = _classified(track_responses, "track", False).unionByName(
        _classified(artist_responses, "artist", True)
    )
    last_ok = rows.where(~F.col("_failed")).groupBy("source", "batch_no").agg(
        F.max("fetched_at").alias("_last_ok")
    )
    failures = rows.where(F.col("_failed")).groupBy("source", "request_id").agg(
        F.min(F.struct("batch_no", "status", "retry_after", "fetched_at", "reason")).alias("f")
    ).select("source", "request_id", "f.*")
    return failures.join(last_ok, ["source", "batch_no"], "left").select(
        "source", "request_id", "batch_no", "status", "retry_after", "fetched_at", "reason",
        F.coalesce(F.col("_last_ok") > F.col("fetched_at"), F.lit(False)).alias("resolved"),
    )


def answered_track_ids(track_responses: DataFrame) -> DataFrame:
    """Ids with a non-null entry in a successful track answer."""
    entries = track_responses.where(F.col("status") == OK).select(F.explode("tracks").alias("t"))
    return entries.where(F.col("t").isNotNull() & F.col("t.id").isNotNull()).select(
        F.col("t.id").alias("track_id")
    ).distinct()


def missing_track_lookups(tracks: DataFrame, track_responses: DataFrame) -> DataFrame:
    """Catalogue track ids that still lack a successful answer."""
    return distinct_track_ids(tracks).join(answered_track_ids(track_responses), "track_id", "left_anti")
