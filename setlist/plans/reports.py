"""Reports over the raw tables, the analysis views and the merged catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from setlist import vocab as V
from setlist.operators import stats as S
from setlist.operators.cleaning import drop_rows_any_null
from setlist.operators.dedup import duplicate_count
from setlist.operators.joins import NOT_APPLICABLE
from setlist.operators.topk import top_values
from setlist.plans.awards import ANALYSIS_COLUMNS, VARIOUS_ARTISTS, new_artists_filled
from setlist.schemas import TRACK_DATA_COLUMNS

DESCRIBE_COLUMNS = [
    "popularity", "duration_ms", "danceability", "energy", "key", "loudness", "mode",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "time_signature",
]
AUDIO_FEATURES = ["danceability", "energy", "acousticness", "instrumentalness", "valence", "tempo"]
CORRELATION_COLUMNS = [
    "popularity", "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "duration_sec",
]
COHORT_COLUMNS = AUDIO_FEATURES + ["popularity", "duration_sec"]
POPULAR_MIN = 90


# ---------------------------------------------------------------- profiles

def table_profile(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    cols = ["table_name", "column_name", "position", "data_type", "non_null", "table_rows", "table_columns"]
    return S.column_profile(tracks, "tracks").select(*cols).unionByName(
        S.column_profile(awards, "awards").select(*cols)
    )


def null_counts(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    cols = ["table_name", "column_name", "nulls"]
    return S.column_profile(tracks, "tracks").select(*cols).unionByName(
        S.column_profile(awards, "awards").select(*cols)
    )


def quality_audit(df: DataFrame) -> DataFrame:
    return S.column_profile(df, distinct=True, longest=True).select(
        "column_name", "position", "non_null", "nulls", "distinct_values", "longest_text"
    )


def duplicate_track_id_count(tracks: DataFrame) -> DataFrame:
    complete = drop_rows_any_null(tracks, TRACK_DATA_COLUMNS)
    return complete.agg(
        (F.count(F.lit(1)) - F.count_distinct("track_id")).cast("bigint").alias("duplicate_track_ids")
    )


def duplicate_row_count(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    t = duplicate_count(drop_rows_any_null(tracks, TRACK_DATA_COLUMNS), TRACK_DATA_COLUMNS)
    a = duplicate_count(new_artists_filled(awards), ANALYSIS_COLUMNS)
    return t.select(F.lit("tracks").alias("table_name"), F.col("duplicates").alias("duplicate_rows")).unionByName(
        a.select(F.lit("awards").alias("table_name"), F.col("duplicates").alias("duplicate_rows"))
    )


DISTINCT_TRACK_COLUMNS = ["artists", "album_name", "track_name", "track_id", "track_genre"]
DISTINCT_AWARD_COLUMNS = ["category", "artist", "nominee"]


def _distinct_rows(df: DataFrame, table: str, columns, approx: bool) -> DataFrame:
    if approx:
        aggs = [F.approx_count_distinct(c, 0.01).alias(c) for c in columns]
    else:
        aggs = [F.count_distinct(c).alias(c) for c in columns]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n")) for c in columns])
    return wide.select(F.explode(entries).alias("e")).select(
        F.lit(table).alias("table_name"), "e.column_name", F.col("e.n").alias("distinct_values")
    )


def distinct_counts(tracks_view: DataFrame, awards_view: DataFrame, approx: bool = False) -> DataFrame:
    out = _distinct_rows(tracks_view, "tracks", DISTINCT_TRACK_COLUMNS, approx).unionByName(
        _distinct_rows(awards_view, "awards", DISTINCT_AWARD_COLUMNS, approx)
    )
    if approx:
        out = out.withColumnRenamed("distinct_values", "distinct_estimate")
    return out


def value_shares(tracks_view: DataFrame, awards_view: DataFrame) -> DataFrame:
    t = S.value_shares(tracks_view, "explicit").select(F.lit("tracks").alias("table_name"), F.lit("explicit").alias("column_name"), "*")
    a = S.value_shares(awards_view, "winner").select(F.lit("awards").alias("table_name"), F.lit("winner").alias("column_name"), "*")
    return t.unionByName(a)


def describe_numeric(tracks_view: DataFrame, quantiles: str = "exact") -> DataFrame:
    return S.describe(tracks_view, DESCRIBE_COLUMNS, quantiles=quantiles)


def popular_cohort_summary(tracks_view: DataFrame) -> DataFrame:
    return S.describe(tracks_view.where(F.col("popularity") > POPULAR_MIN), COHORT_COLUMNS)


def cohort_mean_comparison(tracks_view: DataFrame) -> DataFrame:
    popular = F.col("popularity") > POPULAR_MIN
    rest = F.col("popularity") <= POPULAR_MIN
    aggs = []
    for c in AUDIO_FEATURES:
        aggs += [F.avg(F.when(popular, F.col(c))).alias(f"{c}__p"), F.avg(F.when(rest, F.col(c))).alias(f"{c}__r")]
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__p").alias("mean_popular"), F.col(f"{c}__r").alias("mean_rest"))
        for c in AUDIO_FEATURES
    ])
    return tracks_view.agg(*aggs).select(F.explode(entries).alias("e")).select("e.*")


# ---------------------------------------------------------------- awards

def award_year_range(awards_view: DataFrame) -> DataFrame:
    return awards_view.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def nominations_per_year(awards_view: DataFrame) -> DataFrame:
    return awards_view.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("rows")
    )


def big_four_rows(awards_view: DataFrame, vocab: DataFrame) -> DataFrame:
    return awards_view.join(V.big_four(vocab).select("category"), "category", "left_semi")


def big_four_counts(awards_view: DataFrame, vocab: DataFrame) -> DataFrame:
    counts = awards_view.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    return V.big_four(vocab).join(counts, "category", "left").select(
        "category", "pos", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def big_four_win_rate(awards_view: DataFrame, vocab: DataFrame, k: int = 10) -> DataFrame:
    rows = big_four_rows(awards_view, vocab).where(F.col("artist").isNotNull())
    stats = rows.groupBy("artist").agg(
        F.count(F.lit(1)).alias("nominations"),
        F.count_if(F.col("winner")).alias("wins"),
        F.count(F.col("winner")).alias("_decided"),
    )
    top = stats.orderBy(F.col("nominations").desc(), F.col("artist").asc()).limit(k)
    rate = F.when(F.col("_decided") > 0, F.lit(100.0) * F.col("wins") / F.col("_decided"))
    top = top.withColumn("win_rate", rate)
    order = Window.orderBy(F.col("win_rate").desc_nulls_last(), F.col("nominations").desc(), F.col("artist").asc())
    return top.select(
        "artist", F.row_number().over(order).cast("int").alias("rank"),
        F.col("nominations").cast("bigint").alias("nominations"), F.col("wins").cast("bigint").alias("wins"), "win_rate",
    )


def without_compilations(awards_view: DataFrame) -> DataFrame:
    return awards_view.where(F.col("artist") != VARIOUS_ARTISTS)


def raw_missing_artist(awards: DataFrame) -> DataFrame:
    return awards.where(F.col("nominee").isNotNull() & F.col("artist").isNull())


# ---------------------------------------------------------------- distributions

def popularity_histogram(tracks_view: DataFrame, bins: int = 50) -> DataFrame:
    long_df = S.to_long(tracks_view, ["popularity"], "feature")
    return S.histogram(long_df, bins).drop("feature")


def duration_histogram(tracks_view: DataFrame, bins: int = 50) -> DataFrame:
    under = tracks_view.where(F.col("duration_sec") < 600)
    return S.histogram(S.to_long(under, ["duration_sec"], "feature"), bins).drop("feature")


def feature_histograms(tracks_view: DataFrame, bins: int = 30) -> DataFrame:
    return S.histogram(S.to_long(tracks_view, AUDIO_FEATURES, "feature"), bins)


def popularity_kde(tracks_view: DataFrame) -> DataFrame:
    return S.kernel_density(S.to_long(tracks_view, ["popularity"], "feature")).drop("feature")


def correlation_matrix(tracks_view: DataFrame) -> DataFrame:
    return S.correlation_matrix(tracks_view, CORRELATION_COLUMNS)


def popularity_box_by_explicit(tracks_view: DataFrame) -> DataFrame:
    return S.box_stats(tracks_view.where(F.col("explicit").isNotNull()), "explicit", "popularity",
                       few_groups=True)


def top_genre_danceability_box(tracks_view: DataFrame, k: int = 5) -> DataFrame:
    top = top_values(tracks_view, "track_genre", k)
    rows = tracks_view.join(top.select("track_genre"), "track_genre", "left_semi")
    box = S.box_stats(rows, "track_genre", "danceability", few_groups=True).drop("rows")
    return top.join(box, "track_genre").select(
        "track_genre", "rank", "rows", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers"
    )


# ---------------------------------------------------------------- merged catalogue

def shares(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """``(column, count_name, pct)``: rows per value and their percentage of all rows.

    The total is a window over the per-value counts, so one task sees one
    row per distinct value; meant for columns with a bounded domain (genre
    categories, award categories, flags), never for free text or ids.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(column, F.col(count_name).cast("bigint").alias(count_name),
                         (F.lit(100.0) * F.col(count_name) / total).alias("pct"))


CUBE_LABELS = ["genre_category", "duration_label", "popularity_tier", "inferred_mood"]


def dashboard_cube(tracks_clean: DataFrame) -> DataFrame:
    """Track counts and means for each combination of labels and all subtotals, which read ``All``.

    Tracks are summed once per combination; the subtotals are made from these few
    rows. A null label is a value of its own, told from a subtotal by its grouping.
    """
    means = ["popularity", "danceability", "energy"]
    sums = tracks_clean.groupBy(*CUBE_LABELS).agg(
        F.count("*").alias("tracks"), F.count_if("explicit").alias("explicit_tracks"), F.count_if("likely_live").alias("live_tracks"),
        *[F.sum(c).alias(c) for c in means])
    counts = ["tracks", "explicit_tracks", "live_tracks"]
    cube = sums.cube(*CUBE_LABELS).agg(
        *[F.grouping(c).alias(f"all_{c}") for c in CUBE_LABELS], *[F.sum(c).alias(c) for c in counts],
        *[(F.sum(c) / F.sum("tracks")).alias(f"mean_{c}") for c in means])
    labels = [F.when(F.col(f"all_{c}") == 1, F.lit("All")).otherwise(F.col(c)).alias(c) for c in CUBE_LABELS]
    return cube.where("tracks > 0").select(*labels, *counts, *[f"mean_{c}" for c in means])


def top_artists_by_followers(merged: DataFrame, k: int = 10) -> DataFrame:
    best = merged.where(F.col("followers") > 0).groupBy("artists").agg(F.max("followers").alias("followers"))
    order = [F.col("followers").desc(), F.col("artists").asc()]
    top = best.orderBy(*order).limit(k)
    return top.select(
        "artists", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("followers").cast("bigint").alias("followers"),
        (F.col("followers") / F.lit(1_000_000.0)).alias("followers_millions"),
    )




# ---------------------------------------------------------------- further catalogue reports

def unresolved_award_credits(resolved: DataFrame, awards: DataFrame) -> DataFrame:
    """Credited award rows whose artist could not be recovered from any field."""
    missing = resolved.where(F.col("artist").isNull()).select("row_ord")
    return awards.join(missing, "row_ord", "left_semi").select(
        "row_ord", "year", "category", "nominee", "workers"
    )


def follower_coverage(merged: DataFrame) -> DataFrame:
    """Per genre category: merged records, those with followers, and their share."""
    return merged.groupBy("genre_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("followers") > 0).cast("bigint").alias("with_followers"),
    ).withColumn("pct_with_followers", F.lit(100.0) * F.col("with_followers") / F.col("records"))


def category_win_rates(awards_view: DataFrame) -> DataFrame:
    """Per award category: nominations, wins and the win percentage of decided rows."""
    stats = awards_view.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("nominations"),
        F.count_if(F.col("winner")).cast("bigint").alias("wins"),
        F.count("winner").alias("_decided"),
    )
    return stats.select(
        "category", "nominations", "wins",
        F.when(F.col("_decided") > 0, F.lit(100.0) * F.col("wins") / F.col("_decided")).alias("win_rate"),
    )


def individual_artists(tracks_view: DataFrame) -> DataFrame:
    """One row per track row and artist named in its credit (split at ';', stripped)."""
    from setlist.functions.text import strip_ws
    names = F.array_distinct(F.transform(F.split("artists", ";"), strip_ws))
    return tracks_view.select(F.explode(names).alias("artist")).where(F.col("artist") != "")


def popularity_by_award_outcome(merged: DataFrame) -> DataFrame:
    """Per award outcome of a clean track: tracks, mean popularity and features.

    ``merged`` has the flag ``matched``: the row's title has an award.

    A track is ``won`` when one of its merged rows holds a winning
    nomination, ``nominated`` when its title matched an award but none won,
    ``unmatched`` otherwise. Track attributes repeat on every merged row of
    the track, so the first grouping (by track id, unique among clean
    tracks) reads them with ``max``; both groupings combine map-side.
    """
    per_track = merged.groupBy("track_id").agg(
        F.max(F.col("is_nominated").cast("int")).alias("_won"),
        F.max(F.col("matched").cast("int")).alias("_matched"),
        *[F.max(c).alias(c) for c in ("popularity", "danceability", "energy", "popularity_tier")],
    )
    outcome = (
        F.when(F.col("_won") == 1, F.lit("won"))
        .when(F.col("_matched") == 1, F.lit("nominated"))
        .otherwise(F.lit("unmatched"))
    )
    return per_track.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("tracks"),
        F.avg("popularity").alias("mean_popularity"),
        F.avg("danceability").alias("mean_danceability"),
        F.avg("energy").alias("mean_energy"),
        (F.lit(100.0) * F.count_if(F.col("popularity_tier") == "Popular") / F.count(F.lit(1))).alias("pct_popular"),
    )
