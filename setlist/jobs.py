"""One entry point per job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the catalogue's Parquet tables
(``tracks``, ``awards``, ``track_responses``, ``artist_responses`` and
``vocab``, one ``<name>.parquet`` each). Every job reads the tables it needs
with their declared schemas and returns a lazy DataFrame; jobs that write
(exports, table loads, streams) do so under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlist.operators import enrich as E
from setlist.operators.topk import preview_rows, top_values
from setlist.plans import awards as PA
from setlist.plans import catalog as PC
from setlist.plans import drivers, misspellings, network, songs
from setlist.plans import reports as R
from setlist.plans import tracks as PT
from setlist.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _tracks_view(spark, tables_dir) -> DataFrame:
    return PT.prepare_tracks_for_analysis(_t(spark, tables_dir).tracks)


def _awards_view(spark, tables_dir) -> DataFrame:
    return PA.prepare_awards_for_analysis(_t(spark, tables_dir).awards)


def merged(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    t = _t(spark, tables_dir)
    return PC.merged_from_inputs(t.tracks, t.awards, t.vocab, t.track_responses, t.artist_responses, **options)


# ---------------------------------------------------------------- cleaning and merging

def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete tracks, one per id and per title-artist pair, with derived labels."""
    t = _t(spark, tables_dir)
    return PT.clean_tracks(t.tracks, t.vocab)


def genre_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct clean songs in each genre category."""
    return R.shares(clean_tracks(spark, tables_dir), "genre_category", "tracks")


def resolve_award_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited artist of every award row with a nominee, recovered from the credits."""
    t = _t(spark, tables_dir)
    return PA.resolve_award_artist(t.awards, t.vocab).select("row_ord", "artist")


def clean_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award rows with a recoverable artist, in six columns."""
    t = _t(spark, tables_dir)
    return PA.clean_awards(t.awards, t.vocab)


def fetch_artist_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of the first 100 artist ids named by successful track lookups."""
    t = _t(spark, tables_dir)
    return PC.fetch_artist_profiles(t.track_responses, t.artist_responses)


def artist_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and follower count per artist profile."""
    return PC.artist_followers(fetch_artist_profiles(spark, tables_dir))


def merge_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged catalogue: tracks x awards by title, plus followers, numbered."""
    return merged(spark, tables_dir)


def prepare_tracks_for_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, exactly deduplicated tracks with ``duration_sec``."""
    return _tracks_view(spark, tables_dir)


def prepare_awards_for_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awards with a nominee, new artists filled, repeats removed, text stripped."""
    return _awards_view(spark, tables_dir)


# ---------------------------------------------------------------- lookups

def plan_track_lookup_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct track ids in first-seen order, cut into numbered batches of 50."""
    ids = E.distinct_track_ids(_t(spark, tables_dir).tracks)
    return E.key_batches(ids, "first_row_ord", 50)


def missing_track_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids that still lack a successful lookup answer."""
    t = _t(spark, tables_dir)
    return E.missing_track_lookups(t.tracks, t.track_responses)


def lookup_error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed or unreadable lookup answers, and whether a later retry succeeded."""
    t = _t(spark, tables_dir)
    return E.lookup_error_rows(t.track_responses, t.artist_responses)


# ---------------------------------------------------------------- profiles of raw tables

def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.table_profile(t.tracks, t.awards)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.null_counts(t.tracks, t.awards)


def tracks_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.quality_audit(_t(spark, tables_dir).tracks)


def awards_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.quality_audit(_t(spark, tables_dir).awards)


def duplicate_track_id_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duplicate_track_id_count(_t(spark, tables_dir).tracks)


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.duplicate_row_count(t.tracks, t.awards)


def tracks_missing_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).tracks.where("artists IS NULL")


def awards_missing_nominee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).awards.where("nominee IS NULL")


def preview_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_rows(_t(spark, tables_dir).tracks, 5)


def preview_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_rows(_t(spark, tables_dir).awards, 5)


# ---------------------------------------------------------------- analysis views

def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_counts(_tracks_view(spark, tables_dir), _awards_view(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_counts(_tracks_view(spark, tables_dir), _awards_view(spark, tables_dir), approx=True)


def value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.value_shares(_tracks_view(spark, tables_dir), _awards_view(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.describe_numeric(_tracks_view(spark, tables_dir))


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.describe_numeric(_tracks_view(spark, tables_dir), quantiles="approx")


def popular_cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.popular_cohort_summary(_tracks_view(spark, tables_dir))


def cohort_mean_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cohort_mean_comparison(_tracks_view(spark, tables_dir))


def award_year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.award_year_range(_awards_view(spark, tables_dir))


def nominations_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.nominations_per_year(_awards_view(spark, tables_dir))


def big_four_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.big_four_counts(_awards_view(spark, tables_dir), _t(spark, tables_dir).vocab)


def big_four_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.big_four_win_rate(_awards_view(spark, tables_dir), _t(spark, tables_dir).vocab)


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_values(_awards_view(spark, tables_dir), "category", 10)


def top_categories_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_values(_awards_view(spark, tables_dir), "category", 20)


def top_categories_missing_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_values(R.raw_missing_artist(_t(spark, tables_dir).awards), "category", 10)


def top_nominated_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_values(_awards_view(spark, tables_dir), "artist", 10)


def top_nominated_artists_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_values(R.without_compilations(_awards_view(spark, tables_dir)), "artist", 20)


def top_winning_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = R.without_compilations(_awards_view(spark, tables_dir)).where("winner")
    return top_values(view, "artist", 20)


def big_four_top_nominees(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = R.big_four_rows(_awards_view(spark, tables_dir), _t(spark, tables_dir).vocab)
    return top_values(view, "artist", 10)


def big_four_top_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = R.big_four_rows(_awards_view(spark, tables_dir), _t(spark, tables_dir).vocab).where("winner")
    return top_values(view, "artist", 10)


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_values(_tracks_view(spark, tables_dir), "track_genre", 10)


def top_genres_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_values(_tracks_view(spark, tables_dir), "track_genre", 20)


def top_track_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_values(_tracks_view(spark, tables_dir), "artists", 10)


def popularity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.popularity_histogram(_tracks_view(spark, tables_dir))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duration_histogram(_tracks_view(spark, tables_dir))


def feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.feature_histograms(_tracks_view(spark, tables_dir))


def popularity_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.popularity_kde(_tracks_view(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.correlation_matrix(_tracks_view(spark, tables_dir))


def popularity_box_by_explicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.popularity_box_by_explicit(_tracks_view(spark, tables_dir))


def top_genre_danceability_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_genre_danceability_box(_tracks_view(spark, tables_dir))


def danceability_energy_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tracks_view(spark, tables_dir).select("danceability", "energy")


# ---------------------------------------------------------------- merged catalogue reports

def genre_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.shares(merged(spark, tables_dir), "genre_category")


def nominations_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.shares(PC.with_award_category(merged(spark, tables_dir)), "category")


def top_artists_by_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_artists_by_followers(merged(spark, tables_dir))


# ---------------------------------------------------------------- audit, exports and loads

def stage_row_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows left after each cleaning, deduplication and join step: the daily job's audit table."""
    from setlist.plans.etl import stage_row_counts as counts
    from setlist.session import shared_dir
    return counts(spark, tables_dir, output_dir or f"{shared_dir(spark)}/catalog")


def catalog_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database column type per merged column, from its type and longest text."""
    from setlist.sources.catalog import column_sql_types
    return column_sql_types(merged(spark, tables_dir))


def export_catalog_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged catalogue as CSV part files into a new folder; read them back."""
    from setlist.schemas import MERGED
    from setlist.session import new_run_dir
    from setlist.sources.csv import read_csv, write_csv
    out = out_dir or new_run_dir(spark, "csv")
    write_csv(merged(spark, tables_dir), out)
    return read_csv(spark, out, MERGED)


def export_json_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged catalogue as JSON Lines with every key present; read them back."""
    from setlist.schemas import MERGED
    from setlist.session import new_run_dir
    from setlist.sources.json import read_json_records, write_json_records
    out = out_dir or new_run_dir(spark, "json")
    write_json_records(merged(spark, tables_dir), out)
    return read_json_records(spark, out, MERGED)


def catalog_etl(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                table: str = "merged_data") -> DataFrame:
    """The daily job; see ``setlist.plans.etl.run_catalog_etl``."""
    from setlist.plans.etl import run_catalog_etl
    from setlist.session import shared_dir
    return run_catalog_etl(spark, tables_dir, output_dir or f"{shared_dir(spark)}/catalog", table)


def approx_top_track_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated ten most frequent artist credits, from mergeable summaries."""
    from setlist.operators.sketches import frequent_values
    return frequent_values(_tracks_view(spark, tables_dir), "artists", 10)


def unresolved_award_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award rows dropped because no artist could be recovered, with their credits."""
    t = _t(spark, tables_dir)
    return R.unresolved_award_credits(PA.resolve_award_artist(t.awards, t.vocab), t.awards)


def follower_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of merged records per genre category whose primary artist has followers, of all answered artists."""
    return R.follower_coverage(merged(spark, tables_dir, artist_limit=None))


def category_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nominations, wins and win percentage per award category."""
    return R.category_win_rates(_awards_view(spark, tables_dir))


def top_individual_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists credited on the most track rows, credits split at ';'."""
    return top_values(R.individual_artists(_tracks_view(spark, tables_dir)), "artist", 10)


def popularity_by_award_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks, mean popularity and features of clean tracks by award outcome."""
    return R.popularity_by_award_outcome(merged(spark, tables_dir, matched_flag="matched"))


# ---------------------------------------------------------------- artists, versions and similar tracks

def _clean_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean tracks and clean awards, each with its input ``row_ord``."""
    t = _t(spark, tables_dir)
    return PT.clean_tracks(t.tracks, t.vocab, keep_row_ord=True), PA.clean_awards(t.awards, t.vocab, keep_row_ord=True)


def similar_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tracks that sound most like each clean track."""
    from setlist.plans import similar
    return similar.similar_tracks(PT.clean_features(_t(spark, tables_dir).tracks, similar.SOUND_FEATURES))


def artist_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of artists credited together, with their number of common clean tracks."""
    return network.collaborations(clean_tracks(spark, tables_dir))


def artist_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each artist is in the network of collaborations."""
    return network.influence(artist_collaborations(spark, tables_dir))


def artist_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each artist's profile, with the time it was valid."""
    return E.profile_history(E.artist_entries(_t(spark, tables_dir).artist_responses))


def artist_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All artists of tracks, awards and profiles with their figures from each."""
    profiles = E.latest_per_artist(E.artist_entries(_t(spark, tables_dir).artist_responses))
    return PC.artist_directory(clean_tracks(spark, tables_dir), clean_awards(spark, tables_dir), profiles)


def dropped_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every track row that the cleaning leaves out, with the reason and the row preferred to it."""
    return PT.dropped_tracks(_t(spark, tables_dir).tracks)


def check_award_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title matches between tracks and awards, and whether the artist agrees as well."""
    return PC.check_award_matches(*_clean_sides(spark, tables_dir))


def award_outcome_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre category, the share of clean tracks whose title won an award or was nominated."""
    return PC.award_outcome_by_genre(*_clean_sides(spark, tables_dir))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track counts and means for all combinations of labels, with subtotals."""
    return R.dashboard_cube(clean_tracks(spark, tables_dir))


# ---------------------------------------------------------------- songs

def song_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song that each clean track is a version of, and the song's most popular version."""
    return songs.song_versions(clean_tracks(spark, tables_dir))


def catalog_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per clean track with its artists and awards nested inside."""
    profiles = E.latest_per_artist(E.artist_entries(_t(spark, tables_dir).artist_responses))
    return songs.catalog_documents(*_clean_sides(spark, tables_dir), profiles)


def suggest_genre_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A genre category for each clean track that has none of its own."""
    t = _t(spark, tables_dir)
    return songs.suggest_genre_category(t.tracks, PT.clean_tracks(t.tracks, t.vocab), t.vocab)


def misspelt_award_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award nominees that miss a track title by a few characters."""
    return misspellings.misspelt_award_titles(clean_tracks(spark, tables_dir), clean_awards(spark, tables_dir))


def popularity_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How popularity changes with each audio feature while the others stay the same."""
    return drivers.popularity_drivers(PT.clean_features(_t(spark, tables_dir).tracks, [*drivers.AUDIO_FEATURES, "popularity"]))
