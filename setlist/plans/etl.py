"""The daily catalogue job: clean, enrich, merge, load, export and audit.

All inputs are read with declared schemas. Each stage (first row per track
id, clean tracks, clean awards, artist profiles, merged rows) is written
once and read back by the next, so lineage is cut at every stage and a lost
executor never forces earlier shuffles to be recomputed; the table load, the
CSV export and the stage audit read the written merged rows.

Outputs go to a folder of ``output_dir`` named for the job's version and the state of the input files.
A rerun on the same inputs takes over each stage that is complete there and
writes the others, so that a finished run isn't repeated and a stopped one is
continued; both leave one complete copy. Changed inputs get a folder of their
own. Two runs on the same inputs must not overlap. The catalogue table is
created only when absent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from setlist import vocab as V
from setlist.operators.cleaning import drop_uncredited
from setlist.operators.enrich import lookup_error_rows
from setlist.plans import awards as PA
from setlist.plans import catalog as PC
from setlist.plans import tracks as PT
from setlist.schemas import TABLE_SCHEMAS
from setlist.sources.catalog import load_table_once
from setlist.sources.csv import write_csv
from setlist.sources.tables import Tables, table_path

MATCHED = "_matched"
#: Part of the output's name. Raise it whenever a stage would get other rows or columns from the same inputs.
VERSION = 3


def _count(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(stage).alias("stage"), "rows")


def _merged_counts(merged_with_flag: DataFrame) -> DataFrame:
    """``merged`` and ``merged_matched`` rows from one aggregate of the merged rows."""
    totals = merged_with_flag.agg(
        F.count(F.lit(1)).alias("m"), F.count_if(F.col(MATCHED)).alias("mm")
    )
    return totals.select(F.inline(F.array(
        F.struct(F.lit("merged").alias("stage"), F.col("m").cast("bigint").alias("rows")),
        F.struct(F.lit("merged_matched").alias("stage"), F.col("mm").cast("bigint").alias("rows")),
    )))


def _input_state(spark: SparkSession, tables_dir: str) -> str:
    """A name for the paths, sizes and change times of all input files."""
    files = spark.read.format("binaryFile").load([table_path(tables_dir, name) for name in sorted(TABLE_SCHEMAS)])
    state = files.agg(F.count(F.lit(1)).alias("n"), F.coalesce(
        F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime"))), F.lit(0)).alias("hash")).first()
    return f"{state['n']}-{state['hash'] & (1 << 64) - 1:016x}"


def _complete(spark: SparkSession, folder: str, stage: str, write: Callable[[str], None]) -> tuple[str, bool]:
    """The path of a complete stage, and whether this call wrote it.

    What a stopped run left of the stage has no success marker. It is neither
    read nor removed; the stage then gets the next free name.
    """
    context = spark.sparkContext

    def exists(path: str) -> bool:
        at = context._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(context._jsc.hadoopConfiguration()).exists(at)

    path, attempt = f"{folder}/{stage}", 1
    while exists(path):
        if exists(f"{path}/_SUCCESS"):
            return path, False
        attempt += 1
        path = f"{folder}/{stage}-{attempt}"
    write(path)
    return path, True


def run_catalog_etl(spark: SparkSession, tables_dir: str, output_dir: str,
                    table: str | None = "merged_data") -> DataFrame:
    """Run the daily job into ``output_dir`` and return the merged rows.

    Every stage is written once and the next stage reads the written copy:
    ``tracks_unique_id``, ``tracks_clean``, ``awards_clean``,
    ``artist_profiles``, ``merged`` (Parquet), ``export_csv`` (CSV with a
    header), ``lookup_errors`` and ``stage_row_counts``. Row counts of stages
    that are not written are gathered while the writes run. ``table`` is
    loaded when it does not exist, and not at all if it is None.
    """
    return _run(spark, tables_dir, output_dir, table)[0]


def stage_row_counts(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """The daily job's audit table: rows left after each step, ``(stage, rows)``.

    The job runs first unless ``output_dir`` has its output for these inputs.
    """
    return _run(spark, tables_dir, output_dir, None)[1]


def _run(spark: SparkSession, tables_dir: str, output_dir: str, table: str | None) -> tuple[DataFrame, DataFrame]:
    """Merged rows and audit table of the daily job."""
    t = Tables(spark, tables_dir)
    vocab = t.vocab
    folder = f"{output_dir}/v{VERSION}-inputs-{_input_state(spark, tables_dir)}"
    seen: dict[str, Observation] = {}
    steps: dict[str, DataFrame] = {}
    gathered: dict[str, int] = {}

    def observed(df: DataFrame, step: str) -> DataFrame:
        """``df``, whose rows are counted while the stage after it is written."""
        steps[step], seen[step] = df, Observation(step)
        return df.observe(seen[step], F.count(F.lit(1)).alias("rows"))

    def stored(df: DataFrame, stage: str) -> DataFrame:
        path, written = _complete(spark, folder, stage, df.write.parquet)
        if written:
            gathered.update({step: seen[step].get["rows"] for step in seen})
        seen.clear()
        return spark.read.parquet(path)

    complete = observed(PT.complete_tracks(observed(t.tracks, "tracks_read")), "tracks_complete")
    unique_id = stored(PT.unique_track_ids(complete.select(*PT.CLEAN_INPUTS)), "tracks_unique_id")
    tracks_clean = stored(PT.clean_from_unique_ids(unique_id, vocab, keep_row_ord=True), "tracks_clean")

    with_nominee = observed(PA.with_nominee(observed(t.awards, "awards_read")), "awards_with_nominee")
    credited = observed(drop_uncredited(with_nominee, V.terms(vocab, V.CLASSICAL)), "awards_credited")
    awards_clean = stored(PA.finish_awards(PA.with_resolved_artist(credited, vocab), keep_row_ord=True), "awards_clean")

    profiles = stored(PC.fetch_artist_profiles(t.track_responses, t.artist_responses), "artist_profiles")
    merged = stored(PC.merge_catalog(tracks_clean, awards_clean, profiles, matched_flag=MATCHED), "merged")
    rows = merged.drop(MATCHED)

    if table is not None:
        load_table_once(rows, table, stored=True)
    _complete(spark, folder, "export_csv", lambda path: write_csv(rows, path))
    stored(lookup_error_rows(t.track_responses, t.artist_responses), "lookup_errors")

    steps |= {
        "tracks_distinct": PT.distinct_complete_tracks(t.tracks),
        "tracks_unique_id": unique_id,
        "tracks_unique_core": PT.unique_core_attributes(unique_id),
        "tracks_clean": tracks_clean,
        "awards_clean": awards_clean,
        "artist_profiles": profiles,
    }
    audit = _merged_counts(merged)
    for step, df in steps.items():
        audit = audit.unionByName(
            spark.range(1).select(F.lit(step).alias("stage"), F.lit(gathered[step]).cast("bigint").alias("rows"))
            if step in gathered else _count(df, step))
    return rows, stored(audit, "stage_row_counts")
