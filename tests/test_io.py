"""Round trips and table semantics of the readers and writers."""

import os
import tempfile
import uuid
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from setlist.jobs import clean_awards, fetch_artist_profiles, merge_catalog
from setlist.plans import etl
from setlist.plans.etl import run_catalog_etl
from setlist.plans.tracks import CLEAN_INPUTS
from setlist.schemas import AWARDS, TRACKS
from setlist.sources.catalog import column_sql_types, load_table_once, replace_table
from setlist.sources.tables import read_table
from setlist.sources.csv import read_csv, read_csv_with_null_tokens, write_csv
from setlist.sources.json import read_json_records, write_json_records

TEXTS = [None, "", " padded ", 'say "hi"', "a,b", "line\nbreak", "cr\r\nlf", "tab\tend ", "émoji 😀", "NA", "None"]


def _new(prefix):
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir="/tmp")


def test_csv_round_trip_keeps_text_exactly(spark):
    df = spark.createDataFrame([(i, t, i / 3, i % 2 == 0) for i, t in enumerate(TEXTS)], "id long, s string, f double, b boolean")
    path = os.path.join(_new("csv"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    with pytest.raises(AnalysisException):
        write_csv(df, path)


def test_csv_with_null_tokens_and_blank_index_header(spark):
    folder = _new("tracks-csv")
    path = os.path.join(folder, "tracks.csv")
    header = "," + ",".join(f.name for f in TRACKS.fields[1:])
    # Made-up export lines: quoted text, a doubled quote, a quoted line break, null tokens.
    rows = [
        '0,"t1","Ann ""A"" Lee","Al\nbum","NA",5,1000,True,0.5,0.25,1,-3.5,1,0.1,0.1,0.0,0.1,0.5,120.0,4,"pop"',
        '1,"t2","","x","None",6,2000,False,,0.5,2,-1.0,0,0.1,0.2,0.3,0.4,0.5,99.5,3,"rock"',
        '2,"t3","null","  spaced ","ok",7,3000,True,0.1,0.2,3,-2.0,1,0.1,0.2,0.3,0.4,0.5,0.0,4,"#N/A"',
    ]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + "\n".join(rows) + "\n")
    tokens = ["", "NA", "None", "null", "#N/A", "NaN"]
    got = {r.row_ord: r for r in read_csv_with_null_tokens(spark, path, TRACKS, tokens).collect()}
    assert got[0].artists == 'Ann "A" Lee' and got[0].album_name == "Al\nbum" and got[0].track_name is None
    assert got[0].explicit is True and got[0].loudness == -3.5
    assert got[1].artists is None and got[1].track_name is None and got[1].danceability is None
    assert got[2].artists is None and got[2].album_name == "  spaced " and got[2].track_genre is None
    with pytest.raises(AnalysisException):
        read_csv_with_null_tokens(spark, os.path.join(folder, "missing.csv"), TRACKS, tokens).collect()


def test_json_records_absent_and_null_keys(spark):
    folder = _new("json")
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as fh:
        fh.write('{"row_ord": 1, "year": 2000, "nominee": "  N\\n", "source": "landing"}\n')
        fh.write('{"row_ord": 2, "year": null, "nominee": null, "artist": "\\u00e9", "winner": true, "source": "landing"}\n')
    got = {r.row_ord: r for r in read_json_records(spark, folder, AWARDS).collect()}
    assert got[1].nominee == "  N\n" and got[1].artist is None and got[1].winner is None
    assert got[2].year is None and got[2].artist == "é" and got[2].winner is True
    assert "source" not in read_json_records(spark, folder, AWARDS).columns
    out = os.path.join(_new("json-out"), "out")
    df = spark.createDataFrame([(1, None, 0.1)], "a long, b string, c double")
    write_json_records(df, out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert '"b":null' in text


def test_column_sql_types(spark):
    df = spark.createDataFrame([(1, "x" * 255, "y" * 256, None, 1.5, True)], "id long, a string, b string, c string, f double, t boolean")
    got = {r.column_name: (r.position, r.sql_type, r.max_length, r.is_primary_key) for r in column_sql_types(df).collect()}
    assert got == {"id": (1, "BIGINT", None, True), "a": (2, "VARCHAR(255)", 255, False), "b": (3, "TEXT", 256, False),
                   "c": (4, "VARCHAR(255)", 0, False), "f": (5, "FLOAT", None, False), "t": (6, "BOOLEAN", None, False)}


def _db(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{_new('db')}'")
    return name


def test_load_once_keeps_first_rows_and_replace_keeps_last(spark):
    db = _db(spark)
    first = spark.createDataFrame([(1, "a")], "k long, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k long, v string")
    assert load_table_once(first, f"{db}.once").count() == 1
    assert sorted(load_table_once(second, f"{db}.once").collect()) == [(1, "a")]
    replace_table(first, f"{db}.rep")
    assert sorted(replace_table(second, f"{db}.rep").collect()) == [(2, "b"), (3, "c")]


def test_loaded_columns_have_the_chosen_types_and_failures_leave_no_table(spark):
    db = _db(spark)
    df = spark.createDataFrame([(1, "a", "b" * 300, 0.5, True)], "n int, s string, t string, f double, b boolean")
    assert load_table_once(df, f"{db}.typed").collect() == df.collect()
    assert {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE {db}.typed").collect()} == {
        "n": "bigint", "s": "varchar(255)", "t": "string", "f": "double", "b": "boolean"}
    failing = df.withColumn("n", F.raise_error(F.lit("made to fail")).cast("bigint"))
    with pytest.raises(Exception, match="made to fail"):
        load_table_once(failing, f"{db}.failed")
    assert not spark.catalog.tableExists(f"{db}.failed")


def _complete_outputs(out, stage):
    return [marker.parent for marker in Path(out).glob(f"**inputs-*/{stage}*/_SUCCESS")]


def test_daily_job_continues_after_a_stop_and_leaves_one_output(spark, sf001, odd, monkeypatch):
    db, out = _db(spark), os.path.join(_new("etl"), "run")

    def stop(rows, path, **_):
        Path(path).mkdir()
        Path(path, "part-0.csv").write_text("half a line")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(etl, "write_csv", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run_catalog_etl(spark, sf001, out, f"{db}.merged_data")
    first = run_catalog_etl(spark, sf001, out, f"{db}.merged_data")
    rows = sorted(first.collect())
    assert sorted(run_catalog_etl(spark, sf001, out, f"{db}.merged_data").collect()) == rows
    assert sorted(spark.table(f"{db}.merged_data").collect()) == rows
    assert len(_complete_outputs(out, "merged")) == 1
    [unique] = _complete_outputs(out, "tracks_unique_id")
    assert spark.read.parquet(str(unique)).columns == CLEAN_INPUTS
    [exported] = _complete_outputs(out, "export_csv")
    assert sorted(read_csv(spark, str(exported), first.schema).collect()) == rows

    changed = run_catalog_etl(spark, odd, out, None)
    assert changed.count() != len(rows) and len(_complete_outputs(out, "merged")) == 2


def test_audit_of_the_daily_job_counts_each_step(spark, sf001):
    audit = {r.stage: r.rows for r in etl.stage_row_counts(spark, sf001, _new("etl")).collect()}
    tracks, awards = (read_table(spark, sf001, name).toPandas() for name in ("tracks", "awards"))
    complete = tracks.dropna(subset=tracks.columns.drop("row_ord")).sort_values("row_ord")
    unique = complete.drop_duplicates("track_id")
    core = ["track_name", "artists", "danceability", "energy", "explicit", "popularity", "track_genre"]
    merged = merge_catalog(spark, sf001)
    assert len(audit) == 13 and audit["awards_credited"] <= audit["awards_with_nominee"]
    assert {k: v for k, v in audit.items() if k not in ("awards_credited", "merged_matched", "artist_profiles")} == {
        "tracks_read": len(tracks), "tracks_complete": len(complete),
        "tracks_distinct": len(complete.drop(columns="row_ord").drop_duplicates()), "tracks_unique_id": len(unique),
        "tracks_unique_core": len(unique.drop_duplicates(core)),
        "tracks_clean": len(unique.drop_duplicates(["track_name", "artists"])), "awards_read": len(awards),
        "awards_with_nominee": int(awards["nominee"].notna().sum()), "awards_clean": clean_awards(spark, sf001).count(),
        "merged": merged.count()}
    assert audit["artist_profiles"] == fetch_artist_profiles(spark, sf001).count()
    assert audit["merged_matched"] == merged.where("title <> 'No Aplicable'").count()


def test_csv_fields_are_quoted_only_when_they_must_be(spark, tmp_path):
    texts = ["  padded ", "", None, "plain", 'a "b"', "a,b", "a\nb"]
    df = spark.createDataFrame(list(enumerate(texts)), "n long, s string").coalesce(1)
    write_csv(df, str(tmp_path / "out"))
    [text] = [f.read_text() for f in (tmp_path / "out").glob("part-*")]
    assert text == 'n,s\n0,"  padded "\n1,""\n2,\n3,plain\n4,"a ""b"""\n5,"a,b"\n6,"a\nb"\n'
    assert [r.s for r in read_csv(spark, str(tmp_path / "out"), df.schema).orderBy("n").collect()] == texts


@pytest.mark.parametrize("table", ["tracks", "awards", "vocab", "track_responses", "artist_responses"])
def test_a_missing_column_is_an_error(spark, sf0001, tmp_path, table):
    whole = spark.read.parquet(f"{sf0001}/{table}.parquet")
    whole.drop(whole.columns[-1]).write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(ValueError, match=whole.columns[-1]):
        read_table(spark, str(tmp_path), table)


def test_table_load_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    db = _db(spark)
    rows = spark.range(10).selectExpr("id", "string(id) AS name")
    assert load_table_once(rows.mapInPandas(counted, rows.schema), f"{db}.loaded").count() == 10
    assert seen.value == 10
