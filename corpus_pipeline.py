"""Prepare documents for training a language model, stage by stage.

``STAGES`` names the stages in order. Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame, which is written before the next stage reads it. All
but the last return the columns of ``docs``; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm.columns import brought_back, set_aside
from setlist.llm.decontamination import find_leaks
from setlist.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from setlist.llm.near_duplicates import near_duplicate_groups
from setlist.llm.queries import default_vocabulary, read
from setlist.llm.repeated_passages import remove_repeated_passages
from setlist.llm.word_bpe import encode_and_decode
from setlist.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, whose language can't be told; learn the others from ``lang``."""
    identified = identify_languages(docs, train_language_model(docs))
    return identified.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    Rows that repeat an id and its text are one document; one of them stays.
    Different texts under one id, or without an id, are judged one by one.
    """
    # Read back from files, the table has a known size, and texts are only shuffled for it if it is large.
    folder = new_run_dir(spark, "repeated_ids")
    docs.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("repeated")).write.parquet(folder)
    columns, docs = docs.columns, set_aside(docs)
    ambiguous = F.coalesce("repeated", F.col("doc_id").isNull())
    # Keys from the text lie above ordinary ids, which so stay the first of their groups.
    from_text = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.join(spark.read.parquet(folder), "doc_id", "left").withColumn("repeated", ambiguous).withColumn(
        "key", F.when(F.col("repeated"), from_text).otherwise(F.col("doc_id").cast("long")))
    groups = near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "text"))
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("key")).distinct()
    left = keyed.join(dropped, "key", "left_anti")
    return left.where(~F.col("repeated")).unionByName(left.where("repeated").dropDuplicates(["key"])).select(*brought_back(columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut what an earlier document has out of each text, in whole characters."""
    cut = remove_repeated_passages(docs, whole_characters=True).withColumn("text", F.col("kept_bytes").cast("string"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return find_leaks(docs, read(spark, tables_dir, "benchmark")).where(F.size("leaks") == 0).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, and the text that they decode to."""
    return encode_and_decode(docs, default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows.

    Each run writes its stages to a new folder under ``spark.checkpoint.dir``.
    """
    docs, folder = read(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
