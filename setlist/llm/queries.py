"""The corpus operations over a folder of tables, with digests of their results.

Each function takes ``(spark, tables_dir)``, reads ``<table>.parquet`` in that
folder and returns a row for each row that the operation is about.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm.collocations import mine_collocations
from setlist.llm.decontamination import find_leaks
from setlist.llm.html_text import extract_main_text
from setlist.llm.language_id import identify_languages, train_language_model
from setlist.llm.line_quality import score_quality, train_line_field
from setlist.llm.line_rules import apply_line_rules
from setlist.llm.near_duplicates import near_duplicate_groups
from setlist.llm.repeated_passages import remove_repeated_passages
from setlist.llm.sharding import assign_shards
from setlist.llm.toxicity import score_toxicity, train_toxicity_model
from setlist.llm.word_bpe import encode_and_decode

#: Labelled documents of each label that quality is learned from.
QUALITY_SAMPLE = 1500

#: The vocabulary file in the folder that ``TOKENIZER_DIR`` names.
VOCABULARY = "word_bpe_49k.json"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def _fold(folds: int) -> Column:
    """The part of the data that a document belongs to, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from labelled ones outside fold 1 of 3.

    Labels are sampled before texts are looked up, so no text is shuffled.
    """
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    usable = labels.where(_fold(3) != 1).select("doc_id", "quality")
    sample = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(QUALITY_SAMPLE) for q in (0, 1)]
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id")
    field = train_line_field(labelled, 2 * QUALITY_SAMPLE)
    return score_quality(docs.select("doc_id", "text"), field).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"), width=4, percent=80)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from those outside fold 2 of 4."""
    docs = read(spark, tables_dir, "documents")
    model = train_language_model(docs.where(_fold(4) != 2))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"))


def document_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and repetition counts of each document, whether it is kept, and a digest of its text without common lines."""
    judged = apply_line_rules(read(spark, tables_dir, "documents"))
    return judged.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes over all documents."""
    return assign_shards(read(spark, tables_dir, "documents"), 8).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and its common share."""
    found = find_leaks(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.share")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return token_digests(encode_and_decode(docs, default_vocabulary()))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return extract_main_text(read(spark, tables_dir, "pages"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_passages(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return mine_collocations(read(spark, tables_dir, "documents").select("lang", "text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from all labelled ones outside fold 2 of 4."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where(_fold(4) != 2).select("doc_id", "toxic")
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
