"""JSON Lines readers and writers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line and row; every column is a key, nulls as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType,
                      multiline: bool = False) -> DataFrame:
    """Read JSON records with ``schema``: absent keys and JSON nulls read as null,
    keys outside the schema are ignored. ``multiline`` reads files holding one
    JSON array (or pretty-printed objects) instead of JSON Lines."""
    return spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)
