"""Parquet tables of a catalogue folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlist.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    A missing or retyped column is an error: Spark would fill it with nulls.
    Parquet still prunes columns and pushes filters down.
    """
    schema, path = TABLE_SCHEMAS[name], table_path(folder, name)
    stored = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema}
    wrong = [f"{f.name} is {stored.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
             for f in schema if stored.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{path}: {'; '.join(wrong)}")
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessors for the five input tables of one catalogue folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
