"""Bring a published table up to date and report what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """A row for each ``key`` that differs: ``insert``, ``delete``, or ``update`` with the changed columns' names.

    Both sides have the same columns and unique, non-null keys. Nulls equal nulls, and text compares exactly.
    """
    columns = [c for c in old.columns if c != key]
    both = old.select(key, F.struct(*columns).alias("old")).join(new.select(key, F.struct(*columns).alias("new")), key, "full")
    different = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.withColumn("change", change).withColumn(
        "changed_columns", F.when(F.col("change") == "update", F.array_join(different, ","))).where(
        (F.col("change") != "update") | (F.col("changed_columns") != "")).select(key, "change", "changed_columns")


def publish(rows: DataFrame, table: str, folder: str) -> None:
    """Create catalog table ``table`` over a new ``folder`` with ``rows``."""
    rows.write.parquet(folder)
    _at(rows, f"CREATE TABLE {table} ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}) USING parquet LOCATION", folder)


def refresh(rows: DataFrame, table: str, key: str, folder: str) -> DataFrame:
    """Make ``table`` hold ``rows`` and return its changes.

    The new state and the changes are first written to ``folder``, which must not
    exist. One catalog statement then points the table at the new state. A run that
    stops before leaves the table as it was, and without changes it stays where it is.
    Files of the earlier state are left to running readers.
    """
    spark = rows.sparkSession
    rows.write.parquet(f"{folder}/rows")
    table_changes(spark.table(table), spark.read.parquet(f"{folder}/rows"), key).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    if not changes.isEmpty():
        _at(rows, f"ALTER TABLE {table} SET LOCATION", f"{folder}/rows")
        spark.catalog.refreshTable(table)
    return changes


def _at(rows: DataFrame, statement: str, folder: str) -> None:
    path = folder.replace("\\", "\\\\").replace("'", "\\'")
    rows.sparkSession.sql(f"{statement} '{path}'")
