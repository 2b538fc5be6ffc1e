"""Relational database reads and writes over JDBC.

The awards table is read in parallel by range-partitioning on ``year``; the
merged catalogue is written either once (``mode='ignore'``: an existing table
is left alone) or by replacing the table. Column types for a created table
come from ``column_sql_types``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "year",
    lower_bound: int = 1958,
    upper_bound: int = 2020,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole table with ``num_partitions`` range queries on ``partition_column``.

    The bounds only shape the ranges; rows outside them (and rows where the
    column is null) are still read by the first and last partitions.
    """
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=dict(properties or {}),
    )


def column_types_option(types: Mapping[str, str]) -> str:
    """``createTableColumnTypes`` text; ``TEXT`` columns keep the dialect default."""
    return ", ".join(f"{c} {t}" for c, t in types.items() if t != "TEXT")


def write_table_once(df: DataFrame, url: str, table: str, column_types: Mapping[str, str] | None = None,
                     properties: Mapping[str, str] | None = None) -> None:
    """Create and load ``table`` only if it does not exist yet."""
    writer = df.write.mode("ignore")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types_option(column_types))
    writer.jdbc(url, table, properties=dict(properties or {}))


def write_table_replace(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Drop and recreate ``table`` with the rows of ``df``."""
    df.write.mode("overwrite").option("truncate", "false").jdbc(url, table, properties=dict(properties or {}))
