"""Top-k value counts and semi-joins against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def top_values(df: DataFrame, column: str, k: int, count_name: str = "rows") -> DataFrame:
    """The ``k`` most frequent non-null values of ``column`` with a 1-based rank.

    Ties go to the smaller value in byte order. Counting is a partial
    aggregate; the ordering is a bounded top-k (``TakeOrderedAndProject``),
    so no task ever holds more than ``k`` candidates per partition.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    order = [F.col(count_name).desc(), F.col(column).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        column,
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col(count_name).cast("bigint").alias(count_name),
    )


def rows_in_top_k(df: DataFrame, column: str, k: int) -> DataFrame:
    """Rows whose ``column`` value is among its ``k`` most frequent values."""
    return df.join(top_values(df, column, k).select(column), column, "left_semi")


def preview_rows(df: DataFrame, n: int = 5, order: str = "row_ord") -> DataFrame:
    """The ``n`` rows with the smallest ``order``."""
    return df.orderBy(order).limit(n)
