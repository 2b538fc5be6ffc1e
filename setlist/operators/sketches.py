"""Approximate frequent values with a bounded-memory, mergeable summary.

Each partition keeps a Misra-Gries summary of at most ``capacity`` counters,
built batch by batch with vectorised pandas counting. Keeping the top
``capacity`` counters and subtracting the next count from all of them loses
at most that much per counter, and the losses of all steps and partitions
add up to at most n / (capacity + 1) for a column of n values, so every
estimate is a lower bound within n / (capacity + 1) of the true count.
Summaries are merged by a grouped sum, so at most ``capacity`` rows per
partition are shuffled whatever the column's cardinality.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F, types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _shrink(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    ordered = counts.sort_values(ascending=False, kind="mergesort")
    cut = ordered.iloc[capacity]
    return ordered.iloc[:capacity] - cut  # zeros stay, so that even values of equal frequency leave some


def _summaries(column: str, capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            values = pdf[column].dropna()
            if values.empty:
                continue
            batch = values.value_counts()
            counts = _shrink(counts.add(batch, fill_value=0).astype("int64"), capacity)
        yield pd.DataFrame({"value": counts.index.astype(object), "estimate": counts.values.astype("int64")})

    return summarise


def frequent_values(df: DataFrame, column: str, k: int, capacity: int = 4096,
                    count_name: str = "rows_estimate") -> DataFrame:
    """Estimated ``k`` most frequent non-null values of a string column.

    ``(column, rank, count_name)``, ranked by estimate descending, then
    value. Estimates undercount by at most n / (capacity + 1).
    """
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("estimate", T.LongType())])
    parts = df.select(column).mapInPandas(_summaries(column, capacity), schema)
    merged = parts.groupBy("value").agg(F.sum("estimate").alias(count_name))
    order = [F.col(count_name).desc(), F.col("value").asc()]
    top = merged.orderBy(*order).limit(k)
    return top.select(
        F.col("value").alias(column),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col(count_name).cast("bigint").alias(count_name),
    )
