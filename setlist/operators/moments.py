"""Means and products of deviations of many columns, for correlations and linear fits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


@dataclass
class Moments:
    """``products[i, j]`` is the sum of the products of the deviations of columns i and j from their means."""

    rows: int
    means: np.ndarray
    products: np.ndarray
    constant: np.ndarray


def moments(df: DataFrame, columns: list[str]) -> Moments:
    """The moments of numeric columns without nulls, NaN or infinite values.

    Means come first, so that the products are of deviations and keep their digits. Each
    task then gives one matrix, and Spark adds the matrices up cell by cell.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    summary = values.agg(F.count(F.lit(1)), *[f(c) for f in (F.avg, F.min, F.max) for c in columns]).first()
    size = len(columns)
    if not summary[0]:
        return Moments(0, np.zeros(size), np.zeros((size, size)), np.ones(size, bool))
    means, least, most = np.array(summary[1:], float).reshape(3, size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            away = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]) - means[:, None]
            total += away @ away.T
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "total"])

    cells = values.mapInArrow(multiply, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell")
    products = np.array([row["total"] for row in cells.collect()]).reshape(size, size)
    return Moments(summary[0], means, products, least == most)
