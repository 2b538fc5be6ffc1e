"""Batched calls to a remote lookup service, made from the executors.

``batched_lookup`` takes one row per batch of ids and calls ``fetch(ids)``
for each, spreading batches over ``concurrency`` tasks (which caps the
number of calls in flight). A 429 answer waits ``Retry-After`` seconds
(``default_wait`` when absent) before retrying; any other failure is
retried after ``error_wait`` seconds. When retries run out the last answer
is landed as it is, so failed batches stay visible as error rows instead of
being dropped. Spark may run a task more than once, so write the answers
out before using them.

``fetch(ids) -> (status, retry_after, body)``: an HTTP status code, the
``Retry-After`` seconds or None, and the raw answer text.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetch = Callable[[Sequence[str]], tuple[int, int | None, str | None]]

ANSWERS = T.StructType([
    T.StructField("batch_no", T.LongType()), T.StructField("requested_ids", T.ArrayType(T.StringType())),
    T.StructField("attempt", T.IntegerType()), T.StructField("status", T.IntegerType()),
    T.StructField("retry_after", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
])


def id_batches(keys: DataFrame, key: str = "track_id", seq: str = "seq", batch: str = "batch_no") -> DataFrame:
    """One row per batch: ``(batch_no, requested_ids)`` in ``seq`` order.

    Each group holds one batch, so its size is bounded by the batch size.
    """
    grouped = keys.groupBy(batch).agg(F.sort_array(F.collect_list(F.struct(seq, key))).alias("_ids"))
    return grouped.select(F.col(batch).alias("batch_no"), F.col(f"_ids.{key}").alias("requested_ids"))


def _caller(fetch: Fetch, max_retries: int, default_wait: float, error_wait: float,
            sleep: Callable[[float], None]):
    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for batch_no, ids in zip(pdf["batch_no"], pdf["requested_ids"]):
                ids = list(ids)
                for attempt in range(max_retries + 1):
                    fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    try:
                        status, retry_after, body = fetch(ids)
                        error = None
                    except Exception as exc:
                        status, retry_after, body, error = None, None, None, f"{type(exc).__name__}: {exc}"
                    rows.append((int(batch_no), ids, attempt, status, retry_after, fetched, body, error))
                    if status == 200:
                        break
                    if status == 429:  # the next call waits as well, be it a retry or another batch
                        sleep(float(retry_after if retry_after is not None else default_wait))
                    elif attempt < max_retries:
                        sleep(float(error_wait))
            yield pd.DataFrame(rows, columns=[f.name for f in ANSWERS.fields])

    return call_all


def batched_lookup(batches: DataFrame, fetch: Fetch, concurrency: int = 4, max_retries: int = 0,
                   default_wait: float = 5.0, error_wait: float = 1.0,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Call ``fetch`` once per batch (plus retries); one row per call made."""
    spread = batches.select("batch_no", "requested_ids").repartition(concurrency, "batch_no")
    return spread.mapInPandas(_caller(fetch, max_retries, default_wait, error_wait, sleep), ANSWERS)
