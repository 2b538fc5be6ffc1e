"""Keyed state for streams: first row per key, and best row per key.

A function call costs far more than a row, and most keys have few rows, so keys
are dealt to a fixed number of buckets. ``applyInPandasWithState`` hands all rows
of a bucket in a micro-batch to one call, with what is stored of the bucket's
keys. The functions emit a row only when it changes the answer, so downstream
logs stay small.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Ship these functions to Python workers by value, so workers need only
# pandas and pyspark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Parts that the keys are dealt to. A stream keeps the number it was started with.
BUCKETS = 1024


def _changed_rows(stream: DataFrame, keys: Sequence[str], held: Sequence[str],
                  ordered: Callable[[pd.DataFrame | None, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """The rows that become the stored one of their key.

    ``held`` are the columns to store. ``ordered`` puts the stored and the new rows
    in one order, in which the first row of each key wins.
    """
    columns, keys, held = stream.columns, list(keys), list(held)

    def fn(bucket, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(pdfs), ignore_index=True)[columns]
        stored = pd.read_feather(io.BytesIO(state.get[0])) if state.exists else None
        if stored is not None:
            stored.index = range(-len(stored), 0)
        winners = ordered(stored, rows[held]).drop_duplicates(keys)
        new = winners.index[winners.index >= 0]
        if len(new):
            kept = io.BytesIO()
            winners.reset_index(drop=True).to_feather(kept, compression="zstd")
            state.update((kept.getvalue(),))
            yield rows.loc[new]

    return stream.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))).groupBy("_bucket").applyInPandasWithState(
        fn, stream.schema, "stored BINARY", "append", GroupStateTimeout.NoTimeout
    )


def first_per_key(stream: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Emit, once per key, its row with the lowest ``order`` (order must be
    non-null); later rows of a key already emitted are dropped. Batches are
    expected in ``order`` order, as when landing files follow the input."""
    def ordered(stored: pd.DataFrame | None, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([stored, rows.sort_values(order)])

    return _changed_rows(stream, keys, [*keys, order], ordered)


def best_per_key(stream: DataFrame, keys: Sequence[str], rank: Sequence[tuple[str, bool]]) -> DataFrame:
    """Emit a key's row whenever it beats the key's stored best.

    ``rank`` lists ``(column, higher_is_better)`` pairs compared in order;
    the ranking columns must be non-null numbers or timestamps. The last
    emitted row of each key is its best row over the whole stream.
    """
    by, ascending = [c for c, _ in rank], [not higher for _, higher in rank]

    def ordered(stored: pd.DataFrame | None, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([stored, rows]).sort_values(by, ascending=ascending, kind="stable")

    return _changed_rows(stream, keys, [*keys, *by], ordered)
