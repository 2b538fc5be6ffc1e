"""Bounded training samples that are the same on every run."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_texts(labelled: DataFrame, label: str, limit: int) -> pd.DataFrame:
    """At most ``limit`` different texts with their label, as ``text`` and ``label``.

    They are those with the least hashes. Only hashes are sorted; texts that
    repeat count once, so a group of copies can't fill the sample.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col(label).isNotNull()).select(
        F.xxhash64("text").alias("hash"), "text", F.col(label).alias("label"))
    least = usable.select("hash").distinct().orderBy("hash").limit(limit).agg(F.max("hash")).first()[0]
    if least is None:
        return pd.DataFrame({"text": [], "label": []})
    return (usable.where(F.col("hash") <= least).groupBy("hash").agg(F.min("text").alias("text"), F.min("label").alias("label"))
            .orderBy("hash").select("text", "label").toPandas())
