"""Items that belong together because they share groups, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from setlist.session import new_run_dir


def shared_groups(members: DataFrame, group: list[str]) -> DataFrame:
    """The members of groups that have more than one; the others link nothing. ``members`` has no repeats."""
    return members.withColumn("_size", F.count("*").over(Window.partitionBy(*group))).where("_size > 1").drop("_size")


def linked_items(members: DataFrame, item: str, group: list[str]) -> DataFrame:
    """``(item, least)``: the least item that each one reaches through common groups.

    ``members`` has a row for each item of a group. In a round every item takes the
    least label found in its groups, then the label of the item so named, which
    shortens long chains. Both are grouped minima, so no group is ever gathered, and
    rounds are written to the shared folder until no label changes.
    """
    spark, folder = members.sparkSession, new_run_dir(members.sparkSession, "groups")
    members.select(item, *group).distinct().write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    labels, rounds = members.select(item, F.col(item).alias("least")).distinct(), 0
    while True:
        labelled = members.join(labels, item)
        around = labelled.groupBy(*group).agg(F.min("least").alias("around"))
        labelled.join(around, group).groupBy(item).agg(F.min("around").alias("around"), F.min("least").alias("before")).write.parquet(
            f"{folder}/around={rounds}")
        moved = spark.read.parquet(f"{folder}/around={rounds}")
        further = moved.select(F.col(item).alias("_named"), F.col("around").alias("least"))
        labels = moved.join(further, F.col("around") == F.col("_named")).select(item, "least")
        if moved.where("around <> before").isEmpty():
            return labels
        rounds += 1
