import pytest
from pyspark.sql import functions as F

from setlist.plans import refresh as R

LAYOUT = "id string, name string, score double, label string"
OLD = [("a", "x", 1.0, None), ("b", "x", 1.0, None), ("c", "x ", 1.0, "l"), ("d", "x", None, "l"), ("e", "gone", 0.0, None)]
NEW = [("a", "x", 1.0, None), ("b", "X", 1.5, "n"), ("c", "x", 1.0, "l"), ("d", "x", None, "l"), ("f", "come", 0.0, None)]


@pytest.fixture
def table(spark, tmp_path):
    name = "refreshed_" + tmp_path.name.replace("-", "_")
    R.publish(spark.createDataFrame(OLD, LAYOUT), name, str(tmp_path / "old"))
    yield name
    spark.sql(f"DROP TABLE {name}")


def test_refresh_reports_changes_once(spark, tmp_path, table):
    new = spark.createDataFrame(NEW, LAYOUT)
    changes = {tuple(r) for r in R.refresh(new, table, "id", str(tmp_path / "new")).collect()}
    assert changes == {("b", "update", "name,score,label"), ("c", "update", "name", ), ("e", "delete", None), ("f", "insert", None)}
    assert sorted(spark.table(table).collect()) == sorted(new.collect())
    assert R.refresh(new, table, "id", str(tmp_path / "again")).count() == 0


def test_a_stopped_refresh_leaves_the_table(spark, tmp_path, table):
    fails = spark.createDataFrame(NEW, LAYOUT).withColumn("name", F.when(F.col("id") == "f", F.raise_error(F.lit("stopped"))).otherwise(F.col("name")))
    with pytest.raises(Exception, match="stopped"):
        R.refresh(fails, table, "id", str(tmp_path / "new"))
    assert {r.id for r in spark.table(table).collect()} == {r[0] for r in OLD}
