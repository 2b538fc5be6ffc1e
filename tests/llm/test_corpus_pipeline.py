import pytest

from corpus_pipeline import drop_near_duplicates, drop_repeated_passages


def test_near_duplicates_are_dropped_by_row(spark):
    text = {name: " ".join(f"{name}{k}" for k in range(40)) for name in "abcde"}
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d"), (None, "d"), (None, "a"), (4, "e")]
    docs = spark.createDataFrame([(i, text[name], name) for i, name in rows], "doc_id long, text string, name string")
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    found = [(r.name, r.doc_id) for r in left.collect() if r.name != "d"]
    assert len(found) == 4 and set(found) == {("a", 1), ("b", 2), ("c", 3), ("e", 4)}
    assert left.where("name = 'd'").count() == 1


@pytest.mark.parametrize("stage", [drop_near_duplicates, drop_repeated_passages])
def test_stages_keep_columns_with_names_of_their_own(spark, stage):
    names = ["key", "repeated", "group", "rest", "bucket", "odd name.1"]
    rows = [(k, " ".join(f"word{k}x{n}" for n in range(30)), *[f"{c}{k}" for c in names]) for k in (1, 2)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    left = stage(spark, docs, "")
    assert left.columns == docs.columns and sorted(left.collect()) == sorted(docs.collect())
