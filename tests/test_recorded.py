"""Small tables with well-known answers: the classic three-person example,
key-value pairs and generated records."""

import os

import pytest

from lakeloader.plans import kv, people


@pytest.fixture()
def tiny_root(spark, scratch):
    root = os.path.join(scratch, "tables")
    # Three made-up people; the first has no age.
    spark.createDataFrame([(1, "Michael", None, "a"), (2, "Andy", 30, "b"), (3, "Justin", 19, "c")],
                          "person_id long, name string, age long, city string"
                          ).write.parquet(os.path.join(root, "people.parquet"))
    spark.createDataFrame([(0, "val_0"), (0, "val_0"), (0, "val_0"), (2, "val_2"), (4, "val_4"), (5, "val_5"),
                           (238, "val_238"), (86, None)], "key int, value string"
                          ).write.parquet(os.path.join(root, "kv_pairs.parquet"))
    return root


def test_people_examples(spark, tiny_root):
    assert sorted((r.name, r.age_next) for r in people.age_next_year(spark, tiny_root).collect()) == [
        ("Andy", 31), ("Justin", 20), ("Michael", None)]
    assert [(r.age, r.name) for r in people.older_than(spark, tiny_root).collect()] == [(30, "Andy")]
    assert sorted(((r.age, r.n) for r in people.count_by_age(spark, tiny_root).collect()), key=str) == sorted(
        [(19, 1), (None, 1), (30, 1)], key=str)
    assert people.total_count(spark, tiny_root).first().n == 3
    assert [r.name for r in people.teen_names_roundtrip(spark, tiny_root).collect()] == ["Justin"]
    assert sorted(r.name for r in people.view_sql(spark, tiny_root).collect()) == ["Andy", "Justin", "Michael"]
    for _ in range(2):
        assert people.global_view(spark, tiny_root).count() == 3


def test_key_value_examples(spark, tiny_root):
    lines = [r.line for r in kv.formatted_rows(spark, tiny_root).collect()]
    assert sorted(lines) == ["Key: 0, Value: val_0"] * 3 + ["Key: 2, Value: val_2", "Key: 4, Value: val_4",
                                                            "Key: 5, Value: val_5"]
    joined = kv.join_generated(spark, tiny_root)
    assert joined.columns == ["key", "value", "rec_key", "rec_value"]
    assert sorted((r.key, r.rec_value) for r in joined.collect()) == [
        (2, "val_2"), (4, "val_4"), (5, "val_5"), (86, "val_86")]
    assert [r.key for r in kv.small_keys_sorted(spark, tiny_root).collect()] == [0, 0, 0, 2, 4, 5]
    per_key = {r.key: (r["values"], r.n_rows) for r in kv.values_per_key(spark, tiny_root).collect()}
    assert per_key[0] == (["val_0", "val_0", "val_0"], 3)
    assert per_key[86] == ([], 1)


def test_category_counts_from_a_pandas_lookup(spark, data_dir):
    import pandas as pd

    from lakeloader.plans import actions

    root = os.path.join(data_dir, "sf0.001")
    lookup = pd.DataFrame({"action": ["Open", "Click"], "category": ["look", "touch"]})
    got = {r.category: r.n for r in actions.category_counts(spark, root, lookup=lookup).collect()}
    table = spark.read.parquet(os.path.join(root, "action_log.parquet"))
    assert got.get("look", 0) == table.where("action = 'Open'").count()
    assert got.get("touch", 0) == table.where("action = 'Click'").count()
    assert sum(got.values()) == table.count()
