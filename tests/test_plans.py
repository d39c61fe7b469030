"""Physical plans: filters and columns reach the scan, partitions are
pruned, and native jobs never leave the JVM."""

import os

import pytest
from pyspark.sql import functions as F

from lakeloader.plans import actions, audit, kv, people, prices, samples


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_filter_pushed_to_scan(spark, root):
    plan = plan_of(kv.small_keys_sorted(spark, root))
    assert "PushedFilters: [IsNotNull(key), LessThan(key,10)]" in plan


def test_columns_pruned_at_scan(spark, root):
    plan = plan_of(audit.hourly_event_counts(spark, root))
    assert "ReadSchema: struct<body:string>" in plan
    plan = plan_of(people.older_than(spark, root))
    assert "ReadSchema: struct<person_id:bigint,name:string,age:bigint>" in plan


def test_day_partition_pruned(spark, root, scratch):
    actions.partitioned_write(spark, root, out=scratch + "/by_day")
    back = spark.read.parquet(scratch + "/by_day")
    day = back.select("day").where(F.col("day").isNotNull()).first().day
    one = back.where(F.col("day") == F.lit(day))
    assert "PartitionFilters: [isnotnull(day" in plan_of(one)
    total = actions.partitioned_write(spark, root, out=scratch + "/by_day2")
    assert one.count() == total.where(F.col("day") == F.lit(day)).first().n


@pytest.mark.parametrize("job", [samples.square_int, samples.square_float, samples.square_array,
                                 samples.int_function_on_floats, prices.rejects, audit.top_users_per_account,
                                 kv.values_per_key])
def test_native_jobs_have_no_python_steps(spark, root, job):
    plan = plan_of(job(spark, root))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_first_rows_are_trimmed_and_shuffled_as_they_are(spark, root):
    below = plan_of(actions.sessions(spark, root)).split("Exchange hashpartitioning(event_id")[1]
    assert "WindowGroupLimit" in below and "min_by" not in below


def test_first_row_of_each_key(spark):
    from lakeloader.operators.relational import first_per_key

    rows = [(1, 5, "late"), (1, 2, "early"), (1, 2, "early"), (None, 3, None), (None, 4, "x"), (2, None, "null first"),
            (2, 1, "y"), (3, None, None)]
    df = spark.createDataFrame(rows, "k int, at int, v string").repartition(3)
    found = first_per_key(df, ["k"], ["at"])
    assert found.columns == ["k", "at", "v"]
    assert set(map(tuple, found.collect())) == {(1, 2, "early"), (None, 3, None), (2, None, "null first"), (3, None, None)}
    assert found.count() == 4
    assert first_per_key(df.limit(0), ["k"], ["at"]).count() == 0


def test_repartitioned_squares_use_100_partitions(spark, root):
    df = samples.square_repartitioned(spark, root)
    assert df.rdd.getNumPartitions() == 100
    same = samples.square_int(spark, root).select("sample_id", "square")
    assert sorted(df.collect()) == sorted(same.collect())


def test_hot_key_sort_spreads_over_tasks(spark, scratch):
    from lakeloader.operators.relational import sort_spread

    # Four fifths of the rows share key 0. Small shuffle partitions would be
    # merged back into one by adaptive execution, so that is off here.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        hot = spark.range(0, 40000).select(
            F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id")).alias("key"))
        sorted_df = sort_spread(hot.repartition(8), ["key"])
        counts = [r["count"] for r in sorted_df.groupBy(F.spark_partition_id()).count().collect()]
        assert max(counts) < 0.5 * 40000, counts
        keys = [r.key for r in sorted_df.collect()]
        assert keys == sorted(keys)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
