"""Expiring deduplication, parallel reads of SQL tables, layouts, inventories."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeloader.plans import actions
from lakeloader.sinks import catalog, jdbc
from lakeloader.streaming.sources import read_stream
from tests.compare import assert_same, bag, duck


def _received(hours: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1) + dt.timedelta(hours=hours)


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_expiring_dedup(spark, scratch, batches):
    """Made-up redeliveries from minutes to days after the first copy."""
    chance = random.Random(batches)
    rows = []
    for event in range(120):
        at = chance.uniform(0, 400)
        for _ in range(chance.randint(1, 4)):
            rows.append((event, 1, "Open", None, _received(at), "web", str(len(rows))))
            at += chance.choice([0.2, 5, 24, 30, 100])
    rows.sort(key=lambda r: r[4])
    size = -(-len(rows) // batches)
    for k in range(0, len(rows), size):
        part = rows[k:k + size]
        chance.shuffle(part)
        spark.createDataFrame(part, actions.ACTION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = read_stream(spark, f"{scratch}/in", "parquet", actions.ACTION_SCHEMA, 1)
    found = [tuple(r) for r in actions.stream_dedup_expiring(spark, stream, scratch).collect()]
    assert len(found) == len(set(found)) and set(found) <= set(rows)
    for event in range(120):
        kept = sorted(r[4] for r in found if r[0] == event)
        copies = [r[4] for r in rows if r[0] == event]
        assert kept[0] == copies[0]
        assert all(b - a > dt.timedelta(hours=24) for a, b in zip(kept, kept[1:]))


def test_parallel_reads_lose_and_double_no_row(spark, scratch):
    target = jdbc.local_target(spark, "numbers", '"text" VARCHAR(20), "n" BIGINT')
    values = [None, -7, -1, 0, 2 ** 40, *[5] * 50, *range(40)]
    rows = spark.createDataFrame([(str(k % 11) if k % 5 else None, v) for k, v in enumerate(values)], "text string, n long")
    numbered = rows.withColumn("row_no", F.monotonically_increasing_id())
    jdbc.append(spark, numbered, target, row_key=["row_no"])
    for split_by in (None, '"n"', 'LENGTH("text")', '"n" * 3'):
        for readers in (1, 3, 8):
            found = jdbc.read_table(spark, target, split_by, readers)
            assert found.rdd.getNumPartitions() == readers
            assert bag(found.collect()) == bag(rows.collect())


def test_sql_export(spark, data_dir, scratch):
    rows = spark.read.parquet(f"{data_dir}/odd/action_log.parquet").limit(3000).cache()
    source = jdbc.local_target(spark, "user_actions", actions.ACTION_TABLE_DDL)
    jdbc.append(spark, rows, source)
    found = actions.sql_export(spark, source, scratch + "/out")
    assert bag(found.drop("day").collect()) == bag(rows.collect())
    assert found.where("day is distinct from cast(time as date)").count() == 0


def test_one_day_in_two_layouts(spark, data_dir, scratch, capsys):
    root = f"{data_dir}/sf0.001"
    found = {r.format: r for r in actions.count_by_layout(spark, root, out=scratch + "/out").collect()}
    expected = spark.read.parquet(f"{root}/action_log.parquet").where("cast(time as date) = '2024-03-15'").count()
    assert found["json"].n == found["parquet"].n == expected > 0
    assert all(r.seconds > 0 for r in found.values())
    actions.on_day_parquet(spark, f"{scratch}/out/parquet", "2024-03-15").explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in capsys.readouterr().out


def test_inventory(spark):
    catalog.ensure_namespace(spark, "inventory_full")
    catalog.ensure_namespace(spark, "inventory_none")
    spark.createDataFrame([(1, None), (1, None)], "a int, b string").createOrReplaceTempView("inventory_view")
    catalog.save_as_table(spark.table("inventory_view"), "inventory_full.Two")
    own = catalog.inventory(spark).where(F.col("namespace").startswith("inventory_"))
    assert {tuple(r) for r in own.collect()} == {("inventory_full", "two", 2, 2), ("inventory_none", None, None, None)}
