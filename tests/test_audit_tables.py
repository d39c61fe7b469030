"""Tables of audit events that are loaded, streamed, watched and compacted."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.operators.audit import OUTPUT_COLUMNS
from lakeloader.plans import audit
from lakeloader.session import load_table
from lakeloader.sinks import snapshots
from lakeloader.streaming.runner import run_batches
from lakeloader.streaming.sinks import table_parts
from tests.compare import bag


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def delivered(spark, root, tmp_path_factory):
    """The audit files of a small table as three text files, one written after
    another. One more body, made up here, has spaces between nested values."""
    folder = str(tmp_path_factory.mktemp("delivered"))
    bodies = load_table(spark, root, audit.TABLE).select("line_id", F.col("body").alias("value"))
    for k in range(3):
        bodies.where(F.col("line_id") % 3 == k).select("value").coalesce(1).write.mode("append").text(folder)
    with open(os.path.join(folder, "z.txt"), "w") as f:
        f.write(SPACED + "\n")
    return folder


SPACED = '{ "Records": [ {"eventID": "spaced", "requestParameters": {"a": { "b": [1,  2] }}} ] }'


def files_in(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_files_of_a_failed_run_do_not_count(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "k int, p string")
    assert snapshots.insert_new_rows(spark, rows, scratch, ["k"], ["p"]) == 2
    rows.write.parquet(snapshots.new_part(scratch))  # written, but never named
    assert bag(snapshots.read_snapshot(spark, scratch, rows.schema).collect()) == bag(rows.collect())
    assert snapshots.insert_new_rows(spark, rows.withColumn("p", F.lit("z")), scratch, ["k"], ["p"]) == 0


def test_stream_of_files_gives_the_rows_of_the_batch_job(spark, root, delivered, scratch):
    streamed = audit.stream_files_to_parquet(spark, delivered, scratch)
    assert streamed.columns == OUTPUT_COLUMNS
    extra = spark.createDataFrame([(SPACED,)], "body string")
    expected = audit.au.flatten_bodies(load_table(spark, root, audit.TABLE).select("body").union(extra)).select(*OUTPUT_COLUMNS)
    assert bag(streamed.collect()) == bag(expected.collect())
    assert streamed.where("eventID = 'spaced'").first().requestParameters["a"].replace(" ", "") == '{"b":[1,2]}'


def test_controlled_stop(spark, delivered, scratch):
    writer = lambda: audit.delivered_files_writer(spark, delivered, f"{scratch}/out", 1)
    assert run_batches(writer(), f"{scratch}/checkpoint", 1) == 1
    first = spark.read.parquet(f"{scratch}/out").count()
    assert run_batches(writer(), f"{scratch}/checkpoint", 2) == 2
    assert spark.read.parquet(f"{scratch}/out").count() > first
    assert run_batches(writer(), f"{scratch}/checkpoint", 5) == 1


def test_replayed_micro_batches_are_not_added_again(spark, scratch):
    rows = spark.createDataFrame([(1, "a")], "k int, p string")
    sink = table_parts(scratch, ["p"])
    for batch in (0, 1, 1, 0):
        sink(rows, batch)
    snapshots.compact(spark, scratch, rows.schema, "p")
    sink(rows, 1)
    assert snapshots.read_snapshot(spark, scratch, rows.schema).count() == 2
    assert snapshots.compact(spark, f"{scratch}/none", rows.schema, "p").count() == 0


def test_large_partitions_get_several_files(spark, scratch):
    schema = T.StructType.fromDDL("k long, text string, day string")
    part = snapshots.new_part(scratch)
    rows = spark.range(0, 20_000, 1, 8).selectExpr("id AS k", "sha2(string(id), 256) AS text", "if(id < 19000, 'a', 'b') AS day")
    rows.write.partitionBy("day").parquet(part)
    snapshots.publish(scratch, [part])
    report = {r.day: r for r in snapshots.compact(spark, scratch, schema, "day", target_bytes=200_000).collect()}
    assert 4 <= report["a"].files_after <= 8 and report["b"].files_after == 1
    assert snapshots.read_snapshot(spark, scratch, schema).agg(F.sum("k")).first()[0] == sum(range(20_000))


def test_each_packed_file_has_a_task_of_its_own(spark, scratch):
    part = snapshots.new_part(scratch)
    rows = spark.range(0, 200, 1, 4).selectExpr("id AS k", "if(id % 20 = 0, null, id % 20) AS day")
    rows.write.partitionBy("day").parquet(part)
    snapshots.publish(scratch, [part])
    snapshots.compact(spark, scratch, rows.schema, "day")
    folders = snapshots.published(scratch)[0]
    tasks = [os.path.basename(f).split("-")[1] for folder in folders for f in files_in(folder)]
    assert len(tasks) == len(set(tasks)) == 20
