"""Streams fed in several micro-batches, with restarts between them."""

import datetime as dt

from pyspark.sql import functions as F

from lakeloader.plans import actions, audit, words
from lakeloader.sinks import jdbc
from lakeloader.streaming import sinks as ss
from lakeloader.streaming.runner import run_available
from lakeloader.streaming.sources import read_stream


def _add_batch(spark, folder, i, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/b{i:03d}")


def _stream(spark, folder, schema):
    return read_stream(spark, folder, "parquet", schema, max_files_per_trigger=1,
                       options={"recursiveFileLookup": "true"})


def test_word_count_restarts_without_double_counting(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/wc"
    _add_batch(spark, src, 1, [(1, None, "a b a")], words.LINES_SCHEMA)
    words.running_counts(spark, "", out=out, stream=_stream(spark, src, words.LINES_SCHEMA))
    first = {r.word: r["count"] for r in ss.read_current(spark, f"{out}/out", words.COUNTS_SCHEMA).collect()}
    assert first == {"a": 2, "b": 1}
    # The same checkpoint again: nothing new, nothing counted twice.
    words.running_counts(spark, "", out=out, stream=_stream(spark, src, words.LINES_SCHEMA))
    _add_batch(spark, src, 2, [(2, None, "A  b"), (3, None, None)], words.LINES_SCHEMA)
    got = words.running_counts(spark, "", out=out, stream=_stream(spark, src, words.LINES_SCHEMA))
    assert {r.word: r["count"] for r in got.collect()} == {"a": 2, "b": 2, "A": 1, "": 1}


def _t(h, m):
    return dt.datetime(2024, 3, 1, h, m)


def test_watermark_drops_late_rows(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/wm"
    batches = [[_t(10, 5), _t(10, 10)], [_t(13, 0)], [_t(10, 20), _t(12, 30)], [_t(16, 0)]]
    expected = [{}, {10: 2}, {10: 2}, {10: 2, 12: 1, 13: 1}]
    for i, (times, want) in enumerate(zip(batches, expected)):
        rows = [(i * 10 + k, 1, "Open", t, t, "web", None) for k, t in enumerate(times)]
        _add_batch(spark, src, i, rows, actions.ACTION_SCHEMA)
        counts = actions.watermarked_hourly_counts(_stream(spark, src, actions.ACTION_SCHEMA))
        writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{out}/out")
        run_available(writer, f"{out}/checkpoint")
        written = spark.read.parquet(f"{out}/out") if i else None
        got = {} if written is None else {r.window_start.hour: r.n for r in written.collect()}
        assert got == want, f"after batch {i + 1}"


def test_hourly_upserts_match_batch_and_survive_replay(spark, scratch, data_dir):
    src = f"{scratch}/in"
    table = spark.read.parquet(f"{data_dir}/sf0.001/action_log.parquet")
    parts = table.withColumn("part", F.col("event_id") % 3)
    for i in range(3):
        parts.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{src}/b{i}")
    target = jdbc.local_target(spark, "hourly", actions.HOURLY_TABLE_DDL)
    got = actions.hourly_action_counts_stream(
        spark, "", target=target, checkpoint=f"{scratch}/ck",
        stream=_stream(spark, src, actions.ACTION_SCHEMA))
    want = actions.hourly_counts(table)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    # Applying the same absolute counts again leaves the table as it is.
    ss.upsert_jdbc(target, ["action", "window_start"])(want, 99)
    again = jdbc.read_table(spark, target)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_dedup_keeps_first_received_copy_across_batches(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/dd"
    t0 = dt.datetime(2024, 3, 1, 10, 0)
    b1 = [(1, 7, "Open", t0, t0, "web", "first"), (2, 7, "Click", t0, t0 + dt.timedelta(seconds=5), "web", "x"),
          (1, 7, "Open", t0, t0 + dt.timedelta(seconds=9), "web", "later copy")]
    b2 = [(1, 7, "Open", t0, t0 + dt.timedelta(hours=2), "web", "much later"), (3, 8, None, None, t0, "ios", None)]
    _add_batch(spark, src, 1, b1, actions.ACTION_SCHEMA)
    _add_batch(spark, src, 2, b2, actions.ACTION_SCHEMA)
    got = actions.stream_dedup(spark, "", out=out, stream=_stream(spark, src, actions.ACTION_SCHEMA))
    rows = {r.event_id: r.props for r in got.collect()}
    assert rows == {1: "first", 2: "x", 3: None}


def test_dedup_of_an_empty_stream_is_empty(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in")
    got = actions.stream_dedup(spark, "", out=f"{scratch}/dd",
                               stream=_stream(spark, f"{scratch}/in", actions.ACTION_SCHEMA))
    assert got.count() == 0 and got.columns == actions.COLUMNS


def test_totals_and_update_counts_over_batches(spark, scratch, data_dir):
    src = f"{scratch}/in"
    table = spark.read.parquet(f"{data_dir}/sf0.001/action_log.parquet")
    halves = table.withColumn("half", F.col("event_id") % 2)
    for i in range(2):
        halves.where(F.col("half") == i).drop("half").coalesce(1).write.parquet(f"{src}/b{i}")
    total = actions.stream_total(spark, "", out=f"{scratch}/t", stream=_stream(spark, src, actions.ACTION_SCHEMA))
    assert total.first().n == table.count()
    counts = actions.counts_update_mode(spark, "", checkpoint=f"{scratch}/ck",
                                        stream=_stream(spark, src, actions.ACTION_SCHEMA))
    want = {r.action: r["count"] for r in table.groupBy("action").count().collect()}
    assert {r.action: r.n for r in counts.collect()} == want


def test_periodic_trigger_processes_new_files(spark, scratch):
    from lakeloader.streaming.runner import start_periodic

    src, out = f"{scratch}/in", f"{scratch}/out"
    _add_batch(spark, src, 1, [(1, None, "x y")], words.LINES_SCHEMA)
    stream = _stream(spark, src, words.LINES_SCHEMA)
    writer = words.tokens(stream).writeStream.format("parquet").option("path", out)
    query = start_periodic(writer, f"{scratch}/ck", "1 second")
    try:
        query.processAllAvailable()
        _add_batch(spark, src, 2, [(2, None, "z")], words.LINES_SCHEMA)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.word for r in spark.read.parquet(out).collect()) == ["x", "y", "z"]


def test_dedup_restart_remembers_seen_ids(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/dd"
    t0 = dt.datetime(2024, 3, 1, 10, 0)
    _add_batch(spark, src, 1, [(1, 7, "Open", t0, t0, "web", "first")], actions.ACTION_SCHEMA)
    actions.stream_dedup(spark, "", out=out, stream=_stream(spark, src, actions.ACTION_SCHEMA))
    later = t0 + dt.timedelta(minutes=5)
    _add_batch(spark, src, 2, [(1, 7, "Open", t0, later, "web", "again"), (2, 8, "Click", t0, later, "ios", "new")],
               actions.ACTION_SCHEMA)
    got = actions.stream_dedup(spark, "", out=out, stream=_stream(spark, src, actions.ACTION_SCHEMA))
    assert sorted((r.event_id, r.props) for r in got.collect()) == [(1, "first"), (2, "new")]


def test_progress_report_keeps_every_batch(spark, scratch):
    src = f"{scratch}/in"
    # More micro-batches than a query's recent-progress buffer (100) holds.
    for i in range(102):
        _add_batch(spark, src, i, [(i, 1, "Open", None, dt.datetime(2024, 3, 1), "web", None)] * 2,
                   actions.ACTION_SCHEMA)
    report = actions.stream_progress(spark, "", checkpoint=f"{scratch}/ck",
                                     stream=_stream(spark, src, actions.ACTION_SCHEMA)).collect()
    assert [r.batch_id for r in report] == list(range(102))
    assert sum(r.num_input_rows for r in report) == 204


def test_audit_stream_reads_a_table_of_several_files(spark, scratch):
    rows = [(k, '{"Records": [{"eventTime": "2024-03-0%dT10:00:00Z"}]}' % (1 + k % 2)) for k in range(6)]
    spark.createDataFrame(rows, "line_id long, body string").repartition(3).write.parquet(f"{scratch}/audit_lines.parquet")
    got = audit.rows_per_date(spark, scratch)
    assert sorted(map(tuple, got.collect())) == [(dt.date(2024, 3, 1), 3), (dt.date(2024, 3, 2), 3)]


def _action_parts(spark, root, times):
    rows = [(k, 1, "Open", t, t, "web", None) for k, t in enumerate(times)]
    spark.createDataFrame(rows, actions.ACTION_SCHEMA).repartition(3).write.parquet(f"{root}/action_log.parquet")


def test_row_writer_gets_the_rows_of_all_files(spark, scratch):
    _action_parts(spark, scratch, [_t(10, k) for k in range(6)])
    assert sorted(r.event_id for r in actions.stream_foreach(spark, scratch).collect()) == list(range(6))


def test_closed_windows_of_a_table_of_several_files(spark, scratch):
    _action_parts(spark, f"{scratch}/a", [_t(10, 5), _t(10, 10), _t(12, 0)])
    counts = actions.hourly_action_counts_watermarked(spark, f"{scratch}/a")
    assert [(r.window_start.hour, r.n) for r in counts.collect()] == [(10, 2)]
    # No window has closed yet.
    _action_parts(spark, f"{scratch}/b", [_t(10, 5)])
    assert actions.hourly_action_counts_watermarked(spark, f"{scratch}/b").collect() == []
