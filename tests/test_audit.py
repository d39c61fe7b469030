"""Audit envelope flattening on hand-made envelopes."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lakeloader.operators import audit as au
from lakeloader.streaming.runner import start_periodic


def _record(i, event_time, **extra):
    rec = {"eventID": f"e{i}", "eventName": "Get", "eventTime": event_time,
           "recipientAccountId": "123456789012", "unknownField": {"x": 1}}
    rec.update(extra)
    return rec


def _lines(spark, bodies):
    rows = [(i, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "line_id long, body string")


def test_records_times_and_nested_text(spark):
    bodies = [
        json.dumps({"Records": [_record(1, "2024-03-05T00:30:00Z"),
                                _record(2, "2024-03-05T12:30:00.250Z",
                                        requestParameters={"a": {"b": 1}, "n": 5, "z": None}),
                                _record(3, "2024-03-05T23:59:59")]}),
        json.dumps({"Records": [_record(4, "junk"), _record(5, "2024-03-05T03:00:00+02:00"),
                                _record(6, "2024-03-05T03:00:00 PM"), _record(7, "")]}),
        json.dumps({"Records": []}),
        json.dumps({"Records": None}),
        json.dumps({"Other": 1}),
        '{"Records": [{"eventID": "t1"',
    ]
    rows = {r.eventID: r for r in au.flatten_bodies(_lines(spark, bodies)).collect()}
    assert sorted(rows) == ["e1", "e2", "e3", "e4", "e5", "e6", "e7"]
    assert rows["e1"].timestamp == dt.datetime(2024, 3, 5, 0, 30)
    assert rows["e2"].timestamp == dt.datetime(2024, 3, 5, 12, 30)
    assert rows["e3"].timestamp == dt.datetime(2024, 3, 5, 23, 59, 59)
    assert rows["e5"].timestamp == dt.datetime(2024, 3, 5, 1, 0)
    assert {rows[k].date for k in ("e1", "e2", "e3")} == {dt.date(2024, 3, 5)}
    for k in ("e4", "e6", "e7"):
        assert rows[k].timestamp is None and rows[k].date is None
    assert rows["e2"].requestParameters == {"a": '{"b":1}', "n": "5", "z": None}
    assert len(rows["e1"]) == 25


def test_unparsed_reasons(spark):
    bodies = ['{"Records": []}', '{"Records": null}', '{"Other": 1}', '{"Records": "x"}',
              '{"Records": [{"eventID"', 'not json', json.dumps({"Records": [_record(1, "")]})]
    df = _lines(spark, bodies).select("line_id", au.unparsed_reason(F.col("body")).alias("r"))
    got = {r.line_id: r.r for r in df.collect()}
    assert got == {0: "empty_records", 1: "no_records", 2: "no_records", 3: "no_records",
                   4: "invalid_json", 5: "invalid_json", 6: None}


def test_path_fields(spark):
    paths = ["AuditLogs/123456789012/Trail/nx-east-1/2024/03/16/f.json.gz",
             "AuditLogs/123456789012/Trail/nx-east-1/2024/02/30/f.json.gz",
             "AuditLogs/12345/Trail/nx/2024/03/16/f.json.gz",
             "AuditLogs/123456789012/Trail/nx-east-1/2024/03/16/"]
    df = spark.createDataFrame([(p,) for p in paths], "p string").select(au.path_fields(F.col("p")))
    got = [tuple(r) for r in df.collect()]
    assert got == [("123456789012", "nx-east-1", dt.date(2024, 3, 16), "f.json.gz"),
                   ("123456789012", "nx-east-1", None, "f.json.gz"),
                   ("", "", None, ""), ("", "", None, "")]


def test_stream_of_files_restarts_without_reloading(spark, scratch):
    from lakeloader.plans import audit as plans

    src = f"{scratch}/logs"
    os.makedirs(src)
    _write(f"{src}/a.json", [_record(1, "2024-03-05T00:30:00Z"), _record(2, "2024-03-06T10:00:00Z")])
    _write(f"{src}/b.json", [])
    assert plans.stream_files_to_parquet(spark, src, scratch).count() == 2
    _write(f"{src}/c.json", [_record(3, "junk")])
    back = plans.stream_files_to_parquet(spark, src, scratch)
    assert sorted(r.eventID for r in back.collect()) == ["e1", "e2", "e3"]
    assert back.where(F.col("date").isNull()).count() == 1
    assert len(back.columns) == 25


def _write(path, records):
    with open(path, "w") as f:
        f.write(json.dumps({"Records": records}) + "\n")


def test_stream_of_files_on_an_interval(spark, scratch):
    from lakeloader.plans import audit as plans

    src, out = f"{scratch}/logs", f"{scratch}/out"
    os.makedirs(src)
    _write(f"{src}/a.json", [_record(1, "2024-03-05T00:30:00Z")])
    q = start_periodic(plans.delivered_files_writer(spark, src, out), f"{scratch}/ck", "1 second")
    try:
        q.processAllAvailable()
        _write(f"{src}/b.json", [_record(2, "2024-03-05T01:30:00Z")])
        q.processAllAvailable()
    finally:
        q.stop()
    assert sorted(r.eventID for r in spark.read.parquet(out).collect()) == ["e1", "e2"]


def test_live_counts_only_grow_to_the_final_count(spark, scratch):
    from lakeloader.plans import audit as plans

    src, out = f"{scratch}/logs", f"{scratch}/out"
    os.makedirs(src)
    for i in range(6):
        _write(f"{src}/f{i}.json", [_record(10 * i + k, f"2024-03-0{1 + k % 3}T10:00:00Z") for k in range(5)])
    snapshots = []
    writer = plans.delivered_files_writer(spark, src, out, max_files_per_trigger=1)
    query = writer.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    final = {r.date: r.n for r in plans.query_while_running(
        spark, query, out, poll_s=0.05, on_poll=lambda rows: snapshots.append({r.date: r.n for r in rows}))
        .collect()}
    assert sum(final.values()) == 30
    assert snapshots
    for earlier, later in zip(snapshots, snapshots[1:] + [final]):
        assert all(n <= later.get(d, 0) for d, n in earlier.items())
