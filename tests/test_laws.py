"""Jobs without a SQL statement, checked against plain-Python versions of
their rules, exact counterparts of approximations, or round-trip laws."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeloader.plans import actions, audit, prices, words

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _records(root):
    """Records of every body, parsed with Python's json module."""
    out = []
    for body in pq.read_table(os.path.join(root, "audit_lines.parquet"), columns=["body"]).column(0).to_pylist():
        try:
            env = json.loads(body)
        except ValueError:
            continue
        recs = env.get("Records") if isinstance(env, dict) else None
        if isinstance(recs, list):
            out.extend(r if isinstance(r, dict) else {} for r in recs)
    return out


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _event_time(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    s = s[:-1] + "+00:00" if s.endswith("Z") else s
    if not re.search(r"[+-]\d{2}:?\d{2}$", s):
        s += "+00:00"
    s = re.sub(r"\.(\d{1,6})\d*", lambda m: "." + m.group(1).ljust(6, "0"), s)
    t = dt.datetime.fromisoformat(s).astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t.replace(microsecond=0)


def test_request_params_match_python(spark, root):
    want = Counter()
    for r in _records(root):
        params = r.get("requestParameters")
        if isinstance(params, dict):
            for k, v in params.items():
                want[(_text(r.get("eventID")), k, _text(v))] += 1
    got = Counter(tuple(x) for x in audit.request_params(spark, root).collect())
    assert got == want


def test_identity_and_resources_match_python(spark, root):
    def get(d, *path):
        for p in path:
            d = d.get(p) if isinstance(d, dict) else None
        return _text(d)

    ids, res = Counter(), Counter()
    for r in _records(root):
        ids[(get(r, "eventID"), get(r, "userIdentity", "type"), get(r, "userIdentity", "userName"),
             get(r, "userIdentity", "accountId"),
             get(r, "userIdentity", "sessionContext", "sessionIssuer", "userName"),
             get(r, "userIdentity", "sessionContext", "attributes", "mfaAuthenticated"),
             get(r, "userIdentity", "webIdFederationData", "federatedProvider"))] += 1
        rs = r.get("resources")
        arns = None if not isinstance(rs, list) else tuple(get(x, "ARN") for x in rs)
        params = r.get("requestParameters")
        bucket = _text(params.get("bucketName")) if isinstance(params, dict) else None
        res[(get(r, "eventID"), arns, arns[0] if arns else None, bucket)] += 1
    got_ids = Counter(tuple(x) for x in audit.identity_fields(spark, root).collect())
    got_res = Counter((r.event_id, None if r.arns is None else tuple(r.arns), r.first_arn, r.bucket_name)
                      for r in audit.resource_fields(spark, root).collect())
    assert got_ids == ids
    assert got_res == res


def test_batch_output_times_match_python(spark, root, scratch):
    want = Counter((_text(r.get("eventID")), _event_time(r.get("eventTime"))) for r in _records(root))
    out = audit.batch_to_parquet(spark, root, out=scratch + "/audit")
    got = Counter((r.eventID, r.timestamp) for r in out.select("eventID", "timestamp").collect())
    assert got == want
    assert len(spark.read.parquet(scratch + "/audit").columns) == 25
    assert dict(out.dtypes)["date"] == "date"


def test_distinct_ips_within_allowed_error(spark, root):
    approx = audit.distinct_ips_approx(spark, root)
    exact = audit.audit_records(spark, root).groupBy(
        F.col("recipientAccountId").alias("account_id"), "date").agg(
        F.count_distinct("sourceIPAddress").alias("exact"))
    cond = (approx.account_id.eqNullSafe(exact.account_id)) & (approx.date.eqNullSafe(exact.date))
    rows = approx.join(exact, cond, "full").collect()
    assert rows and all(r.distinct_ips is not None and r.exact is not None for r in rows)
    for r in rows:
        assert abs(r.distinct_ips - r.exact) <= (1 if r.exact < 20 else 0.05 * r.exact)


def test_quantiles_within_rank_bound(spark, root):
    closes = {}
    for r in prices.loaded(spark, root).collect():
        closes.setdefault(r.feed, []).append(r.close)
    for r in prices.close_quantiles_approx(spark, root).collect():
        values = sorted(closes[r.feed])
        n = len(values)
        for q, v in ((0.5, r.median), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_word_counts_match_python(spark, root, scratch):
    lines = pq.read_table(os.path.join(root, "text_lines.parquet"), columns=["value"]).column(0).to_pylist()
    want = Counter(tok for line in lines if line is not None for tok in line.split(" "))
    got = {r.word: r["count"] for r in words.running_counts(spark, root, out=scratch + "/wc").collect()}
    assert got == dict(want)
    ranked = words.ranked_counts(spark, root, out=scratch + "/wr").collect()
    order = sorted(want.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    assert [(r.word, r["count"], r.rank) for r in ranked] == [
        (w, c, i + 1) for i, (w, c) in enumerate(order)]


def test_rows_as_json_round_trip(spark, root):
    packed = actions.rows_as_json(spark, root)
    back = packed.select(F.from_json("json", actions.ACTION_SCHEMA).alias("r")).select("r.*")
    trunc = [F.date_trunc("millisecond", c).alias(c) if c in ("time", "received_at") else F.col(c)
             for c in actions.COLUMNS]
    src = actions.actions(spark, root).select(*trunc)
    assert back.select(*trunc).exceptAll(src).count() == 0
    assert src.exceptAll(back.select(*trunc)).count() == 0
    sample = json.loads(packed.where(F.col("json").contains('"props"')).first().json)
    assert isinstance(sample["props"], str)


def test_props_parsed_values(spark, root):
    rows = actions.props_parsed(spark, root).join(actions.actions(spark, root).select("event_id", "props"),
                                                 "event_id").collect()
    for r in rows:
        try:
            doc = json.loads(r.props) if r.props is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            assert (r.page, r.ms, r.tags) == (None, None, None)
            continue
        page = doc.get("page")
        assert r.page == (page if page is None or isinstance(page, str) else _text(page))
        ms = doc.get("ms")
        assert r.ms == (ms if isinstance(ms, int) and not isinstance(ms, bool) else None)


def test_progress_rows_account_for_every_row(spark, root):
    report = actions.stream_progress(spark, root).collect()
    total = spark.read.parquet(os.path.join(root, "action_log.parquet")).count()
    assert sum(r.num_input_rows for r in report) == total
    assert len({r.batch_id for r in report}) == len(report)


def test_catalog_listing_flags(spark, root):
    rows = actions.catalog_listing(spark, root, table="Saved_Actions", view="People_View").collect()
    got = {(r.table_name, r.is_temporary, r.namespace == "") for r in rows}
    assert got == {("saved_actions", False, False), ("people_view", True, True)}


def test_json_inference_reads_back_values(spark, root, scratch):
    src = actions.actions(spark, root)
    src.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(scratch + "/j")
    got = actions.json_inferred(spark, scratch + "/j")
    assert dict(got.dtypes) == {"event_id": "bigint", "person_id": "bigint", "action": "string",
                                "time": "string", "received_at": "string", "device": "string",
                                "props": "string"}
    typed = got.withColumn("time", F.to_timestamp("time")).withColumn("received_at", F.to_timestamp("received_at"))
    assert typed.exceptAll(src).count() == 0 and src.exceptAll(typed).count() == 0


def test_relocated_partition_keeps_counts(spark, root):
    moved = audit.partition_relocate(spark, root).collect()
    per_date = {r.date: r.n for r in audit.rows_per_date(spark, root).collect()}
    assert {r.date: r.n for r in moved} == per_date
    relocated = [r.date for r in moved if r.relocated]
    assert relocated == [max(d for d in per_date if d is not None)]


def test_watermarked_counts_are_exact_for_closed_windows(spark, root):
    got = {(r.action, r.window_start): r.n for r in actions.hourly_action_counts_watermarked(spark, root).collect()}
    want = {(r.action, r.window_start): (r.n, r.window_end)
            for r in actions.hourly_counts(actions.actions(spark, root)).collect()}
    assert all(want[k][0] == n for k, n in got.items())
    latest = actions.actions(spark, root).agg(F.max("time")).first()[0]
    closed = {k for k, (_, end) in want.items() if end <= latest - dt.timedelta(hours=1)}
    assert closed <= set(got)


def test_hourly_counts_from_json_files_equal_parquet(spark, root, scratch):
    from lakeloader.sources.files import read_json

    src = actions.actions(spark, root)
    src.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(scratch + "/events")
    from_json = actions.hourly_action_counts(
        spark, root, source=read_json(spark, scratch + "/events", actions.ACTION_SCHEMA))
    from_parquet = actions.hourly_action_counts(spark, root)
    assert sorted(map(tuple, from_json.collect()), key=str) == sorted(map(tuple, from_parquet.collect()), key=str)
