"""Inputs that must be loaded whole or refused, never altered. All made up."""

import pytest
from pyspark.sql import functions as F

from lakeloader.functions.nested import json_fields, parse_json
from lakeloader.operators.audit import flatten_bodies, unparsed_reason
from lakeloader.operators.records import parse_price_lines
from lakeloader.plans import audit
from lakeloader.plans.actions import json_inferred
from lakeloader.sinks import jdbc
from lakeloader.sinks.files import convert_format


def test_price_lines_with_lone_quotes_and_huge_prices(spark):
    lines = ["header", '3-Feb-15,1,1,1,1,5,5" pipe', '4-Feb-15,1,1,1,1,5,"open', "5-Feb-15,1e39,1,1,1,5", '6-Feb-15,"1","2",3,4,5']
    rows = spark.createDataFrame([(k + 1, x) for k, x in enumerate(lines)], "line_no int, line string")
    found = {r["line_no"]: r for r in parse_price_lines(rows).collect()}
    assert [found[k]["reject_reason"] for k in (2, 3, 4, 5)] == [None, None, "price", None]
    assert found[5]["high"] == 2


def test_json_with_more_after_it_is_malformed(spark):
    bad = ['{"page":"a"} junk', '{"page":"a"},{"page":"b"}', '{"page":"a"', "", None, '{"page":"a"}]', '{"page":"a"}] junk',
           '{"page":"a"},null]', '{"page":"a"},{"end of text":"1"}]', '{"page":"a"}]}', '[{"page":"a"}]', '"page"', "5", "null"]
    texts = [' {"page":"a"}\n', *bad]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    pages = rows.select("id", json_fields(F.col("text"), "page")).collect()
    assert {r[0]: r[1] for r in pages} == {0: "a"} | {k: None for k in range(1, len(texts))}
    parsed = rows.select("id", parse_json(F.col("text"), "page string")["page"].alias("page")).collect()
    assert {r[0]: r[1] for r in parsed} == {0: "a"} | {k: None for k in range(1, len(texts))}


def test_audit_body_with_more_after_it(spark):
    body = '{"Records":[{"eventID":"e"}]}'
    rows = spark.createDataFrame([(body,), (body + " junk",), (body + "] junk",), (body + "]",)], "body string")
    assert flatten_bodies(rows).count() == 1
    assert {r[0] for r in rows.select(unparsed_reason(F.col("body"))).collect()} == {None, "invalid_json"}


def test_long_text_is_never_cut(spark):
    target = jdbc.local_target(spark, "long_text", '"k" VARCHAR(3000), "n" INTEGER')
    rows = spark.createDataFrame([("a" * 2000 + "x", 1), ("a" * 2000 + "y", 2)], "k string, n int")
    assert jdbc.full_refresh(spark, rows, target) == 2
    with pytest.raises(ValueError, match="3000 characters"):
        jdbc.full_refresh(spark, rows.withColumn("k", F.repeat("k", 2)), target)
    assert jdbc.read_table(spark, target).count() == 2


def test_null_keys_match_null_keys(spark):
    target = jdbc.local_target(spark, "null_keys", '"k" VARCHAR(30), "j" INTEGER, "n" INTEGER')
    schema = "k string, j int, n int"
    first = spark.createDataFrame([("a", 1, 1), (None, 1, 2), ("b", None, 3)], schema)
    assert jdbc.upsert(spark, first, target, ["k", "j"]) == 3
    assert jdbc.upsert(spark, first.withColumn("n", F.col("n") + 10), target, ["k", "j"]) == 3
    assert jdbc.insert_new(spark, first, target, ["k", "j"]) == 0
    assert sorted(r["n"] for r in jdbc.read_table(spark, target).collect()) == [11, 12, 13]


def test_csv_copy_keeps_line_breaks(spark, scratch):
    rows = spark.createDataFrame([(1, "a\nb"), (2, "c\r"), (3, ""), (4, None)], "id int, text string")
    assert convert_format(spark, rows, f"{scratch}/copy", "csv").count() == 4


def test_inferred_json_without_a_column(spark, scratch):
    spark.createDataFrame([(1, "Open")], "event_id long, action string").write.json(f"{scratch}/actions")
    row = json_inferred(spark, f"{scratch}/actions").first()
    assert (row["event_id"], row["action"], row["props"]) == (1, "Open", None)


def test_each_text_is_parsed_once(spark, data_dir, capsys):
    audit.identity_fields(spark, f"{data_dir}/sf0.001").explain("simple")
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1
