"""Bad-row policies of the three loaders, on small hand-made lines."""

import pytest
from pyspark.sql import functions as F

from lakeloader.operators import records as rec
from lakeloader.plans import lookup, prices
from lakeloader.sinks import jdbc

PRICE_LINES = [
    "Date,Open,High,Low,Close,Volume",
    "3-Feb-15,10.5,11,10,10.75,1200",
    "04-Feb-15,10.5,11,10,10.75,-",
    "5-Feb-15,-,11,10,10.75,900",
    "5-Feb-15,1,2,1,2,900",
    "3-Feb-15,9,9,9,9,9",
    "1-Jan-69,1,1,1,1,1",
    "31-Dec-68,1,1,1,1,1,extra",
    "31-Feb-15,1,1,1,1,1",
    "6-Feb-15,1,1,1,1,",
    "7-Feb-15,1,1",
    "",
    '"8-FEB-15", "1,234.5" ,1,1,1,5',
    '9-Feb-15,1,1,1,NaN,5',
    '10-Feb-15,1,1,1,1,1.5\r',
    '11-Feb-15,1,1,1,1,99999999999',
    '12-feb-15, 2 ,2,2,2, 7 \r',
]


def price_frame(spark, lines, feed="T"):
    rows = [(feed, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed string, line_no int, line string")


def test_price_lines_first_valid_row_and_reasons(spark):
    parsed = prices.parsed(price_frame(spark, PRICE_LINES))
    loaded = {(r.date.isoformat(), r.volume) for r in prices.first_valid(parsed).collect()}
    assert loaded == {("2015-02-03", 1200), ("2015-02-04", None), ("2015-02-05", 900),
                      ("1969-01-01", 1), ("2068-12-31", 1), ("2015-02-12", 7)}
    reasons = {r.line_no: r.reject_reason for r in rec.rejected(parsed).collect()}
    assert reasons == {4: "price", 9: "date", 10: "volume", 11: "fields", 13: "price",
                       14: "price", 15: "volume", 16: "volume"}


def test_price_insert_new_is_idempotent(spark):
    target = jdbc.local_target(spark, "prices", prices.PRICE_TABLE_DDL)
    lines = price_frame(spark, PRICE_LINES)
    first = prices.load_lines(spark, lines, target)
    second = prices.load_lines(spark, lines, target)
    assert (first, second) == (6, 0)
    assert jdbc.read_table(spark, target).count() == 6


def lookup_frame(spark, lines, url="file:///lookup/a.csv"):
    rows = [(i, url, i, line) for i, line in enumerate(["name,gender", *lines], start=1)]
    return spark.createDataFrame(rows, "line_id long, source_url string, line_no int, line string")


def test_lookup_refresh_replaces_rows_or_keeps_them(spark):
    target = jdbc.local_target(spark, "name_gender", lookup.LOOKUP_TABLE_DDL)
    good = ["n1,F", "", "n2,M", "n1,F", "n3,", "n4,F\r", "o'neil,M"]
    lookup.refresh_from_lines(spark, lookup_frame(spark, good), target)
    want = sorted([("n1", "F"), ("n2", "M"), ("n1", "F"), ("n3", ""), ("n4", "F"), ("o'neil", "M")])
    assert sorted(map(tuple, jdbc.read_table(spark, target).collect())) == want
    for bad in (["n5,F,x"], ["n6"], ['"n,7",F']):
        with pytest.raises(lookup.BadLookupLines):
            lookup.refresh_from_lines(spark, lookup_frame(spark, good + bad), target)
        assert sorted(map(tuple, jdbc.read_table(spark, target).collect())) == want
    lookup.refresh_from_lines(spark, lookup_frame(spark, []), target)
    assert jdbc.read_table(spark, target).count() == 0


def test_lookup_refresh_fetches_urls(spark, scratch):
    paths = []
    for i, body in enumerate(["name,gender\r\na,F\r\n", "name,gender\nb,M\n\nc,\n"]):
        path = f"{scratch}/f{i}.csv"
        with open(path, "w", newline="") as f:
            f.write(body)
        paths.append(("file://" + path,))
    urls = spark.createDataFrame(paths, "url string")
    got = lookup.refresh_from_urls(spark, urls)
    assert sorted(map(tuple, got.collect())) == [("a", "F"), ("b", "M"), ("c", "")]
    missing = spark.createDataFrame([("file:///no/such/file.csv",)], "url string")
    with pytest.raises(Exception):
        lookup.refresh_from_urls(spark, missing)


def zip_frame(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(len(rows) + i, name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no int, line string")


def test_csv_fields_quotes_and_spaces(spark):
    df = spark.createDataFrame([('a, "b,c" ,"d""e",,f ',)], "line string")
    got = df.select(rec.csv_fields(F.col("line")).alias("f")).first().f
    assert got == ["a", "b,c", 'd"e', "", "f"]


def test_refresh_failing_after_delete_keeps_old_rows(spark):
    target = jdbc.local_target(spark, "strict", '"name" VARCHAR(20) NOT NULL, "gender" VARCHAR(20)')
    old = spark.createDataFrame([("a", "F"), ("b", "M")], "name string, gender string")
    jdbc.full_refresh(spark, old, target)
    # The second row breaks NOT NULL, so the insert fails after the delete ran.
    bad = spark.createDataFrame([("c", "F"), (None, "M")], "name string, gender string")
    with pytest.raises(Exception):
        jdbc.full_refresh(spark, bad, target)
    assert sorted(map(tuple, jdbc.read_table(spark, target).collect())) == [("a", "F"), ("b", "M")]
    conn = jdbc.connect(spark, target)
    try:
        assert not conn.getMetaData().getTables(None, None, "strict_stage%", None).next()
    finally:
        conn.close()
