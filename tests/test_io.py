"""Readers, writers and catalog helpers on small files the tests write."""

import os

import pytest
from pyspark.sql import functions as F

from lakeloader.session import unique_name
from lakeloader.sinks import catalog
from lakeloader.sinks.files import convert_format, same_rows, write_files
from lakeloader.sources.files import named_string_columns, read_lines, sql_on_path


def test_lines_and_named_columns(spark, scratch):
    path = os.path.join(scratch, "people.txt")
    with open(path, "w", newline="") as f:
        f.write('Michael, 29\n An"dy,\t30 , x\r\nO\'Neil\r"Jo, hn",\n\n')
    lines = read_lines(spark, path)
    cols = named_string_columns(lines, "name age", strip=["age"])
    assert dict(cols.dtypes) == {"name": "string", "age": "string"}
    assert [tuple(r) for r in cols.collect()] == [
        ("Michael", "29"), (' An"dy', "30"), ("O'Neil", None), ('"Jo', 'hn"'), ("", None)]


def test_error_if_exists_and_sql_on_path(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    out = os.path.join(scratch, "t")
    write_files(df, out)
    with pytest.raises(Exception):
        write_files(df, out)
    got = sql_on_path(spark, "parquet", out, "SELECT count(*) AS n FROM {src} WHERE k > 1").first().n
    assert got == 1


@pytest.mark.parametrize("fmt", ["orc", "json", "csv", "parquet"])
def test_format_copies_read_back_equal(spark, scratch, fmt):
    df = spark.createDataFrame(
        [(1, " padded ", None), (2, "", "x,\"y\""), (2, "", "x,\"y\""), (3, None, "ü")],
        "k int, a string, b string")
    copy = convert_format(spark, df, os.path.join(scratch, fmt), fmt)
    assert same_rows(df, copy)


def test_delimited_file_into_table(spark, scratch):
    path = os.path.join(scratch, "kv")
    with open(path, "w") as f:
        f.write("1\x01val_1\n2\x01\n3\x01 spaced, \"quoted\" \n")
    ns = catalog.ensure_namespace(spark, unique_name("t"), os.path.join(scratch, "db"))
    table = catalog.create_table(spark, f"{ns}.kv", "key INT, value STRING")
    catalog.create_table(spark, f"{ns}.kv", "key INT, value STRING")
    catalog.load_delimited_into(spark, table, path)
    got = sorted(map(tuple, spark.table(table).collect()))
    assert got == [(1, "val_1"), (2, None), (3, ' spaced, "quoted" ')]


def test_namespaces_listed(spark, scratch):
    ns = catalog.ensure_namespace(spark, unique_name("n"), os.path.join(scratch, "db3"))
    names = [r[0] for r in catalog.list_namespaces(spark).collect()]
    assert ns in names and "default" in names


def test_partitions_registered_from_storage(spark, scratch):
    loc = os.path.join(scratch, "parts")
    df = spark.createDataFrame([(1, "2024-01-01"), (2, None)], "a int, d string").withColumn(
        "d", F.col("d").cast("date"))
    write_files(df, loc, partition_by=["d"])
    ns = catalog.ensure_namespace(spark, unique_name("p"), os.path.join(scratch, "db2"))
    table = catalog.create_table(spark, f"{ns}.parts", "a INT, d DATE", partitioned_by="d", location=loc)
    assert spark.table(table).count() == 0
    catalog.register_partitions(spark, table)
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted(
        [(1, df.first().d), (2, None)], key=str)


def test_prefixed_join_can_be_written(spark, scratch):
    from lakeloader.operators.relational import join_prefixed

    a = spark.createDataFrame([(1, "x"), (2, "y")], "key int, value string")
    b = spark.createDataFrame([(1, "val_1"), (1, "val_1b")], "key int, value string")
    joined = join_prefixed(a, b, "key", "key", "rec_")
    assert joined.columns == ["key", "value", "rec_key", "rec_value"]
    write_files(joined, os.path.join(scratch, "j"))
    assert sorted(map(tuple, joined.collect())) == [(1, "x", 1, "val_1"), (1, "x", 1, "val_1b")]


def test_csv_copy_keeps_text_equal_to_the_null_marker(spark, scratch):
    texts = ["\\N", "\\\\N", "N", "\\N\n", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, v string")
    copy = convert_format(spark, df, os.path.join(scratch, "marker"), "csv")
    assert [r["v"] for r in copy.orderBy("k").collect()] == texts
