"""Column functions against plain-Python versions of the same rules."""

import math
import os

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions import numeric as num
from lakeloader.functions import text as tx
from lakeloader.functions import udfs
from lakeloader.functions.dates import parse_short_date


def test_strip_functions_match_python(spark):
    values = ["  a b \t", " x ", "", "\r\nq\r", "none"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(tx.strip(F.col("v")), tx.rstrip(F.col("v")), tx.lstrip(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(v.strip(), v.rstrip(), v.lstrip()) for v in values]


def test_split_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(tx.split_on(F.col("v"), " ")).collect()]
    assert got == [["a", "", "b", ""], [""], None]


def test_short_dates(spark):
    cases = {"5-Jun-15": "2015-06-05", "05-jun-15": "2015-06-05", "1-JAN-69": "1969-01-01",
             "31-Dec-68": "2068-12-31", "29-Feb-16": "2016-02-29", "29-Feb-15": None,
             "5-Jnu-15": None, "5-Jun-2015": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (r.d.isoformat() if r.d else None)
           for r in df.select("s", parse_short_date(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_native_squares_equal_typed_udfs(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.001", "number_samples.parquet"))
    recorded = spark.createDataFrame(
        [(1, -1.0, [1, 2]), (2, 0.5, [3, 4, 5]), (3, 2.7, [6, 7, 8, 9])],
        "integers long, floats double, integer_arrays array<long>")
    int_udf = udfs.typed_udf(udfs.square, T.IntegerType())
    float_udf = udfs.typed_udf(udfs.square_as_float, T.FloatType())
    array_udf = udfs.typed_udf(udfs.square_elements, T.ArrayType(T.FloatType()))
    for frame in (df, recorded):
        rows = frame.select(
            num.square_int(F.col("integers")).alias("a"), int_udf("integers").alias("b"),
            num.square_of_float_as_int(F.col("floats")).alias("c"), int_udf("floats").alias("d"),
            num.square_float(F.col("integers")).alias("e"), float_udf("integers").alias("f"),
            num.square_elements_float(F.col("integer_arrays")).alias("g"),
            array_udf("integer_arrays").alias("h"),
            F.col("integers")).collect()
        for r in rows:
            big = r.integers is not None and abs(r.integers * r.integers) > 2 ** 31 - 1
            if not big:
                assert r.a == r.b
            assert r.c is None and r.d is None
            assert r.e == r.f or (math.isnan(r.e) and math.isnan(r.f))
            assert r.g == r.h
    rec = recorded.select(num.square_float(F.col("floats")).alias("x")).collect()
    assert [r.x for r in rec] == [float(np.float32(v * v)) for v in (-1.0, 0.5, 2.7)]


def test_nested_helpers(spark):
    from lakeloader.functions import nested as nx

    df = spark.createDataFrame(
        [(1, {"a": "x"}, [10, 20], ("p", ("q",)), '{"k": 7, "o": {"z": null}, "s": "t"}'),
         (2, None, [], None, "not json")],
        "id int, m map<string,string>, arr array<int>, st struct<f:string,g:struct<h:string>>, js string")
    flat = nx.flatten_one_level(df.where("id = 1"), "st", keep=["id"])
    assert flat.columns == ["id", "f", "g"] and flat.first().g.h == "q"
    whole = df.select(nx.pack_row(df, "row")).first().row
    assert whole.id in (1, 2)
    got = df.select("id", nx.element(F.col("arr"), 1).alias("e"), nx.map_value(F.col("m"), "a").alias("v"),
                    nx.map_value(F.col("m"), "zz").alias("missing"),
                    nx.json_fields(F.col("js"), "k", "o", "s")).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, 20, "x", None, "7", '{"z":null}', "t"),
                                       (2, None, None, None, None, None, None)]
    items = spark.createDataFrame([([("a", 1), ("b", None)],)], "items array<struct<n:string,v:int>>")
    assert items.select(nx.pluck(F.col("items"), "n").alias("p")).first().p == ["a", "b"]
    assert items.select(nx.to_json_text(F.col("items")).alias("j")).first().j == '[{"n":"a","v":1},{"n":"b"}]'


def test_int_overflow_is_null_natively_but_wraps_in_pickled_udf(spark):
    df = spark.createDataFrame([(50000,), (3,)], "x long")
    udf = udfs.typed_udf(udfs.square, T.IntegerType())
    got = df.select("x", num.square_int(F.col("x")).alias("native"), udf("x").alias("pickled")).collect()
    assert [(r.x, r.native, r.pickled) for r in got] == [(50000, None, 50000 * 50000 - 2 ** 32), (3, 9, 9)]
