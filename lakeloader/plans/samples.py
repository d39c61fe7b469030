"""Typed numeric functions over samples: squares declared as INT, FLOAT and
ARRAY<FLOAT>, and the same after spreading rows over many partitions.

Input table ``number_samples``: ``sample_id``, ``integers``, ``floats``,
``integer_arrays``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.functions import numeric as num
from lakeloader.session import load_table

TABLE = "number_samples"


def samples(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, TABLE)


def square_int(spark: SparkSession, root: str) -> DataFrame:
    """Integers squared as INT (null on overflow)."""
    return samples(spark, root).select("sample_id", "integers",
                                       num.square_int(F.col("integers")).alias("square"))


def square_float(spark: SparkSession, root: str) -> DataFrame:
    """Integers and floats squared as 32-bit FLOAT."""
    return samples(spark, root).select(
        "sample_id", num.square_float(F.col("integers")).alias("int_square"),
        num.square_float(F.col("floats")).alias("float_square"))


def square_array(spark: SparkSession, root: str) -> DataFrame:
    """Every array element squared as FLOAT."""
    return samples(spark, root).select(
        "sample_id", num.square_elements_float(F.col("integer_arrays")).alias("squares"))


def int_function_on_floats(spark: SparkSession, root: str) -> DataFrame:
    """The INT-declared square applied to floats: never fits, always null."""
    return samples(spark, root).select(
        "sample_id", "floats", num.square_of_float_as_int(F.col("floats")).alias("result"))


def square_repartitioned(spark: SparkSession, root: str, partitions: int = 100) -> DataFrame:
    """Spread rows evenly (round robin) over ``partitions`` before the
    per-row work; the result equals the unspread square."""
    spread = samples(spark, root).repartition(partitions)
    return spread.select("sample_id", num.square_int(F.col("integers")).alias("square"))


# --- The same results stated in SQL (DuckDB dialect, tables as views) -------

SQUARE_INT_SQL = """
SELECT sample_id, integers,
       CASE WHEN integers::HUGEINT * integers BETWEEN -2147483648 AND 2147483647
            THEN (integers::HUGEINT * integers)::INTEGER END AS square
FROM number_samples
"""
_FLOAT_SQUARE = """CASE WHEN {x} IS NULL THEN NULL
            WHEN isnan({x}::DOUBLE) THEN 'nan'::FLOAT
            WHEN isinf({x}::DOUBLE) OR abs({x}::DOUBLE) >= 1.8446744e19 THEN 'inf'::FLOAT
            ELSE ({x}::DOUBLE * {x}::DOUBLE)::FLOAT END"""
SQUARE_FLOAT_SQL = f"""
SELECT sample_id, {_FLOAT_SQUARE.format(x='integers')} AS int_square,
       {_FLOAT_SQUARE.format(x='floats')} AS float_square
FROM number_samples
"""
SQUARE_ARRAY_SQL = f"""
SELECT sample_id, list_transform(integer_arrays, lambda x: {_FLOAT_SQUARE.format(x='x')}) AS squares
FROM number_samples
"""
INT_FUNCTION_ON_FLOATS_SQL = "SELECT sample_id, floats, NULL::INTEGER AS result FROM number_samples"
SQUARE_REPARTITIONED_SQL = """
SELECT sample_id,
       CASE WHEN integers::HUGEINT * integers BETWEEN -2147483648 AND 2147483647
            THEN (integers::HUGEINT * integers)::INTEGER END AS square
FROM number_samples
"""
