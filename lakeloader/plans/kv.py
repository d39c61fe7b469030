"""Key-value jobs: filters, sorts, templated text, generated joins, values
per key, and loading a delimited file into a catalog table.

Input table ``kv_pairs``: ``key`` (INT, repeats), ``value`` (text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.functions.text import format_rows, prefixed
from lakeloader.operators.relational import sort_spread, sorted_values_per_key
from lakeloader.session import load_table, unique_name, work_dir
from lakeloader.sinks import catalog

TABLE = "kv_pairs"


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, TABLE)


def small_keys_sorted(spark: SparkSession, root: str, below: int = 10) -> DataFrame:
    """Rows with key below ``below``, ascending by key (rows of one key in
    no particular order, which lets a hot key spread over many tasks)."""
    return sort_spread(pairs(spark, root).where(F.col("key") < below), ["key"])


def formatted_rows(spark: SparkSession, root: str, below: int = 10) -> DataFrame:
    """Rows with small keys rendered as ``Key: <k>, Value: <v>`` lines."""
    return pairs(spark, root).where(F.col("key") < below).select(
        format_rows("Key: %d, Value: %s", "key", "value").alias("line"))


def generated_records(spark: SparkSession, n: int = 100) -> DataFrame:
    """Keys 1..n with values ``val_<key>``, generated on the executors."""
    return spark.range(1, n + 1).select(F.col("id").alias("rec_key"),
                                        prefixed("val_", F.col("id")).alias("rec_value"))


def join_generated(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Inner join of the pairs to generated records on key; both sides keep
    their columns under distinct names."""
    recs = generated_records(spark, n)
    return pairs(spark, root).join(recs, F.col("key") == F.col("rec_key"), "inner").select(
        "key", "value", "rec_key", "rec_value")


def values_per_key(spark: SparkSession, root: str) -> DataFrame:
    """All non-null values of each key, sorted, with the key's row count."""
    return sorted_values_per_key(pairs(spark, root), "key", "value", "values", "n_rows")


KV_TABLE_COLUMNS = "key INT, value STRING"


def load_file_into_table(spark: SparkSession, table: str, path: str, sep: str = "\x01") -> DataFrame:
    """Create the (key, value) table if absent, append a delimited file to
    it, and read the table back by name. An unqualified name is placed in a
    new namespace stored under the shared folder."""
    if "." not in table:
        ns = catalog.ensure_namespace(spark, unique_name("kv"), work_dir(spark, "kv_tables"))
        table = f"{ns}.{table}"
    catalog.create_table(spark, table, KV_TABLE_COLUMNS)
    catalog.load_delimited_into(spark, table, path, sep)
    return spark.table(table)


# --- The same results stated in SQL (DuckDB dialect, tables as views) -------

SMALL_KEYS_SORTED_SQL = "SELECT key, value FROM kv_pairs WHERE key < 10 ORDER BY key"
FORMATTED_ROWS_SQL = ("SELECT 'Key: ' || key || ', Value: ' || coalesce(value, 'null') AS line "
                      "FROM kv_pairs WHERE key < 10")
JOIN_GENERATED_SQL = """
SELECT k.key, k.value, g.rec_key, 'val_' || g.rec_key AS rec_value
FROM kv_pairs k JOIN (SELECT range AS rec_key FROM range(1, 101)) g ON k.key = g.rec_key
"""
VALUES_PER_KEY_SQL = """
SELECT key, coalesce(list_sort(list(value) FILTER (WHERE value IS NOT NULL)), []) AS "values",
       count(*) AS n_rows
FROM kv_pairs GROUP BY key
"""
ALL_PAIRS_SQL = "SELECT key, value FROM kv_pairs"
