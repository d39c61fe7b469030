"""Catalog tables and views: create, load, register partitions, list, describe."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a namespace if absent, optionally with its own storage folder."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}{loc}")
    return name


def create_table(spark: SparkSession, name: str, ddl_columns: str, using: str = "parquet",
                 partitioned_by: str | None = None, location: str | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with typed columns."""
    parts = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING {using}{parts}{loc}")
    return name


def load_delimited_into(spark: SparkSession, table: str, path: str, sep: str = "\x01") -> None:
    """Append a delimited text file to a table, binding fields by position.

    No quoting: every character but the separator is data. An empty field
    reads as null. Works for any table format, without Hive support.
    """
    schema = spark.table(table).schema
    data = (spark.read.schema(schema)
            .option("sep", sep).option("quote", "\u0000").option("header", "false")
            .option("mode", "PERMISSIVE").csv(path))
    data.write.insertInto(table)


def save_as_table(df: DataFrame, name: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Materialize a frame as a named persistent table and read it back."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def register_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders that already exist under a table's location."""
    spark.sql(f"MSCK REPAIR TABLE {table}")


def relocate_partition(spark: SparkSession, table: str, spec: dict, location: str) -> None:
    """Point one partition of a table at files in another folder."""
    spec_sql = ", ".join(f"{k} = '{v}'" for k, v in spec.items())
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec_sql}) SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def list_namespaces(spark: SparkSession) -> DataFrame:
    """Namespaces (databases) of the current catalog, one per row."""
    return spark.sql("SHOW NAMESPACES")


def list_objects(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of a namespace plus session views, with a temporary flag."""
    return spark.sql(f"SHOW TABLES IN {namespace}").select(
        F.col("namespace"), F.col("tableName").alias("table_name"),
        F.col("isTemporary").alias("is_temporary"))


def inventory(spark: SparkSession) -> DataFrame:
    """All databases of the catalog with their stored tables: (namespace,
    table_name, n_columns, n_rows). A database without tables has one row
    with nulls. Session views are left out."""
    found = [spark.createDataFrame([], "namespace string, table_name string, n_columns int, n_rows long")]
    for row in list_namespaces(spark).collect():
        own = [t.table_name for t in list_objects(spark, f"`{row.namespace}`").where("not is_temporary").collect()]
        for name in own or [None]:
            table = spark.table(f"`{row.namespace}`.`{name}`") if name else None
            counted = spark.range(1).select(F.lit(None).alias("n")) if table is None else table.agg(F.count(F.lit(1)).alias("n"))
            found.append(counted.select(
                F.lit(row.namespace), F.lit(name).cast("string"),
                F.lit(len(table.columns) if table is not None else None).cast("int"), F.col("n").cast("long")))
    return functools.reduce(DataFrame.union, found)


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Columns of a table in order: 1-based position, name, lower-case type."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType.lower()) for i, c in enumerate(cols)]
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("col_name", T.StringType()),
                           T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


def share_view(df: DataFrame, name: str, application_wide: bool = False) -> str:
    """Register or replace a view; application-wide views live in
    ``global_temp`` and are visible from every session of the application."""
    if application_wide:
        df.createOrReplaceGlobalTempView(name)
        return f"global_temp.{name}"
    df.createOrReplaceTempView(name)
    return name
