"""Stream sources: new files in a folder, and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stream(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str,
                max_files_per_trigger: int | None = None, glob: str | None = None,
                options: dict | None = None) -> DataFrame:
    """New files under ``path`` as an unbounded table, with a declared schema.

    ``max_files_per_trigger`` bounds each micro-batch; ``glob`` restricts the
    files taken from the folder.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def read_table_stream(spark: SparkSession, table_file: str, schema: T.StructType | str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a file or a folder of part files) as a file stream."""
    folder, _, name = table_file.rstrip("/").rpartition("/")
    if name.endswith(".parquet"):
        # A plain path would have to be a folder. A pattern, here one that fits
        # only this name, may stand for a file as well.
        table_file = f"{folder}/[{name[0]}]{name[1:]}"
    return read_stream(spark, table_file, "parquet", schema, max_files_per_trigger)


def read_topic(spark: SparkSession, servers: str, topic: str,
               options: dict | None = None) -> DataFrame:
    """A Kafka topic as a stream of binary ``key``/``value`` messages.

    Needs the Kafka connector on the classpath.
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).options(**(options or {})).load())
