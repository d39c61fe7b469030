"""Batch readers for files and SQL-on-path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.text import split_on, strip as strip_white


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines. Without a schema, Spark infers one from the data (an
    extra pass over the files); with one, unknown fields are ignored."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``value``, with the file it came from."""
    return spark.read.text(path).selectExpr("value", "_metadata.file_path AS source_path")


def named_string_columns(lines: DataFrame, names: str, sep: str = ",", strip: Sequence[str] = ()) -> DataFrame:
    """Lines of text (column ``value``) as string columns named at run time.

    ``names`` lists the columns, separated by white space, e.g. "name age".
    Each line is split at every ``sep``; there is no quoting. Fields are bound
    by position and kept as they are, but for those in ``strip``, which lose
    white space at both ends. A missing field is null, and further ones are
    ignored.
    """
    fields = split_on(F.col("value"), sep)
    values = ((n, F.get(fields, k)) for k, n in enumerate(names.split()))
    return lines.select(*[(strip_white(c) if n in strip else c).alias(n) for n, c in values])


def sql_on_path(spark: SparkSession, fmt: str, path: str, select_sql: str) -> DataFrame:
    """Run SQL over files addressed by path, with no registered table.

    ``select_sql`` uses ``{src}`` where the files go, e.g.
    ``SELECT count(*) FROM {src}``.
    """
    return spark.sql(select_sql.format(src=f"{fmt}.`{path}`"))
