"""File writers, format conversion and copy verification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps written as text keep microseconds and an explicit offset, so a
# text copy reads back to the same instant. CSV keeps surrounding spaces
# (its writer trims them by default) and writes null as \N, so that null and
# the empty string (written as "") stay apart.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_TEXT_OPTIONS = {
    "csv": {"header": "true", "quote": '"', "escape": '"', "timestampFormat": TIMESTAMP_TEXT,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": "\\N",
            # Text may hold line breaks. A file read that way is one task's
            # work, so no file gets more than a million rows.
            "multiLine": "true", "maxRecordsPerFile": "1000000"},
    "json": {"timestampFormat": TIMESTAMP_TEXT},
}


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: Sequence[str] = (), options: dict | None = None) -> str:
    """Write ``df`` in ``fmt``; the default mode fails if ``path`` exists.

    With ``partition_by`` the rows are first brought together by these
    columns, so a partition gets few files; a large one is still split.
    """
    opts = {**_TEXT_OPTIONS.get(fmt, {}), **(options or {})}
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_files(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | str | None = None, options: dict | None = None) -> DataFrame:
    """Read files of one format, with a declared schema when given."""
    opts = {**_TEXT_OPTIONS.get(fmt, {}), **(options or {})}
    reader = spark.read.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def content_digest(df: DataFrame) -> DataFrame:
    """An order-insensitive digest of a frame: row count and two sums of
    64-bit row hashes. Equal bags of rows give equal digests; computing it
    is one pass with a one-row result."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(h.cast("decimal(38,0)")).alias("h1"),
                  F.sum(F.hash(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h2"))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames hold the same bag of rows (by digest)."""
    return content_digest(a).first() == content_digest(b.select(*a.columns)).first()


def read_written(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 declared: bool = False) -> DataFrame:
    """Rows written under ``path``, or no rows (with ``schema``) when nothing
    was ever written there, e.g. a stream that saw no input. With ``declared``
    the files are read by ``schema``, so there need be none yet."""
    from pyspark.errors import AnalysisException
    try:
        return read_files(spark, path, fmt, schema if declared else None).select(*schema.fieldNames())
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _each_text(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[change(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns])


def convert_format(spark: SparkSession, df: DataFrame, path: str, fmt: str,
                   verify: bool = True, mode: str = "errorifexists", source_digest=None) -> DataFrame:
    """Write a copy of ``df`` in ``fmt`` and read it back with ``df``'s schema.

    With ``verify`` the copy must hold the same rows as the source, or the
    call raises. ``source_digest`` (from ``content_digest(df).first()``)
    saves re-reading the source when several copies are made. In CSV files,
    where ``\\N`` means null, a text of backslashes and an N gets one more
    backslash, which the returned copy does not have.
    """
    marked = df if fmt != "csv" else _each_text(
        df, lambda c: F.when(c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))
    write_files(marked, path, fmt, mode=mode)
    copy = read_files(spark, path, fmt, schema=df.schema)
    if fmt == "csv":
        copy = _each_text(copy, lambda c: F.when(c.rlike(r"^\\{2,}N\z"), F.substring(c, 2, 1 << 30)).otherwise(c))
    if verify:
        want = source_digest if source_digest is not None else content_digest(df).first()
        if content_digest(copy).first() != want:
            raise ValueError(f"{fmt} copy at {path} does not read back equal to its source")
    return copy
