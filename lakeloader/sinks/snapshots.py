"""Partitioned Parquet tables that change all at once.

A table is a folder with any number of part folders in it and one small file
that names the parts that count. A change writes new parts first and then
replaces that file with a rename, so a reader sees the table as it was before
or as it is after, never between. Parts of a job that failed are never named.
The rename is atomic on HDFS and local disks; on an object store it is a copy
of a few bytes. One job at a time may change a table. Parts that are no longer
named stay on disk for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.session import arrow_filesystem, work_dir
from lakeloader.sinks.files import write_files

POINTER = "_current"
TARGET_FILE_BYTES = 128 << 20


def publish(table: str, parts: Sequence[str], batch: int = -1) -> None:
    """Make ``parts`` (folders) the table's content, in one step. ``batch`` is
    the last micro-batch of a stream that they hold."""
    fs, base = arrow_filesystem(table)
    fs.create_dir(base, recursive=True)
    tmp = f"{base}/{POINTER}.{uuid.uuid4().hex[:8]}.tmp"
    with fs.open_output_stream(tmp) as out:
        out.write(json.dumps({"parts": list(parts), "batch": batch}).encode("utf-8"))
    fs.move(tmp, f"{base}/{POINTER}")


def published(table: str) -> tuple[list[str], int]:
    """The folders that make up the table, and the last micro-batch in them;
    no folder and -1 before the first change."""
    fs, base = arrow_filesystem(table)
    try:
        with fs.open_input_stream(f"{base}/{POINTER}") as f:
            current = json.loads(f.read())
    except FileNotFoundError:
        return [], -1
    return current["parts"], current["batch"]


def new_part(table: str) -> str:
    """A folder name for a new part."""
    return f"{table.rstrip('/')}/part={uuid.uuid4().hex[:12]}"


def read_snapshot(spark: SparkSession, table: str, schema: T.StructType, also: Sequence[str] = ()) -> DataFrame:
    """The table's rows as they are now; no rows before the first change.
    ``also`` names further expressions to select, such as
    ``_metadata.file_path``."""
    parts, _ = published(table)
    if not parts:
        return spark.createDataFrame([], schema)
    return _read_parts(spark, table, parts, schema).selectExpr(*[f"`{n}`" for n in schema.fieldNames()], *also)


def _read_parts(spark: SparkSession, table: str, parts: Sequence[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("basePath", table).parquet(*parts)


def add_part(table: str, rows: DataFrame, partition_by: Sequence[str], batch: int | None = None) -> None:
    """Add rows as a new part. With ``batch``, the number of a stream's
    micro-batch, nothing happens if the table has that one already."""
    parts, last = published(table)
    if batch is not None and batch <= last:
        return
    part = new_part(table)
    write_files(rows, part, "parquet", partition_by=partition_by)
    publish(table, [*parts, part], last if batch is None else batch)


def replace_partitions(table: str, rows: DataFrame, partition_by: str) -> None:
    """Put ``rows`` in place of all stored rows with the same values of
    ``partition_by``. Other partitions keep their files.

    The table then names folders of single partitions where only some of a
    part's are left, so their number stays within that of the values."""
    part = new_part(table)
    write_files(rows, part, "parquet", partition_by=[partition_by])
    replaced = set(_partition_folders(part))
    parts, batch = published(table)
    kept: list[str] = []
    for folder in parts:
        name = folder.rsplit("/", 1)[1]
        whole = name.startswith("part=")
        names = _partition_folders(folder) if whole else [name]
        if replaced.isdisjoint(names):
            kept.append(folder)
        elif whole:
            kept += [f"{folder}/{name}" for name in names if name not in replaced]
    if replaced:
        publish(table, [*kept, part], batch)


def _partition_folders(part: str) -> list[str]:
    """Names of the partition folders in a part, such as ``day=2024-01-31``."""
    fs, base = arrow_filesystem(part)
    return sorted(f.base_name for f in fs.get_file_info(FileSelector(base)) if f.type == FileType.Directory)


def insert_new_rows(spark: SparkSession, rows: DataFrame, table: str, keys: Sequence[str],
                    partition_by: Sequence[str]) -> int:
    """Add the rows whose key the table does not have yet, as one new part;
    returns how many. Stored rows never change, and no stored file is written
    again.

    ``rows`` must hold one row per key, without nulls in the key. The stored
    keys are only matched with the incoming ones: these are written first, so
    Spark knows their size and broadcasts them where they are few. Then the
    stored table is read once by its key columns and not shuffled.
    """
    staged_at = work_dir(spark, "incoming")
    rows.write.parquet(staged_at)
    staged = spark.read.parquet(staged_at)
    stored = read_snapshot(spark, table, rows.schema)
    known = stored.select(*keys).join(staged.select(*keys), list(keys), "left_semi").distinct()
    part = new_part(table)
    write_files(staged.join(known, list(keys), "left_anti"), part, "parquet", partition_by=partition_by)
    added = spark.read.schema(rows.schema).parquet(part).count()
    if added:
        parts, batch = published(table)
        publish(table, [*parts, part], batch)
    return added


def compact(spark: SparkSession, table: str, schema: T.StructType, partition_by: str,
            target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the table's files so that each value of ``partition_by`` has as
    few as its bytes need at ``target_bytes`` each, then switch to them.

    Returns one row per value: ``n`` rows, ``files_before``, ``files_after``.
    The rows of a large value are spread over its files by their place in the
    old ones, so no task gets more than about one file's worth. If a
    value's number of rows has changed on the way, nothing is switched.
    """
    by = F.col(partition_by)

    def files(rows: DataFrame) -> DataFrame:
        each = rows.groupBy(partition_by, "file_path").agg(F.count(F.lit(1)).alias("n"), F.first("file_size").alias("size"))
        return each.groupBy(partition_by).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("size"))

    also = ["_metadata.file_path", "_metadata.file_size", "_metadata.row_index"]
    parts, batch = published(table)
    if not parts:
        counts = [T.StructField(c, T.LongType()) for c in ("n", "files_before", "files_after")]
        return spark.createDataFrame([], T.StructType([schema[partition_by], *counts]))
    rows = read_snapshot(spark, table, schema, also)
    sizes_at = work_dir(spark, "partition-sizes")
    files(rows).withColumn("slices", F.ceil(F.col("size") / target_bytes).cast("int")).write.parquet(sizes_at)
    before = spark.read.parquet(sizes_at)

    # Each slice becomes a part of its own, which has one file for a value. The
    # files are numbered, and each is written by a task that gets no other.
    earlier = Window.orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    slices = before.select(by.alias("_value"), "slices", F.coalesce(F.sum("slices").over(earlier), F.lit(0)).alias("_first"))
    name = uuid.uuid4().hex[:12]
    own = F.pmod(F.xxhash64("file_path", "row_index"), F.col("slices"))
    dealt = rows.join(slices, by.eqNullSafe(F.col("_value"))).select(
        *schema.fieldNames(), F.concat(F.lit(f"{name}-"), own).alias("part"), (F.col("_first") + own).cast("int").alias("_file"))
    number = before.agg(F.sum("slices")).first()[0] or 1
    dealt.repartitionById(number, F.col("_file")).drop("_file").write.mode("append").partitionBy("part", partition_by).parquet(table)
    fs, base = arrow_filesystem(table)
    most = before.agg(F.max("slices")).first()[0] or 0
    packed = [f"part={name}-{k}" for k in range(most)]
    packed = [f"{table.rstrip('/')}/{p}" for p in packed if fs.get_file_info(f"{base}/{p}").type.name != "NotFound"]

    after = files(_read_parts(spark, table, packed, schema).selectExpr(f"`{partition_by}`", *also))
    report_at = work_dir(spark, "compaction")
    after.select(by.alias("_value"), F.col("n").alias("_n"), F.col("files").alias("files_after")).join(
        before, by.eqNullSafe(F.col("_value")), "full").select(
            partition_by, "n", F.col("files").alias("files_before"), "files_after", "_n").write.parquet(report_at)
    report = spark.read.parquet(report_at)
    if report.where(~F.col("n").eqNullSafe(F.col("_n"))).limit(1).count():
        raise RuntimeError(f"rows of {table} changed while its files were rewritten; the old files stay")
    publish(table, packed, batch)
    return report.drop("_n")
