"""foreachBatch sinks that make micro-batch output safe to replay.

A micro-batch may be delivered again after a failure. Each sink here either
writes absolute values by key (upserts), rewrites one folder per batch, or
rewrites the whole result (complete mode), so a replay leaves the target as
it was.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lakeloader.sinks import jdbc, snapshots


def replace_files(path: str, fmt: str = "parquet",
                  transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable:
    """Complete-mode sink: each batch holds the whole result.

    The result is written to one of two slot folders under ``path``
    (alternating by batch id), and only then does a small pointer file name
    that slot; it is replaced by a rename. ``read_current`` reads through
    the pointer, so a reader never sees a result half written, and storage
    stays at two copies however long the stream runs.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        slot = f"{path.rstrip('/')}/slot={epoch_id % 2}"
        out.write.mode("overwrite").format(fmt).save(slot)
        snapshots.publish(path, [slot])
    return write


def read_current(spark, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """The latest complete result written by ``replace_files`` (no rows,
    with ``schema``, before the first one)."""
    slots, _ = snapshots.published(path)
    if not slots:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).load(slots[0]).select(*schema.fieldNames())


def upsert_jdbc(target: jdbc.JdbcTarget, keys: Sequence[str]) -> Callable:
    """Update-mode sink: apply each batch's changed rows as upserts by key."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        jdbc.upsert(batch.sparkSession, batch, target, keys)
    return write


def batch_folders(path: str, fmt: str = "parquet",
                  transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable:
    """Append-style sink: each micro-batch overwrites its own folder
    ``<path>/batch=<id>``, so a replayed batch replaces its earlier output
    instead of adding to it. Reading ``path`` gives every batch's rows (and
    a ``batch`` column).

    ``transform`` runs on each micro-batch as an ordinary batch plan, so
    adaptive execution applies to it (e.g. splitting a skewed join key),
    which it does not inside a streaming plan.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").format(fmt).save(f"{path}/batch={epoch_id}")
    return write


def table_parts(table: str, partition_by: Sequence[str]) -> Callable:
    """Append-style sink for a table that other jobs may change between runs
    of the stream, e.g. pack into larger files. Each micro-batch becomes one
    part of it (see ``sinks.snapshots``), which readers see whole or not at
    all; a replayed one is not added again."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        snapshots.add_part(table, batch, partition_by, epoch_id)
    return write


class FileLinesWriter:
    """A row writer for ``writeStream.foreach``: each (partition, epoch)
    writes its rows as lines to one file under a shared folder. Rows hold
    one text column, written as is.

    Files are opened through pyarrow's filesystem layer, so the folder may be
    on any filesystem pyarrow reaches (local, HDFS, object stores). A replayed
    epoch rewrites the same file, so delivery is at least once per row and
    never produces a partial file.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from lakeloader.session import arrow_filesystem
        self._fs, base = arrow_filesystem(self.folder)
        self._fs.create_dir(base, recursive=True)
        self._final = f"{base}/epoch={epoch_id:08d}-part={partition_id:05d}.jsonl"
        self._tmp = f"{base}/.tmp-epoch={epoch_id:08d}-part={partition_id:05d}"
        self._out = self._fs.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        self._out.write((row[0] + "\n").encode("utf-8"))

    def close(self, error) -> None:
        self._out.close()
        if error is None:
            self._fs.move(self._tmp, self._final)
        else:
            self._fs.delete_file(self._tmp)
