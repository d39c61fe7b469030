"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from lakeloader.session import shared_root, ship_this_package, work_dir

# Bytes of Arrow data that one step of a Python task works on.
SLICE_BYTES = 8 << 20


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str | StructType,
                end: Callable[[], None] | None = None) -> DataFrame:
    """Run ``step`` on the rows, in slices of some megabytes, which bounds the
    memory that a task needs whatever the length of the texts. A task calls
    ``end`` after its last rows, to drop what ``step`` has remembered."""
    ship_this_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
                for first in range(0, batch.num_rows, rows):
                    yield from step(batch.slice(first, rows))
        finally:
            if end:
                end()

    return df.mapInArrow(run, schema)


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there,
    so that a lost executor costs no earlier work."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def fair_sample(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of a table, or all if it has no more; the same ones
    each time. The id and the text decide, not the order of the rows."""
    fair = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(df.count(), 1))) < rows
    return df.where(fair)


def in_one_task(sample: DataFrame, work: Callable[[pa.Table], bytes]) -> bytes:
    """The result of ``work`` on a sample of bounded size, made by one task;
    nothing for an empty sample."""
    ship_this_package(sample.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        yield pa.record_batch({"result": pa.array([work(pa.Table.from_batches(own)) if own else b""], pa.binary())})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", "text"))
    found = ordered.mapInArrow(run, "result binary").first()
    return bytes(found["result"]) if found else b""


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per row from numpy arrays."""
    places = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=places[1:])
    values = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(places), pa.array(values, kind))


def signed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's signed longs."""
    return np.ascontiguousarray(hashes).view(np.int64)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under the names the operators use inside,
    whatever other columns there are."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def hex_sha256(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet to the shared folder and read from there.
    Spark then knows how large they are, and plans joins by that."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
