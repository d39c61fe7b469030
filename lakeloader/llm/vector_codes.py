"""Vectors compressed to a few bytes each, with exact integer arithmetic.

A vector is cut into equal parts, and each part is stored as the number of the
nearest entry in that part's codebook. The codebooks are learned in rounds:
assign all parts, then move each entry to the mean of its parts.

Components are integers, and so are all distances, hence codes don't depend
on how rows are spread over tasks. The dot products still run at the speed of
floating-point matrix products: integers are broken into limbs so narrow that
every such product stays below 2^53 and is exact, and the products of limbs
are put together again in 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakeloader.llm.frames import list_column, map_batches
from lakeloader.session import ship_this_package

# Vectors that are compared with a codebook at once.
BLOCK_ROWS = 4096


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices, as int64 (modulo 2^64)."""
    inner = max(a.shape[1], 1)
    width = (53 - inner.bit_length()) // 2
    total = np.zeros((a.shape[0], b.shape[1]), np.int64)
    for i, x in enumerate(_limbs(a, width)):
        for j, y in enumerate(_limbs(b, width)):
            if (i + j) * width < 64:
                total += (x @ y).astype(np.int64) << (i + j) * width
    return total


def _limbs(a: np.ndarray, width: int) -> list[np.ndarray]:
    """Parts of ``width`` bits of all numbers, lowest first; the last one has
    the sign."""
    limbs = []
    while a.size and max(int(a.max()), -int(a.min())) >= 1 << width:
        limbs.append((a & (1 << width) - 1).astype(np.float64))
        a = a >> width
    return [*limbs, a.astype(np.float64)]


@dataclass
class Codebooks:
    """``entries`` has the axes part, entry, and place within the part."""

    entries: np.ndarray
    scale: int

    @property
    def length(self) -> int:
        """Length of the vectors."""
        return self.entries.shape[0] * self.entries.shape[2]

    def integers(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(rows of vectors of the right length, their integers by row, part
        and place)."""
        sizes = column.value_lengths().to_numpy(zero_copy_only=False)
        rows = np.flatnonzero((sizes == self.length) & (self.entries.size > 0))
        if len(rows) < len(column):
            column = column.take(pa.array(rows))
        values = np.floor(column.flatten().to_numpy().astype(np.float64) * self.scale)
        if values.size and np.abs(values).max() >= self._limit():
            raise OverflowError("vector components are too large for distances of 64 bits")
        return rows, values.astype(np.int64).reshape(len(rows), self.entries.shape[0], self.entries.shape[2])

    def _limit(self) -> float:
        return 2.0 ** 30 / max(self.length, 1) ** 0.5

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(nearest entries, squared distances) by row and part; of equally
        near entries the first."""
        codes = np.empty(vectors.shape[:2], np.int64)
        errors = np.empty(vectors.shape[:2], np.int64)
        for part, book in enumerate(self.entries):
            size = (book * book).sum(axis=1)
            for k in range(0, len(vectors), BLOCK_ROWS):
                own = vectors[k:k + BLOCK_ROWS, part]
                # The same number for each entry, the vector's size, is added last.
                near = size - 2 * exact_product(own, book.T)
                best = near.argmin(axis=1)
                codes[k:k + BLOCK_ROWS, part] = best
                errors[k:k + BLOCK_ROWS, part] = near[np.arange(len(own)), best] + (own * own).sum(axis=1)
        return codes, errors


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and has finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col(vector_col).isNotNull() & F.forall(vector_col, finite))


def _sums(books: Codebooks):
    """For each entry that has parts in a task's rows, their number (at place
    -1) and their sum at each place. Entries are numbered over all parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n, places = books.entries.shape
        total = np.zeros((parts * n, places + 1), np.int64)
        for batch in batches:
            _, vectors = books.integers(batch["vector"])
            codes, _ = books.assign(vectors)
            for part in range(parts):
                order = np.argsort(codes[:, part], kind="stable")
                used, first = np.unique(codes[order, part], return_index=True)
                if len(used):
                    total[part * n + used, 1:] += np.add.reduceat(vectors[order, part], first)
                    total[part * n + used, 0] += np.diff([*first, len(order)])
        used = np.flatnonzero(total[:, 0])
        yield pa.record_batch({
            "entry": pa.array(np.repeat(used, places + 1), pa.int32()),
            "place": pa.array(np.tile(np.arange(-1, places), len(used)), pa.int32()),
            "total": pa.array(total[used].ravel(), pa.int64())})
    return run


def learn_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector",
    parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> Codebooks:
    """Codebooks for all vectors; a component x counts as floor(scale * x).

    They start as the vectors with the smallest ids (with fewer vectors than
    ``entries``, there are as many entries as vectors). In each round all
    vectors are assigned, and each entry becomes the mean of its parts,
    rounded down; an entry without parts stays.

    Vectors that are null or hold null or non-finite numbers are left out, as
    are those of another length than the one with the smallest id. Rows
    without an id start no entry. The length must be a multiple of ``parts``.
    A table without vectors gives empty codebooks. Only the codebooks come to
    the driver: their size is the same for any number of vectors.
    """
    ship_this_package(vectors.sparkSession)
    rows = usable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    first = [r["vector"] for r in rows.where("id is not null").orderBy("id", "vector").limit(entries).collect()]
    length = len(first[0]) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} numbers can't be cut into {parts} equal parts")
    first = [v for v in first if len(v) == length]
    start = np.array(first, np.float64).reshape(len(first), parts, length // parts)
    books = Codebooks(np.floor(start * scale).astype(np.int64).transpose(1, 0, 2), scale)
    for _ in range(rounds if first else 0):
        sums = rows.select("vector").mapInArrow(_sums(books), "entry int, place int, total long")
        found = sums.groupBy("entry", "place").agg(F.sum("total").alias("total")).toArrow()
        entry, place, total = (found[c].to_numpy() for c in ("entry", "place", "total"))
        table = np.zeros((books.entries.shape[0] * books.entries.shape[1], length // parts + 1), np.int64)
        table[entry, place + 1] = total
        moved = books.entries.reshape(len(table), -1).copy()
        used = table[:, 0] > 0
        moved[used] = table[used, 1:] // table[used, :1]
        books = Codebooks(moved.reshape(books.entries.shape), scale)
    return books


def encode_vectors(
    vectors: DataFrame, books: Codebooks, id_col: str = "vec_id", vector_col: str = "vector", label_col: str | None = None
) -> DataFrame:
    """One row per usable vector: vec_id, codes (one entry number per part)
    and error, the squared distance from what the codes stand for; with
    ``label_col`` also label.

    A vector that is null or holds null or non-finite numbers has no row. One
    of another length than the codebooks', or of none, has null codes and a null
    error.
    Repeated rows stay separate rows. Other columns are ignored.
    """
    label = F.lit(None).cast("string") if label_col is None else F.col(label_col)
    rows = usable(vectors.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), label.alias("label")), "vector")

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        at, integers = books.integers(batch["vector"])
        codes, errors = books.assign(integers)
        place = np.full(batch.num_rows, -1)
        place[at] = np.arange(len(at))
        place = pa.array(place, mask=place < 0)
        yield pa.record_batch({
            "vec_id": batch["vec_id"], "label": batch["label"],
            "codes": list_column(list(codes), pa.int32()).take(place),
            "error": pa.array(errors.sum(axis=1), pa.int64()).take(place)})

    kind = rows.schema["label"].dataType.simpleString()
    found = map_batches(rows, step, f"vec_id long, label {kind}, codes array<int>, error long")
    return found if label_col else found.drop("label")
