"""Token ids in length-delimited binary files, with an index for reads in any
order.

Each file holds the documents of one range of ids, in order. A record is one
document::

    length    8 bytes, the size of the data in bytes
    check     4 bytes, masked CRC-32 of the length
    data      the token ids, 2 bytes each (4 where the vocabulary needs it)
    check     4 bytes, masked CRC-32 of the data

All numbers are little-endian. The mask is a rotation and an added constant,
so that a checksum stored inside data that is summed again does no harm. The
index is a Parquet table with the file, position and length of each record.
Only files named in the index count: a task that was lost and ran again can
leave an unnamed file behind.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from lakeloader.llm.bpe import read_vocabulary
from lakeloader.llm.frames import list_column, map_batches, texts
from lakeloader.llm.units import UnitMemory
from lakeloader.session import arrow_filesystem, ship_this_package

_HEAD = struct.Struct("<QI")
_CHECK = struct.Struct("<I")
# Words that a writing task remembers. The library takes far longer to encode a
# word than to find it here, and needs little memory besides.
REMEMBERED = 2_000_000
# Bytes of records that a reading task returns at once.
_BATCH_BYTES = 16 << 20


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """The record of one document's data."""
    length = struct.pack("<Q", len(data))
    return length + _CHECK.pack(masked_crc(length)) + data + _CHECK.pack(masked_crc(data))


def unframe(record: bytes) -> bytes:
    """The data of a record; raises ValueError if any byte was damaged."""
    length, check = _HEAD.unpack_from(record)
    data = record[_HEAD.size:-_CHECK.size]
    if check != masked_crc(record[:8]) or length != len(data) or _CHECK.unpack(record[-_CHECK.size:])[0] != masked_crc(data):
        raise ValueError("damaged token record")
    return data


@functools.lru_cache(maxsize=1)
def _memory(source: str) -> UnitMemory:
    # Each core has a task of its own. Threads of the library would only compete
    # with those, and take far more time in all for such short texts.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(units: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(units, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    return UnitMemory(encode, REMEMBERED)


def write_token_records(
    docs: DataFrame, vocabulary_path: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> None:
    """Encode all texts and write them to a new folder in ascending id order.

    ``end_id`` is appended to each document. A null or empty text is just
    that id. Rows without an id come first; rows that repeat an id follow
    each other, ordered by a checksum of their text. An empty table gives an
    index without rows. Other columns are ignored.
    """
    source = read_vocabulary(vocabulary_path)
    width = "<u2" if max(Tokenizer.from_str(source).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
    end = np.array([end_id], width)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(source)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        fs, base = arrow_filesystem(folder)
        place = start = 0
        out = None
        for batch in batches:
            if out is None:
                out = fs.open_output_stream(f"{base}/{name}")
            places, lengths, starts = [], [], []
            for ids in memory.encode(batch["text"].to_pylist()):
                record = frame(np.concatenate([ids.astype(width), end]).tobytes())
                out.write(record)
                places.append(place)
                lengths.append(len(record))
                starts.append(start)
                place += len(record)
                start += len(ids) + 1
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "part": pa.array([part] * len(places), pa.int32()),
                "file": pa.array([name] * len(places)), "place": pa.array(places, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "id_bytes": pa.array([end.itemsize] * len(places), pa.int32()), "start_in_file": pa.array(starts, pa.int64()),
                "ids_so_far": pa.array([*starts[1:], start], pa.int64())})
        if out is not None:
            out.close()

    fs, base = arrow_filesystem(folder)
    fs.create_dir(base, recursive=True)
    ship_this_package(docs.sparkSession)
    rows = texts(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "version").sortWithinPartitions("doc_id", "version")
    index = ordered.select("doc_id", "text").mapInArrow(
        write, "doc_id long, part int, file string, place long, length long, id_bytes int, start_in_file long, ids_so_far long")
    index.write.parquet(f"{folder}/index")


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder: doc_id, file, place, length, id_bytes, and
    ``start``, the number of ids in all documents before."""
    index = spark.read.parquet(f"{folder}/index")
    # One row per file, so the running total over all files is a small job.
    files = index.groupBy("part").agg(F.max("ids_so_far").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return index.join(files, "part").select(
        "doc_id", "file", "place", "length", "id_bytes", (F.col("base") + F.col("start_in_file")).alias("start"))


def read_token_records(index: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of index rows, in whatever order and choice they come:
    doc_id, start, n_tokens, ids_crc32 and, unless left out, token_ids.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers.
    A damaged record raises an error.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * with_ids

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fs, base = arrow_filesystem(folder)
        name, source, first, size = None, None, 0, 0
        n_tokens, crcs, ids = [], [], []

        def done(last: int) -> pa.RecordBatch:
            columns = {
                "doc_id": batch["doc_id"][first:last], "start": batch["start"][first:last],
                "n_tokens": pa.array(n_tokens, pa.int64()), "ids_crc32": pa.array(crcs, pa.int64())}
            return pa.record_batch(columns | ({"token_ids": list_column(ids, pa.int32())} if with_ids else {}))

        rows = zip(*(batch[c].to_pylist() for c in ("file", "place", "length", "id_bytes")))
        for k, (file, place, length, id_bytes) in enumerate(rows):
            if file != name:
                name, source = file, fs.open_input_file(f"{base}/{file}")
            found = np.frombuffer(unframe(source.read_at(length, place)), f"<u{id_bytes}").astype("<u4")
            n_tokens.append(len(found))
            crcs.append(zlib.crc32(found.tobytes()))
            if with_ids:
                ids.append(found)
            size += length
            if size > _BATCH_BYTES:
                yield done(k + 1)
                first, size, n_tokens, crcs, ids = k + 1, 0, [], [], []
        yield done(batch.num_rows)

    return map_batches(index, step, schema)
