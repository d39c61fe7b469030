"""Search for benchmark items inside documents.

An item is short and a document can be long, so their similarity as whole
sets says little. What counts is containment: the share of the item's
shingles that the document has. Items are partitioned by size. From each item
the MinHash sketch keeps the smallest shingle hashes, more of them in the
partitions of larger items. The share of an item's sketch that a document has
estimates the containment, and likely pairs are then checked on the full
shingle sets. Of a document only those shingles are kept that items have, so
its text is read once and never moved.

Shingles are five words in lower case. Punctuation and white space only
separate words, so a passage is found again with other marks or line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakeloader.llm.frames import list_column, map_batches, saved, signed, texts
from lakeloader.llm.wordhash import ALPHANUMERIC, shingle_sets

SHINGLE_WORDS = 5
# Bits of the filter that each task gets. It marks the shingles of all items;
# with very many items it lets more shingles pass, but loses none.
FILTER_BITS = 22


def _sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    found = [signed(s) for s in shingle_sets(batch["text"], SHINGLE_WORDS, ALPHANUMERIC)]
    yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": list_column(found, pa.int64())})


def _marked(marks: np.ndarray):
    """The shingles of each text that the filter marks."""
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for s in shingle_sets(batch["text"], SHINGLE_WORDS, ALPHANUMERIC):
            slot = s & np.uint64((1 << FILTER_BITS) - 1)
            found.append(signed(s[marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1]))
        has = pa.array([len(s) > 0 for s in found])
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": list_column(found, pa.int64())}).filter(has)
    return step


def _filter(items: DataFrame) -> np.ndarray:
    shingles = items.select(F.explode("shingles").alias("shingle"))
    slots = shingles.select(F.col("shingle").bitwiseAND((1 << FILTER_BITS) - 1).cast("int").alias("slot")).distinct()
    marks = np.zeros(1 << FILTER_BITS, np.uint8)
    marks[slots.toArrow()["slot"].to_numpy()] = 1
    return np.packbits(marks, bitorder="little")


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    containment: float = 0.5,
) -> DataFrame:
    """Pairs (doc_id, item_id, n_shingles, n_found, containment): documents
    that have at least the given share of an item's distinct shingles. A changed
    word costs an item up to five of them, so half of them are still there for
    any item of 14 words or more.

    An item of fewer than five words is one shingle, which only a text of
    just those words has. Items and texts without words, null texts and null
    ids are in no pair. Repeated rows give one pair. Either table may be
    empty, which gives an empty result. Other columns are ignored.
    """
    rows = texts(docs, id_col, text_col).where("doc_id is not null")
    items = saved(
        map_batches(texts(benchmark, item_id_col, item_text_col).where("doc_id is not null"), _sets,
                    "doc_id long, shingles array<long>")
        .where(F.size("shingles") > 0).distinct()
        .select(F.col("doc_id").alias("item_id"), "shingles", F.size("shingles").alias("n_shingles")))
    # Partition k has the items of 2^k to 2^(k+1) - 1 shingles. Hashes are
    # spread evenly, so the first of the sorted ones are a fair sample.
    kept = F.greatest(F.lit(32), F.pow(2.0, F.floor(F.log2("n_shingles")) - 2)).cast("int")
    sketches = items.select("item_id", F.slice(F.array_sort("shingles"), F.lit(1), kept).alias("sketch"))
    sketch = saved(sketches.select("item_id", F.size("sketch").alias("n_kept"), F.explode("sketch").alias("shingle")))
    marked = saved(map_batches(rows, _marked(_filter(items)), "doc_id long, shingles array<long>"))
    hits = marked.select("doc_id", F.explode("shingles").alias("shingle")).distinct()
    # A quarter of the asked share on the sketch: with 32 values, a pair that
    # has half the shingles falls below that about once in a million.
    likely = saved(
        hits.join(sketch, "shingle").groupBy("doc_id", "item_id", "n_kept").agg(F.count("*").alias("n"))
        .where(F.col("n") >= F.col("n_kept") * containment / 4).select("doc_id", "item_id"))
    pairs = marked.withColumnRenamed("shingles", "of_doc").join(likely, "doc_id").join(items, "item_id")
    shared = F.size(F.array_intersect("of_doc", "shingles"))
    return pairs.groupBy("doc_id", "item_id", "n_shingles").agg(F.max(shared).cast("long").alias("n_found")).withColumn(
        "containment", F.col("n_found") / F.col("n_shingles")).where(F.col("containment") >= containment)
