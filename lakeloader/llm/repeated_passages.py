"""Removal of long passages that an earlier document already has.

Such a passage is made up of windows of 50 words that also start in an earlier
document. They are found in two steps, each a table grouped by hash, so no
machine holds more than its share of it:

* Step one groups eight-word prefixes. Only one in about twenty is used: the
  one with the smallest hash in each window of 50 words. Equal windows choose
  equal prefixes, so a window whose prefix occurs in one document only has no
  equal elsewhere, and is left out from here on.
* Step two groups what is left by the whole 50 words. Each group keeps just
  the smallest doc_id in it.

Neighbouring windows that have an earlier document make up the longest
repeats, whose words are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakeloader.llm.frames import list_column, map_batches, signed, texts
from lakeloader.llm.wordhash import sequence_hashes, text_runs, word_hashes

PREFIX_WORDS = 8

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _windows(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the prefix that stands for each window of ``length``
    words, and the hash of the whole window."""
    for _, data, places in text_runs(column):
        words, first = word_hashes(data, places)
        whole = sequence_hashes(words, length)
        if len(whole):
            prefix = _least_in_windows(sequence_hashes(words, PREFIX_WORDS), length - PREFIX_WORDS + 1)
        else:
            prefix = whole
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            end = max(a, b - length + 1)
            yield prefix[a:end], whole[a:end]


def _prefixes(length: int):
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [signed(np.unique(prefix)) for prefix, _ in _windows(batch["text"], length)]
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "version": batch["version"], "prefixes": list_column(found, pa.int64())})
    return step


def _branches(length: int):
    """The windows that stand below the prefixes listed with each text."""
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for k, (prefix, whole) in enumerate(_windows(batch["text"], length)):
            if not batch["prefixes"][k].is_valid:
                continue
            at = np.flatnonzero(np.isin(signed(prefix), batch["prefixes"][k].values.to_numpy()))
            if len(at):
                yield pa.record_batch({
                    "window": signed(whole[at]), "doc_id": np.full(len(at), batch["doc_id"][k].as_py()),
                    "version": np.full(len(at), batch["version"][k].as_py()), "place": at.astype(np.int32)})
    return step


def _cut(length: int):
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n_words, n_removed, kept = [], [], []
        for text, places in zip(batch["text"], batch["places"]):
            words = _WORD.findall(text.as_py() or "")
            gone = np.zeros(len(words) + 1, np.int64)
            if places.is_valid:
                at = np.unique(places.values.to_numpy())
                gone[at] += 1
                gone[at + length] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            kept.append(" ".join(w for w, g in zip(words, gone.tolist()) if not g) if n_removed[-1] else " ".join(words))
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})
    return step


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text.

    A word is removed when a run of ``length`` words that covers it also
    starts in a document with a smaller id. Runs are judged on the given
    texts, not on what other removals leave. ``kept_text`` has the other
    words, joined by one space. Words are separated by ASCII white space and
    compared as they are. A null or empty text has no words; a text shorter
    than ``length`` words, and one whose id is null, is left as it is. Rows
    that repeat an id are no earlier documents to each other. An empty table
    gives an empty result. Other columns are ignored.
    """
    # The checksum tells rows apart that share an id but not the text.
    rows = texts(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    key = ["doc_id", "version"]
    prefixes = map_batches(
        rows.where("doc_id is not null"), _prefixes(length), "doc_id long, version long, prefixes array<long>"
    ).select(*key, F.explode("prefixes").alias("prefix"))
    inner = prefixes.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    listed = prefixes.join(inner, "prefix").groupBy(*key).agg(F.collect_set("prefix").alias("prefixes"))
    # Both joins of the texts are left joins, so that Spark shuffles these once.
    windows = map_batches(
        rows.join(listed, key, "left"), _branches(length),
        "window long, doc_id long, version long, place int")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("low"))
    repeats = windows.join(first, "window").where("doc_id > low")
    places = repeats.groupBy(*key).agg(F.collect_list("place").alias("places"))
    return map_batches(
        rows.join(places, key, "left").select("doc_id", "text", "places"), _cut(length),
        "doc_id long, n_words long, n_removed long, kept_text string")
