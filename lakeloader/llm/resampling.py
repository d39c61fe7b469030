"""Choice of the documents that look most like a target collection.

Every run of words of a text is a feature, hashed to one of a fixed number of
buckets by the CRC-32 of its bytes. A bucket's gain says how much more often
the target has it than the corpus. A document's weight is the sum of gains
over its features, and with a random number added to each weight, taking the
highest scores is the same as drawing documents in proportion to it.

Few words make up most of a text. Their checksums are worked out once and
sent to the tasks, as are the buckets of frequent pairs; a CRC can go on from
where the words before left it. Rare words and runs get theirs directly, so
the counts are exact whatever the tasks were sent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakeloader.llm.frames import fair_sample, map_batches, texts, written
from lakeloader.llm.wordhash import ALPHANUMERIC
from lakeloader.operators.relational import sequence_rank
from lakeloader.session import ship_this_package

# Frequent words and pairs are looked for in about so many texts, and so many
# of each are sent to the tasks. Both only matter for speed.
HEAD_ROWS = 2_000
HEAD_WORDS = HEAD_PAIRS = 50_000

# A-Z in lower case, and a space for all bytes that are no part of a word.
_LOWER = np.arange(256) + 32 * np.isin(np.arange(256), np.arange(65, 91))
_WORD_BYTES = np.where(ALPHANUMERIC == 1, _LOWER, 32).astype(np.uint8).tobytes()


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class _Words(dict):
    """CRC-32 of each frequent word; that of any other is worked out."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


@dataclass
class Head:
    """Checksums of frequent words and buckets of frequent pairs."""

    words: dict[bytes, int]
    pairs: dict[tuple[bytes, bytes], int]
    buckets: int

    def __post_init__(self):
        self.words = _Words(self.words)

    def features(self, words: list[bytes], longest: int) -> np.ndarray:
        """Buckets of all runs of 1 to ``longest`` words."""
        states = np.fromiter(map(self.words.__getitem__, words), np.uint32, len(words))
        found = [states % np.uint32(self.buckets)]
        if longest > 1 and len(words) > 1:
            known = map(self.pairs.get, zip(words, words[1:]))
            found.append(np.array([
                crc32(b" " + word, state) % self.buckets if bucket is None else bucket
                for bucket, word, state in zip(known, words[1:], states.tolist())], np.uint32))
        if longest > 2 and len(words) > 2:
            before = [crc32(b" " + b, a) for a, b in zip(states.tolist(), words[1:])]
            for k in range(3, min(longest, len(words)) + 1):
                before = [crc32(b" " + word, state) for state, word in zip(before, words[k - 1:])]
                found.append(np.array(before, np.uint32) % np.uint32(self.buckets))
        return np.concatenate(found)


def frequent_features(docs: DataFrame, buckets: int, longest: int) -> Head:
    """The head of the vocabulary of a table (doc_id, text), from a fair
    sample of about ``HEAD_ROWS`` texts."""
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for text in batch["text"]:
            yield pa.record_batch({"word": pa.array(words_of(text.as_py()), pa.binary())})

    def runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for text in batch["text"]:
            words = words_of(text.as_py())
            yield pa.record_batch({"a": pa.array(words[:-1], pa.binary()), "b": pa.array(words[1:], pa.binary())})

    sample = fair_sample(docs, HEAD_ROWS).select("text")
    most = lambda found, n: found.groupBy(*found.columns).count().orderBy(F.desc("count"), *found.columns).limit(n).collect()
    words = [bytes(r["word"]) for r in most(map_batches(sample, step, "word binary"), HEAD_WORDS)]
    pairs = [(bytes(r["a"]), bytes(r["b"])) for r in most(map_batches(sample, runs, "a binary, b binary"), HEAD_PAIRS)] if longest > 1 else []
    return Head({w: crc32(w) for w in words}, {(a, b): crc32(b" " + b, crc32(a)) % buckets for a, b in pairs}, buckets)


def bucket_counts(docs: DataFrame, head: Head, longest: int) -> np.ndarray:
    """How many features of all texts each bucket has."""
    ship_this_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(head.buckets, np.int64)
        for batch in batches:
            found = [head.features(words_of(text.as_py()), longest) for text in batch["text"]]
            if found:
                total += np.bincount(np.concatenate(found), minlength=head.buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "n": total[used]})

    found = docs.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(head.buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often the target has
    each bucket, rounded down. Each bucket counts once more than it was
    found, so none is without an occurrence."""
    n, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (of_corpus + n) / ((s + 1) * (of_target + n))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weights(head: Head, gains: np.ndarray, longest: int) -> Callable:
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n_words, n_features, weights = [], [], []
        for text in batch["text"]:
            words = words_of(text.as_py())
            found = head.features(words, longest)
            n_words.append(len(words))
            n_features.append(len(found))
            weights.append(int(gains[found].sum()))
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()),
            "n_features": pa.array(n_features, pa.int64()), "weight": pa.array(weights, pa.int64())})
    return step


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank.

    ``percent`` of the documents of at least ``least_words`` words are drawn,
    those of highest score; ``rank`` numbers them from 1 and is null for all
    others. Of equal scores the smaller doc_id comes first. The random part
    of a score depends only on the seed and the doc_id.

    A null text or one without words has no features, weight 0, and is never
    drawn. Rows that repeat an id are documents of their own, and a row
    without an id has the random part of an empty id. Either table may be
    empty; without a target, all weights come from the corpus alone. Other
    columns are ignored.
    """
    rows = texts(docs, id_col, text_col)
    wanted = target.select(F.col(target_text_col).alias("text"))
    head = frequent_features(rows, buckets, longest)
    gains = bucket_gains(bucket_counts(rows, head, longest), bucket_counts(wanted, head, longest))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0 ** 32
    scored = written(
        map_batches(rows, _weights(head, gains, longest), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "resampling-scores")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    ranked = sequence_rank(scored.withColumn("out", ~long_enough), [F.asc("out"), F.desc("score"), F.asc("doc_id")], rank_type="long")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
