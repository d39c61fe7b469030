"""Text quality: logistic regression on hashed word n-grams.

A text is cut into words and runs of punctuation marks. A word that repeats
the one before it counts as a repetition mark, so repetition looks the same
whatever is repeated. Single words and pairs of neighbours are hashed to a
fixed number of weights. Follow-the-regularised-leader learns the weights; it
gives each its own step size and leaves rare, uninformative ones at zero. A
score is the dot product of the weights with the text's n-gram shares.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakeloader.llm.frames import fair_sample, in_one_task, map_batches, texts
from lakeloader.llm.wordhash import WORDS_AND_MARKS, mix, text_runs, text_sums, word_hashes

WEIGHT_BITS = 20
# Labelled texts that the model learns from, at most about this many.
SAMPLE_ROWS = 12_000
_PASSES = 3
_STEP, _SMOOTH, _L1, _L2 = 0.3, 1.0, 0.002, 0.0001
# Shares are small numbers; this brings a text's features near one.
_SCALE = 8.0
_REPEATED = np.uint64(1)


def features(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(numbers of the weights of all n-grams, offsets of the texts)."""
    words, first = word_hashes(data, places, WORDS_AND_MARKS)
    if not len(words):
        return np.empty(0, np.int64), first
    heads = np.zeros(len(words), bool)
    heads[first[:-1][first[:-1] < len(words)]] = True
    before = np.concatenate([words[:1], words[:-1]])
    words = np.where((words == before) & ~heads, _REPEATED, words)
    before = np.where(heads, np.uint64(0), np.concatenate([words[:1], words[:-1]]))
    grams = np.stack([words, before * np.uint64(3) + words], axis=1).ravel()
    return (mix(grams) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64), first * 2


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of a good text, for each text."""
        found = [np.empty(0)]
        for _, data, places in text_runs(column):
            grams, first = features(data, places)
            total = text_sums(self.weights[grams], first) * _SCALE / np.maximum(np.diff(first), 1)
            found.append(1 / (1 + np.exp(-(total + self.bias))))
        return np.concatenate(found)


def _learn(sample: pa.Table) -> bytes:
    """FTRL-proximal over the sample; the last weight is the bias."""
    good = sample["label"].to_numpy().astype(float)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for column in sample["text"].chunks:
        for _, data, places in text_runs(column):
            grams, first = features(data, places)
            for a, b in zip(first[:-1], first[1:]):
                own, counts = np.unique(grams[a:b], return_counts=True)
                rows.append((np.append(own, 1 << WEIGHT_BITS), np.append(_SCALE * counts / max(b - a, 1), 1.0)))
    z, n = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)
    weigh = lambda z, n: np.where(
        np.abs(z) > _L1, (np.sign(z) * _L1 - z) / ((_SMOOTH + np.sqrt(n)) / _STEP + _L2), 0.0)
    for _ in range(_PASSES):
        for (own, share), label in zip(rows, good):
            w = weigh(z[own], n[own])
            slope = (1 / (1 + np.exp(-np.clip(w @ share, -30, 30))) - label) * share
            z[own] += slope - (np.sqrt(n[own] + slope**2) - np.sqrt(n[own])) / _STEP * w
            n[own] += slope**2
    out = io.BytesIO()
    np.save(out, weigh(z, n).astype(np.float32))
    return out.getvalue()


def learn_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from rows (doc_id, text, label), where label 1 marks good texts.

    Rows without a label are left out, and a null text counts as empty. With
    more rows than ``sample_rows``, a fair sample of about that size is used.
    Without any rows, all texts score 0.5.
    """
    rows = labelled.where("label is not null").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    learned = in_one_task(fair_sample(rows, sample_rows), _learn)
    weights = np.load(io.BytesIO(learned)) if learned else np.zeros((1 << WEIGHT_BITS) + 1, np.float32)
    return QualityModel(weights[:-1], float(weights[-1]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score, from 0 (poor) to 1 (good).

    A null or empty text gets the score of a text without features. Rows that
    repeat an id stay separate rows, a null id stays null, and an empty table
    gives an empty result. Other columns are ignored.
    """
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": model.scores(batch["text"]).astype(float)})

    return map_batches(texts(docs, id_col, text_col), step, "doc_id long, score double")
