"""Language of a text: averaged subword embeddings and a linear softmax.

A text's subwords are its overlapping byte sequences of two to four bytes in
lower case, with all but letters as word ends. Each is hashed to one of a
fixed number of embeddings. Their average goes through a linear layer and a
softmax. Both are trained by stochastic gradient descent. A part of the
sample is held back to calibrate the probabilities and to find the score
below which a document is rejected.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lakeloader.llm.frames import fair_sample, in_one_task, map_batches
from lakeloader.llm.wordhash import mix, text_runs, text_sums
from lakeloader.session import ship_this_package

# Labelled texts that the model learns from, at most about this many.
SAMPLE_ROWS = 6_000
UNDETERMINED = "und"
_SIZES = (2, 3, 4)
_EMBEDDING_BITS = 16
_WIDTH = 12
_PASSES = 3
# Where the limit of rejection lies between the score of a text that fits all
# languages alike, 0, and the lowest that a held-back text got for its right
# language, 1. Unseen texts can score somewhat lower still.
_LIMIT = 1 / 3

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_SUBWORD_BYTE = np.where(((_LOWER >= 97) & (_LOWER <= 122)) | (_BYTES >= 0x80), _LOWER, 0).astype(np.uint32)


def subwords(data: np.ndarray, places: np.ndarray) -> Iterator[np.ndarray]:
    """For each subword size, the embedding number at every byte. Subwords
    that would reach into the next text get the number after the last."""
    code = _SUBWORD_BYTE[data]
    value = code.astype(np.uint64)
    left = np.repeat(places[1:], np.diff(places)) - np.arange(len(data))
    for size in range(2, max(_SIZES) + 1):
        value[:len(data) - size + 1] |= code[size - 1:].astype(np.uint64) << np.uint64(8 * size - 8)
        if size in _SIZES:
            number = (mix(value + np.uint64(size << 32)) >> np.uint64(64 - _EMBEDDING_BITS)).astype(np.int32)
            number[left < size] = 1 << _EMBEDDING_BITS
            yield number


@dataclass
class LanguageModel:
    """``weights`` holds, for each language, what each embedding adds to its
    softmax input: the product of the embeddings with the linear layer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    reject_below: float = 0.0

    def inputs(self, column: pa.Array) -> np.ndarray:
        """Softmax inputs, one row per text."""
        found = [np.empty((0, len(self.languages)))]
        for _, data, places in text_runs(column):
            total = np.zeros((len(places) - 1, len(self.languages)))
            for number in subwords(data, places) if len(data) else ():
                for k, own in enumerate(self.weights):
                    total[:, k] += text_sums(own[number], places)
            size = np.diff(places)
            n = sum(np.maximum(size - s + 1, 0) for s in _SIZES)
            found.append(total / np.maximum(n, 1)[:, None] + self.bias)
        return np.concatenate(found)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _learn(sample: pa.Table) -> bytes:
    labels = sample["label"].to_pylist()
    languages = sorted(set(labels))
    label = np.array([languages.index(x) for x in labels])
    rows = []
    for column in sample["text"].chunks:
        for _, data, places in text_runs(column):
            numbers = list(subwords(data, places)) if len(data) else []
            for a, b in zip(places[:-1], places[1:]):
                own, counts = np.unique(np.concatenate([n[a:b] for n in numbers] or [[]]), return_counts=True)
                own, counts = own[own < 1 << _EMBEDDING_BITS].astype(int), counts[own < 1 << _EMBEDDING_BITS]
                rows.append((own, counts / max(counts.sum(), 1)))
    chance = np.random.default_rng(0)
    embeddings = chance.normal(0, 0.1, ((1 << _EMBEDDING_BITS) + 1, _WIDTH))
    embeddings[-1] = 0
    layer, bias = chance.normal(0, 0.3, (_WIDTH, len(languages))), np.zeros(len(languages))
    held_back = np.arange(len(rows)) % 5 == 4
    for turn in range(_PASSES):
        for k in chance.permutation(np.flatnonzero(~held_back)):
            own, share = rows[k]
            average = share @ embeddings[own]
            slope = softmax(average @ layer + bias)
            slope[label[k]] -= 1
            step = 0.5 / (1 + turn)
            # A subword's share is tiny, so embeddings take longer steps.
            embeddings[own] -= 50 * step * share[:, None] * (layer @ slope)
            layer -= step * np.outer(average, slope)
            bias -= 0.1 * step * slope
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ layer).T, np.float32), bias)
    if held_back.any():
        found = np.concatenate([model.inputs(c) for c in sample["text"].chunks])[held_back]
        true = label[held_back]
        loss = lambda heat: -np.log(softmax(found / heat)[np.arange(len(true)), true] + 1e-12).mean()
        heat = min(np.geomspace(0.1, 10, 41), key=loss)
        model.weights /= np.float32(heat)
        model.bias = bias / heat
        score = softmax(found / heat)
        right = score.argmax(axis=1) == true
        if right.any():
            alike = 1 / len(languages)
            model.reject_below = alike + _LIMIT * (float(score.max(axis=1)[right].min()) - alike)
    return pickle.dumps(model)


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model from rows (doc_id, text, label), where label names the language.

    Rows without a label, and texts without a letter, are left out. With more
    rows than ``sample_rows``, a fair sample of about that size is used.
    Without any rows, the model knows no language and all documents are
    undetermined.
    """
    rows = labelled.where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "label")
    learned = in_one_task(fair_sample(rows, sample_rows), _learn)
    return pickle.loads(learned) if learned else LanguageModel([], np.empty((0, 0)), np.empty(0))


def _identified(model: LanguageModel, text: pa.Array, lettered: pa.Array) -> dict[str, pa.Array]:
    """The columns language, score and rejected for texts and whether each has
    a letter."""
    lettered = lettered.to_numpy(zero_copy_only=False)
    if model.languages:
        score = softmax(model.inputs(text))
        best = score.argmax(axis=1)
        names = np.array(model.languages, object)[best]
        score = score[np.arange(len(best)), best]
    else:
        names, score = np.full(len(text), UNDETERMINED, object), np.zeros(len(text))
    return {
        "language": pa.array(np.where(lettered, names, UNDETERMINED), pa.string()),
        "score": pa.array(np.where(lettered, score, 0.0)),
        "rejected": pa.array(~lettered | (score < model.reject_below) | (not model.languages))}


def _has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, language, score and rejected.

    ``score`` is the calibrated probability of the language. A document is
    rejected when it scores below the model's limit. A text that is null or
    has no letter is ``und`` with score 0, and rejected. Rows that repeat an
    id stay separate rows, a null id stays null, and an empty table gives an
    empty result. Other columns are ignored.
    """
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"doc_id": batch["doc_id"], **_identified(model, batch["text"], batch["lettered"])})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), _has_letter(text_col).alias("lettered"))
    return map_batches(rows, step, "doc_id long, language string, score double, rejected boolean")


def language_known(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is not rejected
    as ``identify_languages`` does it. Only the text goes through Python."""
    ship_this_package(docs.sparkSession)

    @F.arrow_udf("boolean")
    def rejected(text: pa.Array, lettered: pa.Array) -> pa.Array:
        return _identified(model, text, lettered)["rejected"]

    return docs.where(~rejected(F.col(text_col), _has_letter(text_col)))
