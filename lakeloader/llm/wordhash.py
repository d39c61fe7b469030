"""Fingerprints of words and word sequences, for many texts at once.

A text column arrives from Spark as one block of UTF-8 bytes. Words are cut
and hashed on that block with numpy, so no Python object is made per word.
All hashes are 64 bits wide and depend only on the bytes of the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in runs of about this many bytes, which bounds the
# size of the arrays; a longer text is a run of its own.
RUN_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x2545F4914F6CDD1D
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_WHITE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_LETTER = _UPPER | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 0x80)

# Kind of each byte: 0 separates words, and a word ends where the kind changes.
SPACED = np.where(_WHITE, 0, 1).astype(np.uint8)
ALPHANUMERIC = np.where(_LETTER | _DIGIT, 1, 0).astype(np.uint8)
WORDS_AND_MARKS = np.where(_WHITE, 0, np.where(_LETTER | _DIGIT, 1, 2)).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_FOLDED = np.where(_UPPER, np.roll(_EXACT, -32), _EXACT)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = {base: _powers(base, RUN_BYTES) for base in (_STEP, _STEP_INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a base, modulo 2^64."""
    return _POWERS[base][:n] if n <= RUN_BYTES else _powers(base, n)


def text_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as (row of the first, bytes, offsets of the texts).

    Null texts have no bytes.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, places, data = column.buffers()
    places = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(places, places[first] + RUN_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[places[first]:places[last]], places[first:last + 1] - places[first]
        first = last


def word_hashes(
    data: np.ndarray, places: np.ndarray, kinds: np.ndarray = SPACED, fold_case: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, offsets of the texts in words) for a run of texts."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(places), np.int64)
    kind = kinds[data]
    begins = kind != 0
    begins[1:] &= kind[1:] != kind[:-1]
    heads = places[:-1][places[:-1] < len(data)]
    begins[heads] = kind[heads] != 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(places), np.int64)
    value = (_FOLDED if fold_case else _EXACT)[data] * powers(_STEP, len(data))
    value[kind == 0] = 0
    total = np.add.reduceat(value, starts) * powers(_STEP_INVERSE, len(data))[starts]
    return mix(total), np.searchsorted(starts, places)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each word, for every start
    that has so many after it."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    if length <= 8:
        total = words[:n].copy()
        for k in range(1, length):
            total *= np.uint64(_STEP)
            total += words[k:k + n]
    else:
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(_STEP, len(words)), out=sums[1:])
        total = (sums[length:] - sums[:-length]) * powers(_STEP_INVERSE, len(words))[:n]
    return mix(total + np.uint64(length))


def shingle_sets(
    column: pa.Array, length: int, kinds: np.ndarray = SPACED, fold_case: bool = True
) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``length``-word
    sequences. A text with fewer words has its whole sequence as the only
    one; a text without words (or null) has none."""
    for _, data, places in text_runs(column):
        words, first = word_hashes(data, places, kinds, fold_case)
        hashes = sequence_hashes(words, length)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= length:
                yield np.unique(hashes[a:b - length + 1])
            else:
                yield sequence_hashes(words[a:b], b - a) if b > a else hashes[:0]


def text_sums(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, given the texts' offsets; 0 for texts
    without values."""
    sums = np.zeros(len(places) - 1, values.dtype)
    full = places[1:] > places[:-1]
    if full.any():
        sums[full] = np.add.reduceat(values[:places[-1]], places[:-1][full])
    return sums
