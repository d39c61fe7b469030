"""Byte-level BPE: texts to token ids and back.

Within a piece of text, BPE merges the adjacent pair of lowest rank, the
leftmost first, until no pair can be merged. Here each piece has a segment
tree over the ranks of its adjacent pairs. The root is the next merge; a
merge changes three leaves, so it costs a number of steps that grows with the
logarithm of the piece's length. The trees of all new pieces of a batch are
the rows of one array and are worked on together; what a word gave is
remembered.

The vocabulary is a file of the ``tokenizers`` library with a byte-level BPE
model. Results equal those of that library.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lakeloader.llm.frames import list_column, map_batches, texts
from lakeloader.llm.units import UnitMemory

# The pre-tokenizer's pattern for byte-level BPE.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_NO_PAIR = np.iinfo(np.int64).max


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, which the tasks get with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each
    byte: itself where printable, else the next from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """Token ids, merges and remembered units of one vocabulary."""

    def __init__(self, source: str):
        parsed = json.loads(source)
        ids, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        byte_of = _byte_characters()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, k in ids.items():
            self.token_bytes[k] = bytes(byte_of[c] for c in token) if token not in self.special else token.encode()
        for token, k in self.special.items():
            self.token_bytes[k] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in byte_of.items():
            self.byte_ids[b] = ids.get(c, 0)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs] or [0], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged_ids = np.array([ids[a + b] for a, b in pairs] or [0], np.int64)
        self.memory = UnitMemory(self.encode_units)

    def _leaves(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank and place of each pair of ids as one number; pairs that don't
        merge, or lack a right side (-1), get the highest number."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (right >= 0), self.pair_ranks[at] << 32 | places, _NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of 2 to ``width`` bytes; ``width`` is a power of two.

        Row k has the symbols of piece k, each linked to its neighbours, and
        a tree whose leaf p holds the rank and place of the pair that starts
        at p. Node i has the smaller of nodes 2i and 2i + 1.
        """
        n, nodes = len(pieces), 2 * width
        sizes = np.array([len(p) for p in pieces])
        inside = np.arange(width) < sizes[:, None]
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.minimum(np.arange(1, width + 2), sizes[:, None])
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, nodes), _NO_PAIR, np.int64)
        tree[:, width:] = self._leaves(ids[:, :-1], ids[:, 1:], np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        # From here on the arrays are flat, and rows are given by their start.
        ids_of, after, before, tree = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        rows = np.arange(n)
        while True:
            root = tree[rows * nodes + 1]
            open_rows = root != _NO_PAIR
            rows, root = rows[open_rows], root[open_rows]
            if not len(rows):
                break
            row, top = rows * (width + 1), rows * nodes
            left = root & 0xFFFFFFFF
            right = after[row + left]
            end = after[row + right]
            merged = self.merged_ids[root >> 32]
            ids_of[row + left] = merged
            ids_of[row + right] = -1
            after[row + left] = end
            before[row + end] = left
            tree[top + width + right] = _NO_PAIR
            tree[top + width + left] = self._leaves(merged, ids_of[row + end], left)
            previous = before[row + left]
            has = np.flatnonzero(previous >= 0)
            first = previous[has]
            tree[top[has] + width + first] = self._leaves(ids_of[row[has] + first], merged[has], first)
            for base, place in ((top, right), (top, left), (top[has], first)):
                node = (width + place) >> 1
                for _ in range(width.bit_length() - 1):
                    below = base + 2 * node
                    tree[base + node] = np.minimum(tree[below], tree[below + 1])
                    node >>= 1
        left = ids >= 0
        joined = ids[left].astype("<i4").tobytes()
        ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [joined[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Little-endian 32-bit ids of distinct pieces."""
        found: dict[str, bytes] = {}
        by_width: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if len(data) == 1:
                found[piece] = self.byte_ids[data[0]].astype("<i4").tobytes()
            else:
                names, group = by_width.setdefault(1 << (len(data) - 1).bit_length(), ([], []))
                names.append(piece)
                group.append(data)
        for width, (names, group) in by_width.items():
            step = max(1, (1 << 16) // width)  # arrays that fit a CPU's cache
            for k in range(0, len(group), step):
                found.update(zip(names[k:k + step], self._merge(group[k:k + step], width)))
        return found

    def _pieces(self, unit: str) -> list[str]:
        """The pieces of a unit that may spell out special tokens."""
        pieces, done = [], 0
        for m in self.special_pattern.finditer(unit):
            pieces += [*PIECE.findall(unit[done:m.start()]), m[0]]
            done = m.end()
        return pieces + PIECE.findall(unit[done:])

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each of many short texts."""
        cut = self._pieces if self.special_pattern.search("\n".join(units)) else PIECE.findall
        pieces: list[str] = []
        ends: list[int] = []
        for unit in units:
            pieces += cut(unit)
            ends.append(len(pieces))
        ids = self._encode_pieces(set(pieces).difference(self.special))
        ids.update({token: k.to_bytes(4, "little") for token, k in self.special.items()})
        found = list(map(ids.__getitem__, pieces))
        return [found[a] if b - a == 1 else b"".join(found[a:b]) for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty."""
        return self.memory.encode(texts)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def vocabulary(source: str) -> Vocabulary:
    """The vocabulary of a file's text; a Python worker keeps the last one."""
    return Vocabulary(source)


def forget_vocabulary() -> None:
    """Free the vocabulary and its remembered units. Spark uses a Python worker
    again for other steps, which would have that much less memory."""
    vocabulary.cache_clear()


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and token_ids.

    Special tokens are not added; where a text spells one out, it gets that
    token's id. A null or empty text has no ids. Rows that repeat an id stay
    separate rows, a null id stays null, and an empty table gives an empty
    result. Other columns are ignored.
    """
    source = read_vocabulary(vocabulary_path)

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = vocabulary(source).encode(batch["text"].to_pylist())
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": list_column(ids, pa.int32())})

    return map_batches(texts(docs, id_col, text_col), step, "doc_id long, token_ids array<int>", forget_vocabulary)


def decode_documents(tokens: DataFrame, vocabulary_path: str, keep_ids: bool = False) -> DataFrame:
    """One row per row of ``tokens`` (doc_id, token_ids): doc_id and text,
    and the ids with ``keep_ids``. Null or empty ids give an empty text."""
    source = read_vocabulary(vocabulary_path)

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own = vocabulary(source)
        found = [own.decode(i.values.to_numpy()) if i.is_valid else "" for i in batch["token_ids"]]
        columns = {"doc_id": batch["doc_id"], "text": pa.array(found, pa.string())}
        yield pa.record_batch(columns | ({"token_ids": batch["token_ids"]} if keep_ids else {}))

    return map_batches(tokens.select("doc_id", "token_ids"), step,
                       "doc_id long, text string" + ", token_ids array<int>" * keep_ids, forget_vocabulary)
