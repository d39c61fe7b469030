"""Encoding of whole texts by way of their words.

A byte-level tokenizer never joins the end of a word with the white space
after it. So a text's token ids are those of its units, each the white space
before a word and the word, one after another. Most units are frequent, so
their ids are remembered and only new ones are encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np

# Characters that the tokenizer takes for white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_WHITE_END = re.compile(f"(?:^|[{WHITE}])$")

# Units that a Python worker remembers; at the limit it starts anew.
REMEMBERED = 600_000
# Characters of text that are cut into units at once.
BLOCK_CHARS = 2_000_000


class UnitMemory:
    """Encodes texts with a function for lists of units.

    The function returns little-endian 32-bit ids for each unit. About
    ``remembered`` units are kept, some 200 bytes each.
    """

    def __init__(self, encode_units: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self.encode_units = encode_units
        self.remembered = remembered
        self.units: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}  # by the unit without its one space

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty."""
        found: list[np.ndarray] = []
        for block in _blocks(texts):
            found += self._encode_block(block)
        return found

    def _encode_block(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.units) + len(self.spaced) > self.remembered:
            self.units.clear()
            self.spaced.clear()
        # Most texts have one space or line break between words. Splitting at
        # these is fast, and right where no part ends in white space.
        found: list[list[bytes | None]] = []
        gaps: list[list[int]] = []
        parts: list[list[str]] = []
        new: set[str] = set()
        for text in texts:
            own = text.replace("\n", " \n").split(" ")
            ids = list(map(self.spaced.get, own))
            ids[0] = self.units.get(own[0]) if own[0] else b""
            gaps.append([k for k, i in enumerate(ids) if i is None] if None in ids else [])
            new.update([own[k] for k in gaps[-1] if k])
            found.append(ids)
            parts.append(own)
        open_ended = set(filter(_WHITE_END.search, new))
        plain = {own[0] for own, ids in zip(parts, found) if ids[0] is None}
        for k, gap in enumerate(gaps):
            if (gap and not open_ended.isdisjoint([parts[k][g] for g in gap])) or _WHITE_END.search(parts[k][0] or "."):
                parts[k], gaps[k] = _UNIT.findall(texts[k]), []
                found[k] = []
                plain.update(parts[k])
        self._learn(list(plain.difference(self.units)), self.units, list.copy)
        self._learn(list(new - open_ended), self.spaced,
                    lambda keys: [u if u[0] == "\n" else f" {u}" for u in keys])
        for own, ids, gap in zip(parts, found, gaps):
            if not ids:
                ids += map(self.units.__getitem__, own)
            for k in gap:
                ids[k] = self.spaced[own[k]] if k else self.units[own[0]]
        return [np.frombuffer(b"".join(ids), "<u4") for ids in found]

    def _learn(self, keys: list[str], memory: dict[str, bytes], to_units: Callable[[list[str]], list[str]]) -> None:
        memory.update(zip(keys, self.encode_units(to_units(keys))))


def _blocks(texts: list[str | None]) -> Iterator[list[str]]:
    block: list[str] = []
    size = 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block
