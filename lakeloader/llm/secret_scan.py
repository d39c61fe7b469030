"""Secrets in texts: known forms, and strings that no context explains.

Three known forms are always reported: a value assigned to a name such as
``password``, an access key id, and a long hexadecimal string. Beyond these,
a string of letters and digits close to a sensitive word is measured with
zstandard. The compressor is primed with a dictionary of the words that stand
near sensitive words all over the corpus. What counts is how many bytes the
string adds to its compressed surroundings. A name or a repeated value adds
few, as the dictionary or the text around it already has its parts; a key
adds nearly its whole length, and is reported as ``novel``. Strings are always
reported whole, and those that follow each other like the lines of a key are
searched together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from lakeloader.llm.frames import map_batches, texts

KINDS = ["assign", "access", "hex", "novel"]

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# Words that make their surroundings sensitive. A text without any of the
# fragments, in lower case, is not searched for them.
SENSITIVE = re.compile(
    "passw|passphrase|secret|token|api.?key|access.?key|private.?key|credential|bearer|authori[sz]ation|signature",
    re.ASCII | re.IGNORECASE)
_FRAGMENTS = ("pass", "secret", "token", "key", "credential", "bearer", "authori", "signature")
# Letters and digits, mixed, in one run of 16 characters or more. The look
# back keeps long runs without a match from being tried at every character.
_CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9+/_~-])(?=[A-Za-z+/_~-]*[0-9])(?=[0-9+/_~-]*[A-Za-z])[A-Za-z0-9+/_~-]{16,}={0,2}")
# What joins the strings of a block: the dot between the parts of a token, or
# white space or escaped line breaks, whose n counts to the next string.
_BREAK = re.compile(r"\.|(?:\s|\\r?)*")
# A whole word, not a piece of a string that might be a key itself.
_WORD = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z]{4,}(?![A-Za-z0-9+/])")

# Characters around a sensitive word that count as near it.
REACH = 120
# Words in the dictionary: the most widespread ones, at most this many.
DICTIONARY_WORDS = 4096
# Added bytes per character from which a string is novel. Random letters and
# digits carry six bits, 0.75 bytes, a character.
NOVELTY = 0.7
# Added bytes per character from which a string repeats none of its neighbours.
UNREPEATED = 0.5


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the known forms."""
    found = []
    lowered = text.lower()
    if any(w in lowered for w in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def sensitive_stretches(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the text near sensitive words; stretches that touch
    are one."""
    start = end = None
    lowered = text.lower()
    if not any(f in lowered for f in _FRAGMENTS):
        return
    for m in SENSITIVE.finditer(text):
        if end is not None and m.start() - REACH > end:
            yield start, end
            start = None
        start = max(0, m.start() - REACH) if start is None else start
        end = min(len(text), m.end() + REACH)
    if end is not None:
        yield start, end


def candidate_blocks(text: str) -> Iterator[list[re.Match]]:
    """Strings that may be keys; those that only white space or a dot separate
    are together, as the lines of a private key or the parts of a token are."""
    block: list[re.Match] = []
    for m in _CANDIDATE.finditer(text):
        if block and not _BREAK.fullmatch(text, block[-1].end(), m.start()):
            yield block
            block = []
        block.append(m)
    if block:
        yield block


class Novelty:
    """Measures strings with a compressor that knows the given words."""

    def __init__(self, words: list[str]):
        # zstandard finds the end of a dictionary most cheaply, so the most
        # widespread words come last.
        known = " ".join(reversed(words)).encode()
        primed = {"dict_data": zstandard.ZstdCompressionDict(known, zstandard.DICT_TYPE_RAWCONTENT)} if len(known) >= 8 else {}
        self.compressor = zstandard.ZstdCompressor(level=19, write_content_size=False, **primed)

    def added(self, before: str, string: str, after: str) -> int:
        """Bytes that the string adds to its compressed surroundings."""
        size = lambda text: len(self.compressor.compress(text.encode()))
        return size(before + after + string) - size(before + after)

    def novel(self, text: str, start: int, end: int, block: tuple[int, int]) -> bool:
        """Whether a part of the string is novel. Parts have at most REACH
        characters, as long strings of few different ones compress well.

        A part is measured in what surrounds its block, as random neighbours
        would make it look usual, and must not repeat those neighbours."""
        parts = -(-(end - start) // REACH)
        cuts = [start + (end - start) * k // parts for k in range(parts + 1)]
        around = lambda a, b: (text[max(0, a - REACH):a], text[b:b + REACH])
        before, after = around(*block)
        for a, b in zip(cuts, cuts[1:]):
            if self.added(before, text[a:b], after) >= NOVELTY * (b - a):
                near_before, near_after = around(a, b)
                if (a, b) == block or self.added(near_before, text[a:b], near_after) >= UNREPEATED * (b - a):
                    return True
        return False

    def spans(self, text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Novel strings, always whole, that overlap none of the sorted taken
        spans. They or others of their block reach into a sensitive stretch."""
        found = []
        stretches = list(sensitive_stretches(text))
        near = passed = taken_to = 0
        for block in candidate_blocks(text) if stretches else ():
            while near < len(stretches) and stretches[near][1] <= block[0].start():
                near += 1
            if near == len(stretches):
                break
            if block[-1].end() <= stretches[near][0]:
                continue
            for m in block:
                while passed < len(taken) and taken[passed][0] < m.end():
                    taken_to = max(taken_to, taken[passed][2])
                    passed += 1
                if taken_to <= m.start() and self.novel(text, m.start(), m.end(), (block[0].start(), block[-1].end())):
                    found.append((m.start(), 3, m.end()))
        return found


def _context_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words: list[str] = []
    for text in batch["text"].to_pylist():
        if text:
            near = {w for a, b in sensitive_stretches(text) for w in _WORD.findall(text, a, b)}
            words += near
    yield pa.record_batch({"word": pa.array(words, pa.string())})


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and findings, an array of (kind, start,
    end, text) ordered by start and then kind.

    Positions count characters, the end is exclusive. Known forms of one kind
    don't overlap, those of different kinds may; a ``novel`` string overlaps
    none of them. A null or empty text has no findings. Rows that repeat an
    id stay separate rows, a null id stays null, and an empty table gives an
    empty result. Other columns are ignored.
    """
    rows = texts(docs, id_col, text_col)
    counted = map_batches(rows, _context_words, "word string").groupBy("word").agg(F.count("*").alias("n"))
    words = [r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()]

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(words)
        found = []
        for text in batch["text"].to_pylist():
            known = base_spans(text or "")
            spans = sorted(known + novelty.spans(text or "", known))
            found.append([{"kind": KINDS[k], "start": a, "end": b, "text": text[a:b]} for a, k, b in spans])
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "text": pa.string()}))
        yield pa.record_batch({"doc_id": batch["doc_id"], "findings": pa.array(found, kind)})

    return map_batches(rows, step, "doc_id long, findings array<struct<kind string, start long, end long, text string>>")
