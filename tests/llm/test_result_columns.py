"""Columns of the ready-made jobs against plain versions, over a whole small
folder: checksums, span texts, folds and decisions."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeloader.llm import queries


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


def luhn(text: str) -> bool:
    numbers = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(n if k % 2 == 0 else sum(divmod(2 * n, 10)) for k, n in enumerate(numbers)) % 10 == 0


SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[1]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= digits(m[0]) <= 19 and luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= digits(m[0]) <= 15),
}


@pytest.mark.parametrize("job, kinds", [(queries.secrets, SECRETS), (queries.personal_data_found, PERSONAL)])
def test_spans(spark, root, texts, job, kinds):
    found = {r["doc_id"]: r for r in job(spark, root).collect()}
    assert found.keys() == texts.keys()
    total = 0
    for doc_id, text in texts.items():
        spans = [(m.start(), k, m.end()) for k, (pattern, valid) in enumerate(kinds.values())
                 for m in re.finditer(pattern, text, re.ASCII) if valid(m)]
        names = [f"{list(kinds)[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        row = found[doc_id]
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(k == own for _, k, _ in spans) for own in range(len(kinds))]
        assert row["base_sha256"] == sha256(",".join(names))
        assert set(names) <= set(row["spans"].split(","))
        total += len(names)
    assert total > 0


def test_tokens(spark, root, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: tokenizer.encode(t, add_special_tokens=False).ids for k, t in texts.items()}
    found = {tuple(r) for r in queries.bpe_round_trip(spark, root).collect()}
    assert found == {
        (k, len(i), sha256(",".join(map(str, i))), sha256(tokenizer.decode(i, skip_special_tokens=False))) for k, i in ids.items()}
    expected, start = set(), 0
    for k in sorted(ids):
        own = np.array([*ids[k], 0], "<u4")
        expected.add((k, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert {tuple(r) for r in queries.token_files(spark, root).collect()} == expected


def test_exact_copies(spark, root, texts):
    same = defaultdict(list)
    for k, t in texts.items():
        same[t].append(k)
    assert {tuple(r) for r in queries.exact_duplicates(spark, root).collect()} == {
        (k, max(same[t]), len(same[t]), k == max(same[t]), sha256(t)) for k, t in texts.items()}


def test_held_out_folds(spark, data_dir):
    """Labels of the held-out fold must not be learned from, only tested on.
    The larger table has some thousand labels, enough to learn well."""
    root = f"{data_dir}/sf0.1"
    fold = lambda doc_id, n: zlib.crc32(str(doc_id).encode()) % n
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    found = queries.quality_scores(spark, root).collect()
    assert all(r["held_out"] == (fold(r["doc_id"], 5) == 0) and r["predicted"] == (r["score"] >= 0.3) for r in found)
    tested = [r["predicted"] == quality[r["doc_id"]] for r in found if r["held_out"] and quality.get(r["doc_id"]) is not None]
    assert sum(tested) >= 0.98 * len(tested) > 0
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = queries.languages(spark, root).collect()
    assert all(r["held_out"] == (fold(r["doc_id"], 4) == 2) for r in found)
    tested = [r["lang_pred"] == lang[r["doc_id"]] for r in found if r["held_out"] and lang[r["doc_id"]] and r["lang_pred"] != "und"]
    assert sum(tested) >= 0.98 * len(tested) > 0


def test_benchmark_items(spark, root, texts):
    """All pairs of a document and an item, compared as sets of shingles."""
    def shingles(text: str | None) -> set[str]:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        return {" ".join(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    items = {r["item_id"]: shingles(r["text"]) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    docs = {k: shingles(t) for k, t in texts.items()}
    expected = {(d, i, len(item), len(item & own)) for i, item in items.items() if item
                for d, own in docs.items() if 2 * len(item & own) >= len(item)}
    assert {tuple(r)[:4] for r in queries.benchmark_leaks(spark, root).collect()} == expected
    assert expected


LOWER = {c: c + 32 for c in range(65, 91)}
