"""Fingerprint groups, vector codes and the weighted draw against plain
versions that follow the definitions word by word."""

import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from lakeloader.llm import queries
from lakeloader.llm.fingerprint_duplicates import (
    PART_NODES, block_masks, fingerprint_duplicates, near_fingerprints)
from lakeloader.llm.resampling import Head, resample
from lakeloader.llm.vector_codes import encode_vectors, exact_product, learn_codebooks


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], distance: int = 4) -> list[int]:
    """The place of the first number that links lead to, for each number."""
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_fingerprint_groups(docs, rows):
    found = {r["doc_id"]: r for r in fingerprint_duplicates(docs).collect()}
    prints = [plain_fingerprint(r[1]) for r in rows]
    assert [found[r[0]]["fingerprint"] % (1 << 64) for r in rows] == prints
    assert [found[r[0]]["component_id"] for r in rows] == [rows[k][0] for k in plain_groups(prints)]


def test_fingerprints_of_odd_rows(odd_docs, no_docs, rows):
    found = fingerprint_duplicates(odd_docs).collect()
    assert len(found) == len(rows) + 4
    assert {r["component_id"] for r in found if r["doc_id"] is None} == {0, 8}
    assert fingerprint_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("n_nodes", [10, 10 ** 7, 10 ** 10])
def test_masks_miss_no_pair(n_nodes):
    chance = random.Random(1)
    masks = block_masks(n_nodes, 4)
    for _ in range(300):
        flipped = sum(1 << b for b in chance.sample(range(64), 4))
        assert any(m & flipped == 0 for m in masks)


def test_large_group_of_close_numbers(spark):
    """Numbers near one centre fill a group of several parts."""
    chance = random.Random(2)
    close = {sum(1 << b for b in chance.sample(range(40), 3)) for _ in range(PART_NODES + 500)}
    far = {(1 << 60) - 1, (1 << 60) - 2, -1}
    links = near_fingerprints(spark.createDataFrame([(n,) for n in sorted(close | far)], "node long")).collect()
    assert len(links) < 10 * len(close)
    group = {n: n for n in close | far}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n
    for a, b in links:
        assert ((a ^ b) % (1 << 64)).bit_count() <= 4
        group[top(a)] = top(b)
    nodes = np.array(sorted(close | far), np.int64).view(np.uint64)
    near = np.bitwise_count(nodes[:, None] ^ nodes) <= 4
    reached = np.zeros(len(nodes), int)
    n_groups = 0
    while (reached == 0).any():
        n_groups += 1
        own = np.arange(len(nodes)) == np.flatnonzero(reached == 0)[0]
        while True:
            more = near[own].any(axis=0) | own
            if (more == own).all():
                break
            own = more
        reached[own] = n_groups
    assert len({top(n) for n in group}) == n_groups


def plain_codes(vectors: dict[int, list[float]], entries: int = 256, rounds: int = 4):
    cut = {k: [[math.floor(1024 * x) for x in v[p * len(v) // 4:(p + 1) * len(v) // 4]] for p in range(4)]
           for k, v in vectors.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p in range(4):
            own = {}
            for parts in cut.values():
                own.setdefault(nearest(parts[p], books[p])[1], []).append(parts[p])
            books[p] = [[sum(c) // len(own[k]) for c in zip(*own[k])] if k in own else e for k, e in enumerate(books[p])]
    found = {k: [nearest(parts[p], books[p]) for p in range(4)] for k, parts in cut.items()}
    return {k: ([c for _, c in f], sum(e for e, _ in f)) for k, f in found.items()}, books


def test_vector_codes(spark):
    chance = random.Random(3)
    vectors = {k: [chance.choice([chance.gauss(0, 1), 0.25, -3.0]) for _ in range(8)] for k in range(60)}
    vectors |= {60: vectors[1], 61: vectors[1], 62: [1e4] * 8}
    odd = [(70, None, 0), (71, [None] * 8, 0), (72, [float("nan")] * 8, 0), (73, [float("inf")] + [0.0] * 7, 0), (74, [1.0] * 4, 0)]
    table = spark.createDataFrame([(k, v, 1) for k, v in vectors.items()] + odd, "vec_id long, vector array<double>, error int").repartition(3)
    books = learn_codebooks(table, entries=16)
    expected, entries = plain_codes(vectors, 16)
    assert books.entries.tolist() == entries
    found = {r["vec_id"]: (r["codes"], r["error"]) for r in encode_vectors(table, books).collect()}
    assert found == expected | {74: (None, None)}
    none = table.where("vec_id < 0")
    assert encode_vectors(none, learn_codebooks(none)).count() == 0


def test_exact_product():
    chance = np.random.default_rng(4)
    for bits in (5, 24, 29):
        a, b = (chance.integers(-1 << bits, 1 << bits, s) for s in ((7, 16), (16, 5)))
        assert exact_product(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, c)) for c in b.T] for r in a]


def plain_draw(docs: list[tuple], target: list[str | None], n_buckets: int = 10_000, least: int = 20):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        return [zlib.crc32(w.encode()) % n_buckets for w in words]

    s, t = ([0] * n_buckets for _ in range(2))
    for counts, texts in ((s, [d[1] for d in docs]), (t, target)):
        for b in itertools.chain(*map(buckets, texts)):
            counts[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + n_buckets) / ((a + 1) * (sum(t) + n_buckets)))) for a, b in zip(s, t)]
    found = {}
    for doc_id, text in docs:
        own = buckets(text)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        found[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    drawn = sorted((k for k, f in found.items() if f[0] >= least), key=lambda k: (-found[k][2], k))
    for rank, k in enumerate(drawn[:10 * len(drawn) // 100], 1):
        found[k][3] = rank
    return {k: tuple(f) for k, f in found.items()}


def test_draw(spark, data_dir):
    """All of a small table, read by the ready-made job."""
    root = f"{data_dir}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.benchmark_like_sample(spark, root).collect()}
    assert found == plain_draw(docs, target)


def test_draw_of_odd_rows(odd_docs, no_docs, rows):
    found = resample(odd_docs, odd_docs, percent=50).collect()
    assert len(found) == len(rows) + 4
    ranks = sorted(r["rank"] for r in found if r["rank"])
    assert ranks == list(range(1, len(ranks) + 1)) and all(r["n_features"] >= 20 for r in found if r["rank"])
    assert resample(no_docs, odd_docs).count() == 0
    assert resample(odd_docs, no_docs).where("rank is not null").count() > 0


def test_runs_of_words():
    """The same buckets, whether a feature is in the vocabulary's head or not."""
    words = b"a b a b c".split()
    runs = [b" ".join(words[k:k + n]) for n in (1, 2, 3, 4) for k in range(len(words) - n + 1)]
    expected = [zlib.crc32(r) % 97 for r in runs]
    assert Head({}, {}, 97).features(words, 4).tolist() == expected
    head = Head({b"a": zlib.crc32(b"a")}, {(b"a", b"b"): zlib.crc32(b"a b") % 97}, 97)
    assert head.features(words, 4).tolist() == expected
    assert head.features([], 4).tolist() == []


def test_code_columns(spark, data_dir):
    """The ready-made job's columns on a small table."""
    root = f"{data_dir}/sf0.001"
    table = {r["vec_id"]: r for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    expected, books = plain_codes({k: list(r["embedding"]) for k, r in table.items()})
    by_label = {}
    for k, (_, error) in expected.items():
        by_label[table[k]["label"]] = by_label.get(table[k]["label"], 0) + error
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    check = hashlib.sha256(text.encode()).hexdigest()
    found = {r["vec_id"]: tuple(r)[1:] for r in queries.compressed_vectors(spark, root).collect()}
    assert found == {k: ("".join(f"{c:02x}" for c in codes), error, by_label[table[k]["label"]], check)
                     for k, (codes, error) in expected.items()}


def test_fingerprint_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    texts = sorted(tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    prints = [plain_fingerprint(t) for _, t in texts]
    expected = {(k, f"{p:016x}", texts[g][0]) for (k, _), p, g in zip(texts, prints, plain_groups(prints))}
    assert {tuple(r) for r in queries.near_fingerprints(spark, root).collect()} == expected
