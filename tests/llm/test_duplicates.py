"""Exact copies, near copies and repeated passages against plain versions."""

import random
import re
from collections import defaultdict

import numpy as np

from lakeloader.llm import near_duplicates as near
from lakeloader.llm.components import connected_components
from lakeloader.llm.exact_duplicates import exact_duplicates
from lakeloader.llm.near_duplicates import estimated_similarity, near_duplicates, registers
from lakeloader.llm.repeated_passages import remove_repeated_passages
from lakeloader.llm.wordhash import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df) -> dict:
    return {r["doc_id"]: r.asDict() for r in df.collect()}


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    found = by_id(exact_duplicates(docs))
    assert len(found) == len(rows)
    for r in rows:
        own = groups[r[1] or ""]
        assert (found[r[0]]["keep_id"], found[r[0]]["group_size"]) == (max(own), len(own))
        assert found[r[0]]["kept"] == (r[0] == max(own))
        assert found[r[0]]["language"] == "x"


def test_exact_copies_of_repeated_and_unnamed_rows(odd_docs, rows, no_docs):
    found = exact_duplicates(odd_docs).collect()
    assert len(found) == len(rows) + 4
    assert sum(r["kept"] for r in found) == len({r[1] or "" for r in rows})
    assert exact_duplicates(no_docs).count() == 0


def near_groups(sets: dict) -> dict:
    """Smallest id of each document's group, from all pairs."""
    group = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    before = None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_copies(docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = near_groups(sets)
    found = by_id(near_duplicates(docs))
    assert {k: (len(s), group[k], group[k] == k) for k, s in sets.items()} == {
        k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in found.items()}


def test_large_group_of_near_copies_in_several_blocks(spark, monkeypatch):
    """Variants of one text, most of them just too far apart for a link, so
    that the group has many components and no text is near all others."""
    monkeypatch.setattr(near, "SMALL_GROUP", 4)
    monkeypatch.setattr(near, "BLOCK_NODES", 20)
    chance = random.Random(3)
    base = [f"w{k}" for k in range(200)]
    rows = []
    for k in range(150):
        own = list(base)
        for at in chance.sample(range(200), chance.choice([2, 4, 6, 8])):
            own[at] = f"x{chance.randrange(3)}"
        rows.append((k, " ".join(own)))
    group = near_groups({k: shingles(t) for k, t in rows})
    assert 5 < len(set(group.values())) < 145
    found = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: r["component_id"] for k, r in found.items()} == group


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    unnamed = [r for r in near_duplicates(odd_docs).collect() if r["doc_id"] is None]
    assert [(r["component_id"], r["kept"]) for r in unnamed] == [(None, True)] * 2
    assert near_duplicates(no_docs).count() == 0


def test_similarity_estimate():
    numbers = mix(np.arange(1, 4001, dtype=np.uint64))
    a, b = numbers[:3000], numbers[1000:]
    estimate = estimated_similarity(registers(a)[None], registers(b)[None], np.array([3000.0]), np.array([3000.0]))
    assert abs(estimate[0] - 0.5) < 0.2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 51), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, 50: 50, 51: 50}


def test_repeated_passages(docs, rows):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first = {}
    for k, own in words.items():
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i:i + 50]), k)
    found = by_id(remove_repeated_passages(docs))
    removed = 0
    for k, own in words.items():
        gone = {i + j for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < k for j in range(50)}
        removed += len(gone)
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (found[k]["n_words"], found[k]["n_removed"], found[k]["kept_text"]) == (len(own), len(gone), kept)
    assert removed > 100


def test_repeated_passages_of_odd_rows(odd_docs, rows, no_docs):
    found = remove_repeated_passages(odd_docs).collect()
    assert len(found) == len(rows) + 4
    assert all(r["n_removed"] == 0 for r in found if r["doc_id"] in (None, 0))
    assert remove_repeated_passages(no_docs).count() == 0
