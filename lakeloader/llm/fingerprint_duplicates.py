"""Groups of documents whose SimHash fingerprints differ in few bits.

Each bit of a fingerprint is the majority among the hashes of the text's
shingles. Documents with the same fingerprint are one node. Two nodes within
d bits of each other agree on all bits of at least m - d of m blocks, so nodes
meet in groups that share the bits of such blocks. m grows with the number of
nodes, which keeps groups small at every size and misses no pair.

Inside a group, a table holds each node's distances to many reference
fingerprints. By the triangle inequality, two nodes can be no closer than the
largest difference between their rows of the table. Pairs that are too far
apart by that measure are discarded, and the others are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from lakeloader.llm.components import connected_components
from lakeloader.llm.frames import map_batches, saved, signed, texts, written
from lakeloader.llm.wordhash import mix
from lakeloader.session import ship_this_package

REFERENCES = mix(np.arange(1, 17, dtype=np.uint64))
# Average number of nodes in a group for which one more block is used.
GROUP_NODES = 256
# A larger group than this is dealt into parts, and each two parts meet in a
# group of their own.
PART_NODES = 2048
# Shingles that are hashed at once.
BLOCK_SHINGLES = 1 << 16

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, length: int = 4) -> int:
    """The SimHash of a text's ``length``-word shingles, repeats included: a
    bit is set if more than half of the shingles' XXH64 (seed 42) have it. A
    text with fewer words is one shingle; one without words gives 0."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    spaced = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - length + 1, 1)
    ends = ends[-n:]
    total = np.zeros(64, np.int64)
    for k in range(0, n, BLOCK_SHINGLES):
        places = zip(starts[k:min(k + BLOCK_SHINGLES, n)].tolist(), ends[k:k + BLOCK_SHINGLES].tolist())
        hashes = np.array([xxh64_intdigest(spaced[a:b], 42) for a, b in places], ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def _fingerprints(length: int):
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = np.array([fingerprint(t.as_py(), length) for t in batch["text"]], np.uint64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": signed(found)})
    return step


def block_masks(n_nodes: int, distance: int) -> list[int]:
    """Masks of which any two numbers within ``distance`` bits agree on one at
    least, as signed longs."""
    blocks = distance + 1
    while blocks < 64 and n_nodes >> 64 * (blocks - distance) // blocks > GROUP_NODES:
        blocks += 1
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(each, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(nodes: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs of nodes that link all within ``distance`` bits of each
    other in the same group. ``groups`` is sorted. Nodes that earlier pairs
    have joined need no further one, so there are fewer pairs than nodes."""
    table = np.bitwise_count(nodes[:, None] ^ REFERENCES).astype(np.int8).T.copy()
    root = np.arange(len(nodes))
    found: list[np.ndarray] = []
    a = np.arange(len(nodes))
    for step in range(1, len(nodes)):
        a = a[:np.searchsorted(a, len(nodes) - step)]
        a = a[groups[a] == groups[a + step]]
        if not len(a):
            break
        x = a[root[a] != root[a + step]]
        for distances in table:
            x = x[np.abs(distances[x] - distances[x + step]) <= distance]
        x = x[np.bitwise_count(nodes[x] ^ nodes[x + step]) <= distance]
        y = x + step
        while len(x):
            high, first = np.unique(np.maximum(root[x], root[y]), return_index=True)
            root[high] = np.minimum(root[x], root[y])[first]
            found.append(np.stack([x[first], y[first]]))
            while (root[root] != root).any():
                root = root[root]
            apart = root[x] != root[y]
            x, y = x[apart], y[apart]
    return tuple(np.concatenate(found, axis=1)) if found else (a[:0], a[:0])


def _links(distance: int):
    """Links within the groups of a task, whose rows are sorted by group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, groups = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            nodes = np.concatenate([nodes, batch["node"].to_numpy().view(np.uint64)])
            groups = np.concatenate([groups, batch["group"].to_numpy()])
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            yield links(nodes[:whole], groups[:whole])
            nodes, groups = nodes[whole:], groups[whole:]
        yield links(nodes, groups)

    def links(nodes: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
        a, b = near_pairs(nodes, groups, distance)
        return pa.record_batch({"a": signed(nodes[a]), "b": signed(nodes[b])})

    return run


def near_fingerprints(nodes: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that join all nodes within ``distance`` bits of each other,
    for a table of distinct 64-bit numbers ``node``.

    A group is never one task's whole work: beyond ``PART_NODES`` nodes it is
    dealt into parts, and a task holds two of them. The comparisons in a group
    of nearly equal fingerprints grow with the square of their number; what is
    shuffled grows by one copy for each part.
    """
    ship_this_package(nodes.sparkSession)
    masks = block_masks(nodes.count(), distance)
    kept = F.array(*[F.lit(m).bitwiseAND(F.col("node")) for m in masks])
    keys = nodes.select("node", F.posexplode(kept).alias("mask", "bits"))
    sizes = written(keys.groupBy("mask", "bits").agg(F.count("*").alias("size")).where(F.col("size") > PART_NODES), "large-groups")
    parts = F.ceil(F.coalesce("size", F.lit(1)) / PART_NODES).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = keys.join(sizes, ["mask", "bits"], "left").withColumn("parts", parts).withColumn("own", own)
    met = dealt.select("node", "mask", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    groups = met.select(
        F.xxhash64("mask", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "node")
    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(_links(distance), "a long, b long")


def fingerprint_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 4, distance: int = 4
) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits. ``component_id`` is the smallest doc_id that links lead
    to, the document's own included. Null texts and texts without words have
    fingerprint 0, and are linked like any others. Rows that repeat an id stay
    separate rows. A row without an id gets its group's smallest id, or null
    if none has one. An empty table gives an empty result. Other columns are
    ignored.
    """
    found = saved(map_batches(texts(docs, id_col, text_col), _fingerprints(length), "doc_id long, fingerprint long"))
    nodes = written(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    joined = connected_components(near_fingerprints(nodes.select(F.col("fingerprint").alias("node")), distance))
    labelled = written(
        nodes.join(joined, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")), "fingerprint-groups")
    least = written(labelled.groupBy("component").agg(F.min("least").alias("component_id")), "fingerprint-group-ids")
    by_fingerprint = written(labelled.join(least, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return found.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")
