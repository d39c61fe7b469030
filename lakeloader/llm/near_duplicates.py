"""Groups of nearly equal documents, found with HyperMinHash sketches.

A document is its set of distinct five-word shingles, with A-Z in lower
case. Its sketch has 128 buckets. Each bucket ranks all shingles by its own
permutation and stores the smallest value only as a count of leading zeros
and ten mantissa bits: 16 bits a bucket. Documents that agree on four
neighbouring buckets are compared: first by the share of equal buckets, less
those that agree by accident, then on their full shingle sets. Only the last
decides a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from lakeloader.llm.components import connected_components
from lakeloader.llm.frames import list_column, map_batches, saved, signed, texts
from lakeloader.llm.wordhash import mix, shingle_sets
from lakeloader.session import ship_this_package

BUCKETS = 128
BAND = 4
MANTISSA_BITS = 10
# Groups of up to so many nodes are compared by a join, larger ones in blocks.
SMALL_GROUP = 32
# What one side of a block has of a large group: about so many nodes, and so
# many shingles in all.
BLOCK_NODES, BLOCK_SHINGLES = 1024, 1_000_000

_SEEDS = mix(np.arange(1, 2 * BUCKETS + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _SEEDS[:BUCKETS] | np.uint64(1), _SEEDS[BUCKETS:]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 128 registers of a shingle set, as unsigned 16-bit numbers."""
    least = np.full(BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 512):
        np.minimum(least, (shingles[k:k + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    # 53 bits are exact as a float, whose exponent gives the leading zeros.
    zeros = (53 - np.frexp((least >> np.uint64(11)).astype(np.float64))[1]).astype(np.uint64)
    mantissa = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, corrected for collisions.

    The smallest values of two unrelated sets of n and m shingles share a
    register with probability n m / (n + m)^2 times the mean width of a
    mantissa step, which is 1 / (2 ln 2) of its largest width.
    """
    equal = (a == b).mean(axis=1)
    by_accident = size_a * size_b / (size_a + size_b) ** 2 / (2 * np.log(2)) / (1 << MANTISSA_BITS)
    return (equal - by_accident) / (1 - by_accident)


def _sketch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes, sums, folds, rows = [], [], [], []
    for s in shingle_sets(batch["text"], 5):
        sizes.append(len(s))
        sums.append(s.sum(dtype=np.uint64))
        folds.append(np.bitwise_xor.reduce(mix(s)) if len(s) else np.uint64(0))
        rows.append(registers(s).view(np.uint64) if len(s) else s)
    yield pa.record_batch({
        "doc_id": batch["doc_id"],
        "n_shingles": pa.array(sizes, pa.int64()),
        "set_sum": signed(np.array(sums, np.uint64)),
        "set_fold": signed(np.array(folds, np.uint64)),
        "sketch": list_column([signed(r) for r in rows], pa.int64()),
    })


def _shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sets = [signed(s) for s in shingle_sets(batch["text"], 5)]
    yield pa.record_batch({"node": batch["doc_id"], "shingles": list_column(sets, pa.int64())})


def _likely(least: float):
    """Keeps pairs whose estimated similarity reaches ``least``."""
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        (a, size_a), (b, size_b) = ((_registers(batch[f"sketch_{x}"]), batch[f"size_{x}"].to_numpy()) for x in "ab")
        near = estimated_similarity(a, b, size_a.astype(float), size_b.astype(float)) >= least
        yield batch.select(["a", "b"]).filter(pa.array(near))
    return step


def _registers(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of registers per sketch."""
    if isinstance(sketches, pa.ChunkedArray):
        sketches = sketches.combine_chunks()
    return sketches.flatten().to_numpy(zero_copy_only=False).view(np.uint16).reshape(-1, BUCKETS)


def _links_in_block(least: float, percent: int):
    """Links between centres and other nodes of a block that lie in different
    components, by their estimated and then their exact similarity. Only the
    first band that two nodes share compares them, and components that one
    link has joined need no second one."""
    def step(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        node, label, centre = block["node"].to_numpy(), block["label"].to_numpy().copy(), block["centre"].to_numpy()
        size = pc.list_value_length(block["shingles"]).to_numpy().astype(np.int64)
        start = np.cumsum(size) - size
        values, codes = np.unique(pc.list_flatten(block["shingles"]).to_numpy(), return_inverse=True)
        own = np.zeros(len(values), bool)
        sketch, place = _registers(block["sketch"]), block["pos"][0].as_py()
        bands, others = sketch.view(np.uint64), np.flatnonzero(~centre)
        links = []
        for k in np.flatnonzero(centre):
            to = others[label[others] != label[k]]
            to = to[~(bands[to, :place] == bands[k, :place]).any(axis=1)]
            to = to[estimated_similarity(sketch[to], sketch[k], size[to].astype(float), float(size[k])) >= least]
            if not len(to):
                continue
            first = np.cumsum(size[to]) - size[to]
            at = np.repeat(start[to] - first, size[to]) + np.arange(size[to].sum())
            mine = codes[start[k]:start[k] + size[k]]
            own[mine] = True
            shared = np.add.reduceat(own[codes[at]].astype(np.int64), first)
            own[mine] = False
            to = to[100 * shared >= percent * (size[to] + size[k] - shared)]
            joined, one_each = np.unique(label[to], return_index=True)
            links += [(node[k], node[j]) for j in to[one_each]]
            label[np.isin(label, joined)] = label[k]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})
    return step


def _links_in_blocks(groups: DataFrame, nodes: DataFrame, sets: DataFrame, least: float, percent: int) -> DataFrame:
    """Links (a, b) that join the components of large groups.

    A group is dealt into parts of bounded size, and each two parts meet in a
    block of their own. So a task holds two parts at most, however large the
    group, and pairs that are compared never become rows.
    """
    ship_this_package(groups.sparkSession)
    parts = F.greatest(F.ceil(F.col("size") / BLOCK_NODES), F.ceil(F.col("weight") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    cell = lambda row, column, centre: F.struct(row.alias("row"), column.alias("column"), F.lit(centre).alias("centre"))
    each = F.sequence(F.lit(0), parts - 1)
    cells = F.concat(
        F.transform(each, lambda k: cell(k, own, False)),
        F.when(F.col("label") != F.col("main"), F.transform(each, lambda k: cell(own, k, True))).otherwise(F.array()))
    dealt = groups.join(nodes.select("node", "sketch").join(sets, "node"), "node").select(
        "band", "pos", "node", "label", "sketch", "shingles", F.inline(cells))
    return dealt.groupBy("band", "row", "column").applyInArrow(_links_in_block(least, percent), "a long, b long")


def _linked(likely: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    full = likely.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return full.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when they share at least ``percent`` of their joint
    shingles. ``component_id`` is the smallest doc_id that links lead to, and
    the document of that id is kept. A text of fewer than five words has its
    whole word sequence as its only shingle. A null text, or one without
    words, is linked with nothing and kept, and so is a row without an id,
    whose component_id is null. Rows that repeat an id count as one document.
    An empty table gives an empty result. Other columns are ignored.

    Equal sets are merged into one node before any comparison, so exact
    copies cost nothing further. In each group of equal bands all nodes are
    first compared with the most central one, which shares most bands with
    others. That joins most of a group. Nodes outside the group's largest
    component are then compared with all nodes of other components, so no
    link between components is left out.
    """
    rows = texts(docs, id_col, text_col)
    sketches = saved(map_batches(
        rows, _sketch, "doc_id long, n_shingles long, set_sum long, set_fold long, sketch array<long>"))
    same_set = ["n_shingles", "set_sum", "set_fold"]
    classes = saved(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set).agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")))
    # Repeated ids can give one node several sets; any of them stands for it.
    nodes = classes.dropDuplicates(["node"])
    members = nodes.select("node", "n_shingles", F.posexplode("sketch")).select(F.xxhash64("pos", "col").alias("band"), "pos", "node", "n_shingles")
    groups = members.groupBy("band").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("weight")).where("size > 1")
    shared = saved(members.join(groups, "band"))
    central = shared.groupBy("node").agg(F.sum("size").alias("reach"))
    shared_by = shared.join(central, "node").groupBy("band").agg(
        F.max_by("node", F.struct("reach", -F.col("node"))).alias("one"))
    involved = shared.select(F.col("node").alias("doc_id")).distinct()
    sets = saved(map_batches(
        rows.join(involved, "doc_id", "left_semi"), _shingles, "node long, shingles array<long>"
    ).dropDuplicates(["node"]))

    # Five standard errors of the estimate below the threshold: 128 buckets
    # miss a pair at the threshold about once in three million.
    least = percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / BUCKETS) ** 0.5
    side = lambda name: nodes.select(
        F.col("node").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    likely = lambda pairs: map_batches(
        pairs.distinct().join(side("a"), "a").join(side("b"), "b"), _likely(least), "a long, b long")
    pair = [F.least("one", "node").alias("a"), F.greatest("one", "node").alias("b")]

    with_centre = shared.join(shared_by, "band").where("node <> one").select(*pair)
    found = saved(connected_components(_linked(likely(with_centre), sets, percent)))

    labelled = shared.join(found, "node", "left").select(
        "band", "pos", "node", "size", "weight", F.coalesce("component", "node").alias("label"))
    largest = labelled.groupBy("band", "label").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("n")).where("n > 1")
    split = saved(labelled.join(largest.select("band", "main"), "band"))
    small, large = split.where(F.col("size") <= SMALL_GROUP), split.where(F.col("size") > SMALL_GROUP)
    outside = small.where("label <> main").select("band", F.col("node").alias("one"), F.col("label").alias("label_one"))
    links = _linked(likely(small.join(outside, "band").where("label <> label_one").select(*pair)), sets, percent).union(
        _links_in_blocks(large, nodes, sets, least, percent))
    known = found.select(F.col("component").alias("a"), F.col("node").alias("b"))
    found = saved(connected_components(known.union(links)))

    by_set = classes.join(found, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component_id"))
    return sketches.join(by_set, same_set, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id")))
