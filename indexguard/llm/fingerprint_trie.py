"""Near copies by SimHash, with a binary trie joined with itself.

Each text has one 64-bit fingerprint, the majority of its shingles' hashes bit by bit. The
distinct fingerprints form a binary trie. Its nodes are visited in pairs: two nodes go on to
their children with the number of bits in which their paths differ, and a pair ends as soon as
that exceeds the radius.

Near the root the pairs of nodes are rows of a table, a few bits at a time, until the leaves
below a pair fit one task. The tasks walk the rest of the trie. A pair of subtrees yields no
more links than it has leaves, however many of them are near one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexguard.llm.near_copies import connected_groups

BITS = 64
SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 2
STEP = 6  # bits by which pairs of nodes descend in each round of Spark
LEAVES = 200_000  # below a pair of nodes that one task walks
COUNTED_TOGETHER = 100_000  # hashes of a text whose bits are counted at once
PAIRS_TOGETHER = 1_000_000  # pairs of nodes that a task holds on one level


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number. A bit is set where more than half
    of the shingles' hashes have it. A-Z count as a-z; a text of fewer words has one shingle of
    all its words, one without words has the fingerprint 0."""
    words = text.lower().split()  # of bytes: both know ASCII only
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(min(width, len(words)))), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), "<u8")
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), COUNTED_TOGETHER):
        bits = np.unpackbits(hashes[k : k + COUNTED_TOGETHER, None].view(np.uint8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a null text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_py(), width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text).mapInArrow(run, "doc_id long, fingerprint long")


def prefix(depth: int) -> Column:
    """The first bits of a fingerprint, which name its trie node at that depth."""
    return F.shiftrightunsigned("fingerprint", BITS - depth)


def pairs_of_nodes(leaves: DataFrame, radius: int, most: int) -> list[tuple[int, DataFrame]]:
    """Pairs of trie nodes (``a``, ``b``) whose paths differ in at most ``radius`` bits, each pair
    with at most ``most`` leaves, by depth. Every two fingerprints within the radius lie below
    exactly one pair."""
    masks = [sum(1 << bit for bit in bits) for count in range(radius + 1) for bits in combinations(range(STEP), count)]
    found = []
    parents, depth = None, 0
    while parents is None or (depth < BITS and not parents.isEmpty()):
        step = min(STEP, BITS - depth)
        depth += step
        nodes = leaves.groupBy(prefix(depth).alias("node")).agg(F.count("*").alias("leaves")).checkpoint()
        children = nodes.select(F.col("node").alias("a"), F.col("leaves").alias("a_leaves"), F.shiftrightunsigned("node", step).alias("above"))
        if parents is None:
            children = children.withColumn("other", F.col("above"))
        else:
            children = children.join(parents.select(F.col("a").alias("above"), F.col("b").alias("other")), "above")
        own = F.col("a").bitwiseAND((1 << step) - 1)
        partner = F.shiftleft("other", step).bitwiseOR(own.bitwiseXOR(F.col("mask")))
        paired = (
            children.select("*", F.explode(F.array(*[F.lit(m).cast("long") for m in masks if m < 1 << step])).alias("mask"))
            .select("a", "a_leaves", partner.alias("b"))
            .where((F.col("a") <= F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
        )
        pairs = paired.join(nodes.select(F.col("node").alias("b"), F.col("leaves").alias("b_leaves")), "b").checkpoint()
        small = (F.col("a_leaves") + F.col("b_leaves") <= most) | F.lit(depth == BITS)
        found.append((depth, pairs.where(small).select("a", "b")))
        parents = pairs.where(~small).select("a", "b")
    return found


def near_pairs(leaves: np.ndarray, start: int, depth: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of leaves within the radius of each other, from walking pairs of nodes below
    ``depth``. The leaves are sorted, so that a trie node is a range of them. The first node ends at
    ``start``, where the second begins; at 0 they are the same node."""
    first = (0, start, start, len(leaves)) if start else (0, len(leaves), 0, len(leaves))
    waiting = [(depth, np.array(first, np.int64)[:, None])]
    ones = {}
    while waiting:
        depth, nodes = waiting.pop()
        if nodes.shape[1] > PAIRS_TOGETHER:
            waiting += [(depth, half) for half in np.array_split(nodes, 2, axis=1)]
            continue
        a, a_end, b, b_end = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        one, other = a[single], b[single]
        near = (np.bitwise_count(leaves[one] ^ leaves[other]) <= radius) & (one != other)
        yield one[near], other[near]
        a, a_end, b, b_end = nodes = nodes[:, ~single]
        if depth == BITS or not nodes.size:
            continue
        if depth not in ones:
            bit = (leaves >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate(([0], np.cumsum(bit.astype(np.int64))))
        sums = ones[depth]
        a_half, b_half = a_end - (sums[a_end] - sums[a]), b_end - (sums[b_end] - sums[b])
        apart = a != b
        children = np.concatenate([
            (a, a_half, b, b_half), (a_half, a_end, b_half, b_end), (a, a_half, b_half, b_end),
            np.array((a_half, a_end, b, b_half))[:, apart],
        ], axis=1)
        children = children[:, (children[0] < children[1]) & (children[2] < children[3])]
        shift = np.uint64(BITS - 1 - depth)
        differing = np.bitwise_count((leaves[children[0]] ^ leaves[children[2]]) >> shift)
        waiting.append((depth + 1, children[:, differing <= radius]))


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels in which the given places share the least one. A label is the place of one that has it."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def links(leaves: DataFrame, radius: int = RADIUS, most: int = LEAVES) -> DataFrame:
    """Links (``a``, ``b``) between the ``first_id`` of fingerprints, through which all those within
    the radius of one another are connected."""

    def run(group: pa.Table) -> pa.Table:
        depth, a, b = (group.column(name)[0].as_py() for name in ("depth", "a", "b"))
        prints, ids = (group.column(name).to_numpy() for name in ("fingerprint", "first_id"))
        order = np.argsort(prints.view(np.uint64))
        prints, ids = prints.view(np.uint64)[order], ids[order]
        start = 0 if a == b else int(np.searchsorted(prints >> np.uint64(BITS - depth), np.uint64(b)))
        labels = np.arange(len(prints))
        for one, other in near_pairs(prints, start, depth, radius):
            labels = joined(labels, one, other)
        linked = labels != np.arange(len(prints))
        return pa.table({"a": ids[linked], "b": ids[labels[linked]]})

    placed = None
    for depth, pairs in pairs_of_nodes(leaves, radius, most):
        nodes = pairs.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("node"), "a", "b")
        own = leaves.withColumn("node", prefix(depth)).join(nodes, "node").select(
            F.lit(depth).alias("depth"), "a", "b", "fingerprint", "first_id"
        )
        placed = own if placed is None else placed.unionByName(own)
    return placed.groupBy("depth", "a", "b").applyInArrow(run, "a long, b long").distinct()


def fingerprint_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the least id that is reached over fingerprints within the radius.

    Null and empty texts have the fingerprint 0 and are linked like others. Rows may repeat, and
    rows may share an id. A row without an id links none and has the component of its
    fingerprint, which is null if no other row has that. An empty table gives no rows. A
    text is read whole; a very long one takes memory of several times its size.
    """
    printed = fingerprints(docs, id_column, text_column, width).checkpoint()
    leaves = printed.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_groups(links(leaves, radius)).withColumnRenamed("node", "first_id")
    placed = leaves.join(groups, "first_id", "left").select("fingerprint", F.coalesce("group", "first_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return printed.join(placed, "fingerprint", "left").select("doc_id", digits.alias("fingerprint"), "component_id")
