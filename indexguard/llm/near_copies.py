"""Near duplicates by order MinHash with aligned verification.

A text is its sequence of five-word shingles, in which each further occurrence of a shingle counts
as another one. Each sketch takes the few shingles
with the smallest hashes and keeps them in the order of the text, so that texts agree on it
the more likely the closer they are by edits. Texts that share a sketch are compared by
banded alignment of their shingle sequences.

Equal texts are one to begin with. Texts that share a sketch are compared in blocks of
bounded size, and texts that are already linked are not compared again, which leaves at most
one link per text. A sketch whose texts outgrow a block is dealt into several, which are
partly joined through one another. All its texts are also compared with the one that has most
links, as copies are often near their original only.

Of those that still stand apart, similar ones share one of their rarest shingles, since they differ
in too few to avoid it. Only texts that share one with another group then meet all such texts of the
sketch, in blocks spread over the tasks. A passage that many texts hold is not rare and costs nothing here.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
ORDERED = 3  # shingles in a sketch
BLOCK = 64
PART = 256  # texts in each half of a block, where all texts of a sketch meet
SENT_TO_ALL = 200_000  # texts that are picked out by a list sent to all executors, not by a shuffle of every text
RANKED = 500_000  # shingles whose frequency is known to all tasks
COUNTED_TOGETHER = 8_000_000  # cells of a table of texts and shingles that a task holds at once
# Hashes that a task holds at once for one text, so that a very long one takes its seeds one by one.
HASHED_TOGETHER = 1_000_000

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(words: np.ndarray) -> np.ndarray:
    """The shingles of a text's word hashes in the order of the text. Further occurrences of a shingle
    have hashes of their own. A text of fewer words has one shingle of all its words."""
    words = words.view(np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    rolled = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        rolled = mix(rolled * ODD + words[k : len(words) - width + 1 + k])
    order = np.argsort(rolled, kind="stable")
    ordered = rolled[order]
    firsts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    occurrence = np.arange(len(order)) - np.repeat(firsts, np.diff(np.append(firsts, len(order))))
    again = occurrence > 0
    rolled[order[again]] = mix(ordered[again] + occurrence[again].astype(np.uint64) * ODD)
    return rolled


def sketch_keys(found: np.ndarray, sketches: int) -> np.ndarray:
    """Order MinHash: for each seed, the hash of the smallest shingles in text order."""
    keys = mix(np.arange(1, sketches + 1, dtype=np.uint64) * ODD)
    count = min(ORDERED, len(found))
    together = max(1, HASHED_TOGETHER // len(found))
    for k in range(0, sketches, together):
        hashed = mix(found ^ keys[k : k + together, None])
        smallest = np.sort(np.argpartition(hashed, count - 1)[:, :count])
        for s in found[smallest].T:
            keys[k : k + together] = mix(keys[k : k + together] * ODD + s)
    return keys.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that a banded alignment pairs, as a share of all; 0 where it is
    surely below ``least``. The band is as wide as any alignment of that similarity needs."""
    size = len(a) + len(b)
    needed = least * size / (1 + least)
    if min(len(a), len(b)) < needed:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(at_a - at_b) <= size - 2 * needed
    at_b = at_b[inside][np.argsort(at_a[inside])]
    if len(at_b) < needed:
        return 0.0
    pairs = len(at_b)
    if np.any(at_b[1:] < at_b[:-1]):
        tails: list[int] = []
        for x in at_b.tolist():
            k = bisect_left(tails, x)
            tails[k : k + 1] = [x]
        pairs = len(tails)
    return pairs / (size - pairs)


def shared_counts(texts: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two texts share."""
    _, column, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    several = times > 1
    owner = np.repeat(np.arange(len(texts)), [len(own) for own in texts])[several[column]]
    column = (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(texts), len(texts)), np.float32)
    width = max(1, COUNTED_TOGETHER // len(texts))
    for first in range(0, np.count_nonzero(several), width):
        start, end = np.searchsorted(column, (first, first + width))
        held = np.zeros((len(texts), min(width, column[end - 1] + 1 - first)), np.float32)
        held[owner[start:end], column[start:end] - first] = 1
        counts += held @ held.T
    return counts


def link_block(members: list[tuple[int, int, np.ndarray]], least: float) -> Iterator[tuple[int, int]]:
    """Links that join every pair of similar members (node, group, shingles), directly or
    through others. Members of the same group are joined already."""
    if len(members) < 2:
        return
    firsts: dict[int, int] = {}
    root = [firsts.setdefault(group, k) for k, (_, group, _) in enumerate(members)]

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    counts = shared_counts([own for _, _, own in members])
    sizes = np.array([len(own) for _, _, own in members])
    for i, (a, _, own) in enumerate(members):
        enough = counts[i, :i] >= least * (sizes[i] + sizes[:i]) / (1 + least)
        for j in np.flatnonzero(enough).tolist():
            if find(i) != find(j) and aligned_similarity(own, members[j][2], least) >= least:
                yield members[j][0], a
                root[find(i)] = find(j)


def link_hub(members: list[tuple[int, int, np.ndarray]], least: float) -> Iterator[tuple[int, int]]:
    """Links between a hub and the members (node, hub, shingles) that are similar to it."""
    hub = next((own for node, group, own in members if node == group), None)
    for node, group, own in members:
        if node != group and aligned_similarity(own, hub, least) >= least:
            yield group, node


def word_hashes(text: str) -> Column:
    return F.transform(F.filter(F.split(text, " "), lambda w: w != ""), lambda w: F.xxhash64(w))


def sketched_texts(rows: DataFrame, sketches: int) -> DataFrame:
    """The sketches of every row (``doc_id``, ``node``, ``text``) that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [sketch_keys(shingles(own.values.to_numpy()), sketches) for own in batch.column(2)]
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * sketches, flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=["doc_id", "node", "keys"])

    worded = rows.select("doc_id", "node", word_hashes("text").alias("words"))
    return worded.mapInArrow(run, "doc_id long, node long, keys array<long>")


def link_blocks(rows: DataFrame, blocks: DataFrame, least: float, link: Callable = link_block) -> DataFrame:
    """Links (``a``, ``b``) between similar texts of the same block. ``blocks`` has a row for
    each text in a block: ``block``, ``member`` (node, doc_id) and ``group``, which texts that
    are linked already share, or the hub that ``link_hub`` compares them with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        gathered: list[tuple[int, int, np.ndarray]] = []
        last = None
        for batch in batches:
            numbers = (batch.column(k).to_pylist() for k in range(3))
            for block, node, group, own in zip(*numbers, batch.column(3), strict=True):
                if block != last:
                    found += link(gathered, least)
                    gathered, last = [], block
                gathered.append((node, group, shingles(own.values.to_numpy())))
        found += link(gathered, least)
        a, b = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    members = blocks.select("block", "group", F.col("member.node").alias("member_node"), F.col("member.doc_id").alias("member_id"))
    own = (F.col("node") == F.col("member_node")) & F.col("doc_id").eqNullSafe(F.col("member_id"))
    texts = rows.join(members, own).select("block", "node", "group", "text")
    together = texts.repartition("block").sortWithinPartitions("block", "node")
    return together.select("block", "node", "group", word_hashes("text").alias("words")).mapInArrow(run, "a long, b long").distinct()


def sketch_members(sketched: DataFrame) -> DataFrame:
    """The distinct texts (``member``) of each sketch (``key``) that several share, and how many (``texts``)."""
    distinct = sketched.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    keys = distinct.select(F.struct("node", "doc_id").alias("member"), F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    return keys.join(shared, "key")


def parts(texts: str, size: int) -> Column:
    """The number of parts, a power of two, that hold a sketch's texts with at most about a size in each."""
    return F.greatest(F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.col(texts), F.lit(1)) / size))), F.lit(1.0)).cast("long")


def dealt(texts: str, size: int) -> Column:
    """The number of a member's part. It depends on the text alone, so that texts which share several
    sketches meet in the same company and are linked once."""
    return F.pmod(F.xxhash64("member.node"), parts(texts, size))


def dealt_blocks(members: DataFrame) -> DataFrame:
    """Each text of a sketch in one block."""
    return (
        members.select("key", dealt("texts", BLOCK).alias("part"), "member")
        .repartition("key", "part")
        .groupBy("key", "part")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .distinct()  # most pairs meet in many sketches
        .select(F.xxhash64("members").alias("block"), F.explode("members").alias("member"))
        .withColumn("group", F.col("member.node"))
    )


def split_sketches(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of those sketches whose texts are not all in one group, each with its
    ``group``, the largest group of the sketch (``main``) and the numbers of texts in that
    (``main_texts``) and outside (``other_texts``)."""
    linked = groups.select(F.col("node").alias("linked"), "group")
    placed = crowded.join(linked, F.col("member.node") == F.col("linked"), "left").select(
        "key", "member", F.coalesce("group", "member.node").alias("group")
    )
    sizes = placed.groupBy("key", "group").agg(F.count("*").alias("own"))
    split = sizes.groupBy("key").agg(
        F.max_by("group", F.struct("own", "group")).alias("main"), F.max("own").alias("main_texts"),
        (F.sum("own") - F.max("own")).alias("other_texts"),
    )
    return placed.join(split.where("other_texts > 0"), "key")


def blocks_with_hubs(crowded: DataFrame, links: DataFrame) -> DataFrame:
    """The texts of crowded sketches in blocks, each with the sketch's hub, the text with most links. Sketches
    of the same copies mostly have the same hub, which then meets each text once."""
    ends = links.select(F.explode(F.array("a", "b")).alias("end")).groupBy("end").agg(F.count("*").alias("links"))
    hubs = (
        crowded.join(ends, F.col("member.node") == F.col("end"), "left")
        .groupBy("key")
        .agg(F.max_by("member", F.struct(F.coalesce("links", F.lit(0)), "member")).alias("hub"))
    )
    met = crowded.join(hubs, "key").select("hub", dealt("texts", BLOCK).alias("part"), "member")
    both = met.select("hub", "part", F.explode(F.array("member", "hub")).alias("member")).distinct()
    return both.select(F.xxhash64("hub.node", "part").alias("block"), "member", F.col("hub.node").alias("group"))


def blocks_of_all_pairs(split: DataFrame) -> DataFrame:
    """Blocks in which every two texts of a sketch meet that are not both in its largest group."""
    others = parts("other_texts", PART)
    every = others + parts("main_texts", PART)
    in_main = F.col("group") == F.col("main")
    part = F.when(in_main, others + dealt("main_texts", PART)).otherwise(dealt("other_texts", PART))
    partners = F.sequence(F.lit(0).cast("long"), F.when(in_main, others).otherwise(every) - 1)
    return split.select("key", "member", "group", part.alias("part"), F.explode(partners).alias("partner")).select(
        F.xxhash64("key", F.least("part", "partner"), F.greatest("part", "partner")).alias("block"), "member", "group"
    )


def texts_near_other_groups(texts: DataFrame, least: float) -> DataFrame:
    """The texts (``node``) of ``texts`` (``node``, ``group``, ``text``) that share one of their rarest
    shingles with a text of another group. No others can be similar across groups.

    Rarity orders shingles by how many of the texts hold them, as far as they are among the ``RANKED`` most
    frequent, which are sent to all tasks. Any common order gives a right result; this one keeps
    frequent shingles out of it.
    """

    def split_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shingles(words.values.to_numpy()).view(np.int64) for words in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own) if own else [], pa.int64())], names=["shingle"])

    worded = texts.select("node", "group", word_hashes("text").alias("words"))
    counts = worded.select("words").mapInArrow(split_up, "shingle long").groupBy("shingle").agg(F.count("*").alias("times"))
    ranked = counts.where("times > 1").orderBy(F.desc("times"), "shingle").limit(RANKED).orderBy("shingle").toArrow()
    known, times = (np.append(ranked.column(k).to_numpy(), 0) for k in range(2))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in batch.column(2):
                own = shingles(words.values.to_numpy()).view(np.int64)
                place = np.searchsorted(known[:-1], own)
                held = np.where(known[place] == own, times[place], 0)
                found.append(own[np.lexsort((own, held))][: int((1 - least) * len(own) + 1e-6) + 1])
            sizes = [len(own) for own in found]
            columns = [np.repeat(batch.column(k).to_numpy(), sizes) for k in range(2)]
            rare = np.concatenate(found) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(rare)], names=["node", "group", "shingle"])

    rare = worded.mapInArrow(rarest, "node long, group long, shingle long")
    several = rare.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    return rare.join(several, "shingle", "left_semi").select("node").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """The least node that each linked node (``node``) reaches, as ``group``.

    Each round, every node takes the least label among its neighbours' and then the label of
    that label, which halves the length of chains. It ends when a round changes nothing; the
    driver sees only the count of changes. A node with many links is one of many rows in
    partial minima, never a list.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    ).checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("near")).alias("group")).checkpoint()
    while True:
        near = labels.select(F.col("node").alias("near"), F.col("group").alias("near_group"))
        least = both.join(near, "near").groupBy("node").agg(F.min("near_group").alias("least"))
        stepped = labels.join(least, "node").select("node", "group", F.least("group", "least").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("group").alias("further"))
        moved = stepped.join(jump, "next", "left").select(
            "node", F.least("next", "further").alias("group"), (F.least("next", "further") < F.col("group")).alias("changed")
        ).checkpoint()
        labels = moved.select("node", "group")
        if moved.where("changed").isEmpty():
            return labels


def normalised(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` with single spaces and ``node``, its hash, of documents with words."""
    text = F.trim(F.regexp_replace("text", r"\s+", " "))
    return docs.select("doc_id", text.alias("text")).select("doc_id", F.xxhash64("text").alias("node"), "text")


def texts_of(members: DataFrame, docs: DataFrame) -> DataFrame:
    """The normalised texts of distinct ``members`` (``node``, ``doc_id``)."""
    ids = members.select(F.col("doc_id").alias("own_id")).distinct()
    few = ids.count() <= SENT_TO_ALL
    chosen = docs.join(F.broadcast(ids) if few else ids, F.col("doc_id").eqNullSafe(F.col("own_id")), "left_semi")
    own = members.select(F.col("node").alias("own_node"), F.col("doc_id").alias("own_id"))
    same = (F.col("node") == F.col("own_node")) & F.col("doc_id").eqNullSafe(F.col("own_id"))
    return normalised(chosen).join(own, same, "left_semi").dropDuplicates(["node"])


def linked_groups(docs: DataFrame, sketched: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The groups (``node``, ``group``) of the texts of ``docs`` (``doc_id``, ``text``) that are linked to
    others. Texts of crowded sketches are picked out once, for all later comparisons."""
    members = sketch_members(sketched).checkpoint()
    links = link_blocks(normalised(docs), dealt_blocks(members), least).checkpoint()
    crowded = members.where(F.col("texts") > BLOCK)
    if crowded.isEmpty():
        return connected_groups(links)
    texts = texts_of(crowded.select("member.*").distinct(), docs).checkpoint()
    links = links.unionByName(link_blocks(texts, blocks_with_hubs(crowded, links), least, link_hub)).checkpoint()
    groups = connected_groups(links)

    split = split_sketches(crowded.select("key", "member"), groups).checkpoint()
    if split.isEmpty():
        return groups
    apart = split.select(F.col("member.node").alias("node"), "group").distinct()
    near = texts_near_other_groups(texts.join(apart, "node"), least)
    remaining = split.select("key", "member").join(near, F.col("member.node") == F.col("node"), "left_semi")
    further = link_blocks(texts, blocks_of_all_pairs(split_sketches(remaining, groups)), least).checkpoint()
    return groups if further.isEmpty() else connected_groups(links.unionByName(further))


def near_copy_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least: float = SIMILARITY,
    sketches: int = SKETCHES,
) -> DataFrame:
    """One row per document: ``doc_id``, ``group`` (the same for all documents that are linked
    through texts of at least the given similarity), ``keep_id`` (the least id of the group)
    and ``kept`` (whether that is this row's id).

    Texts that differ only in white space are equal. Null and empty texts are near no other:
    their group is null and they are kept. So are rows without an id. Rows that share id and
    text are one document. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    has_words = F.col("text").rlike(r"\S")
    with_text = rows.where(has_words)
    sketched = sketched_texts(normalised(with_text), sketches).checkpoint()
    groups = linked_groups(with_text, sketched, least).withColumnRenamed("node", "linked")
    grouped = (
        sketched.select("doc_id", "node")
        .join(groups, F.col("node") == F.col("linked"), "left")
        .select("doc_id", F.coalesce("group", "node").alias("group"))
        .checkpoint()
    )
    leaders = grouped.groupBy("group").agg(F.min("doc_id").alias("keep_id"))
    with_leader = grouped.join(leaders, "group").select("doc_id", "group", "keep_id")
    alone = rows.where(~has_words).select(
        "doc_id", F.lit(None).cast("long").alias("group"), F.col("doc_id").alias("keep_id")
    )
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True))
    return with_leader.unionByName(alone).withColumn("kept", kept)


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The input with one document of each group of near copies, columns unchanged. Rows that share
    an id go only if all of their texts are to go."""
    groups = near_copy_groups(docs, id_column, text_column, **options)
    dropped = groups.groupBy(F.col("doc_id").alias("__dropped")).agg(F.bool_or("kept").alias("kept")).where("not kept")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"))
    return rows.join(dropped, F.col("id") == F.col("__dropped"), "left_anti").select("row.*")
