"""The trie of all beginnings of conversations.

Conversations that start with the same turns share the nodes of those turns. Most nodes belong to one
conversation only, and a count-min sketch of the beginnings proves that of nearly all of them: what it
counts once occurs once, and so does all that follows. Such tails become rows where they are read.
Only beginnings that may be shared are shuffled and grouped exactly.

A beginning is known by 128 bits, a polynomial in the hashes of its turns. Two parts of a conversation
can be hashed apart and joined, so one of any length is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096  # conversation ids that are written together
BATCH = 10_000
SKETCH_ROWS = 2
CELLS_PER_TURN = 8
MOST_CELLS = 2**24  # in each row of the sketch: one byte in a task, one bit in the finished sketch
PART = 2**16  # cells of the sketch that are merged at once
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MASK = 2**64 - 1
ODD = np.uint64(0x9E3779B97F4A7C15)

NODE = ["depth", "high", "low"]
SCREENED = "conv_id long, depth long, high long, low long, above_high long, above_low long, bytes long, last boolean, tail_from long"


def follow(state: tuple, conv: int, first: int, second: int) -> tuple:
    """The state (conversation, depth, high, low) after one more turn."""
    before = state[1:] if state[0] == conv else (0, 0, 0)
    return conv, before[0] + 1, (before[1] * FACTORS[0] + first) & MASK, (before[2] * FACTORS[1] + second) & MASK


def joined_states(before: tuple, after: tuple) -> tuple:
    """The state over two parts of a conversation, from that over each part alone."""
    conv, turns, *own = after
    lanes = [(b * pow(f, turns, MASK + 1) + o) & MASK for b, f, o in zip(before[2:], FACTORS, own, strict=True)]
    return conv, before[1] + turns, *lanes


def turns_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def beginnings(turns: DataFrame) -> DataFrame:
    """Each turn's ``depth``, the node of the beginning that it ends (``high``, ``low``), the node above, the
    ``bytes`` of its text and whether it is the ``last`` of its conversation.

    All turns are range-sorted by conversation, so a long conversation lies in several tasks one after the other. One row per
    task, on its first and last conversation, tells where the next task goes on.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = ["conv_id", "at", "first", "second"]
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("at"),
        F.xxhash64(F.lit(1), role, text).alias("first"), F.xxhash64(F.lit(2), role, text).alias("second"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    placed = known.repartitionByRange(*order).sortWithinPartitions(*order).drop("at").checkpoint()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, opening = (None, 0, 0, 0), None
        for conv, first, second, _ in turns_in(batches):
            state = follow(state, conv, first, second)
            opening = conv if opening is None else opening
        if opening is not None:
            found = (TaskContext.get().partitionId(), opening, state[0], state[1], str(state[2]), str(state[3]))
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in found], names=["task", "opening", "closing", "turns", "high", "low"])

    schema = "task long, opening long, closing long, turns long, high string, low string"
    parts = sorted(placed.mapInArrow(summarise, schema).collect())
    starts, state = {}, (None, 0, 0, 0)
    for part, following in zip(parts, [*parts[1:], None], strict=False):
        starts[part.task] = (state, following.opening if following else None)
        own = (part.closing, part.turns, int(part.high), int(part.low))
        state = joined_states(state, own) if state[0] == part.opening == part.closing else own

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, following = starts.get(TaskContext.get().partitionId(), ((None, 0, 0, 0), None))
        rows, waiting = [], None
        for conv, first, second, size in turns_in(batches):
            if waiting:
                rows.append((*waiting, waiting[0] != conv))
            if len(rows) >= BATCH:
                yield numbered(rows)
                rows = []
            above = state[2:] if state[0] == conv else (0, 0)
            state = follow(state, conv, first, second)
            waiting = (*state, *above, size)
        if waiting:
            rows.append((*waiting, waiting[0] != following))
        yield numbered(rows)

    return placed.mapInArrow(number, SCREENED.replace(", tail_from long", ""))


def numbered(rows: list[tuple]) -> pa.RecordBatch:
    conv, depth, *lanes, size, last = zip(*rows, strict=True) if rows else [()] * 8
    signed = [pa.array(np.array(lane, np.uint64).view(np.int64)) for lane in lanes]
    columns = [pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), *signed, pa.array(size, pa.int64()), pa.array(last, pa.bool_())]
    return pa.RecordBatch.from_arrays(columns, names=["conv_id", *NODE, "above_high", "above_low", "bytes", "last"])


def cells(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The cell of every beginning in each row of the sketch."""
    high, low = (batch.column(name).to_numpy().view(np.uint64) for name in ("high", "low"))
    for row in range(SKETCH_ROWS):
        mixed = (high + np.uint64(row) * low) * ODD
        yield (mixed >> np.uint64(64 - (width.bit_length() - 1))).astype(np.int64)


def crowded_cells(found: DataFrame, width: int) -> np.ndarray:
    """For each cell of the sketch, whether it counts more than one beginning. One bit per cell comes to the driver."""
    part = min(PART, width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((SKETCH_ROWS, width), np.uint8)
        for batch in batches:
            for own, at in zip(counters, cells(batch, width), strict=True):
                places, times = np.unique(at, return_counts=True)
                own[places] = np.minimum(own[places] + times, 2)
        parts = counters.reshape(-1, part)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[k].tobytes() for k in used], pa.binary())], names=["part", "counters"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[k] = np.minimum(sums.get(k, 0) + np.frombuffer(own, np.uint8), 2)
        bits = [np.packbits(own > 1).tobytes() for own in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(bits, pa.binary())], names=["part", "crowded"])

    counted = found.select("high", "low").mapInArrow(count, "part long, counters binary")
    crowded = np.zeros((SKETCH_ROWS * width // part, part), bool)
    for k, bits in counted.repartition("part").mapInArrow(merge, "part long, crowded binary").collect():
        crowded[k] = np.unpackbits(np.frombuffer(bits, np.uint8))[:part]
    return crowded.reshape(SKETCH_ROWS, width)


def screened(found: DataFrame, most_cells: int) -> DataFrame:
    """Adds ``tail_from``: where a beginning is surely of one conversation only, the depth from which that is known; else null."""
    width = 2**8
    turns = found.count()
    while width < min(CELLS_PER_TURN * turns, most_cells):
        width *= 2
    crowded = np.packbits(crowded_cells(found, width), axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = (None, None, None)  # the last row's conversation, depth and tail
        for batch in batches:
            alone = np.zeros(batch.num_rows, bool)
            for own, at in zip(crowded, cells(batch, width), strict=True):
                alone |= (own[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 0
            tails = []
            for conv, depth, proved in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), alone.tolist(), strict=True):
                follows = before[2] is not None and before[:2] == (conv, depth - 1)
                before = (conv, depth, before[2] if follows else depth if proved else None)
                tails.append(before[2])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tails, pa.int64())], names=[*batch.schema.names, "tail_from"])

    return found.sortWithinPartitions("conv_id", "depth").mapInArrow(run, SCREENED)


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """For each node, SHA-256 over the ids of the conversations that end there, in ascending order and
    joined by commas. The ids come to a task as sorted texts of one block each, one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *own, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own != node:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = own, hashlib.sha256(text.encode())
                else:
                    digest.update(f",{text}".encode())
            yield rows(done)
        yield rows([(*node, digest.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        names = ["end_depth", "end_high", "end_low", "ends_sha256"]
        return pa.RecordBatch.from_pylist([dict(zip(names, own, strict=True)) for own in done], pa.schema(
            [(name, pa.int64()) for name in names[:3]] + [(names[3], pa.string())]
        ))

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(ids.alias("ids"))
    placed = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return placed.select(*NODE, "ids").mapInArrow(run, "end_depth long, end_high long, end_low long, ends_sha256 string")


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None, most_cells: int = MOST_CELLS) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the least conversation that starts with the node's turns, ``depth`` their number,
    ``parent_conv_id`` the parent's ``conv_id`` (null for the root), ``n_convs`` the number of those
    conversations, ``n_children`` and ``n_leaves`` count nodes just below and childless ones in the
    subtree, itself included. ``saved_tokens`` sums over the subtree the UTF-8 bytes of each node's last text,
    times the conversations but one: what storing each node once saves. ``ends_sha256`` digests the ids of
    the conversations that end here (see ``digests_of_ends``).

    Turns are ordered by ``turn``, null first; ties have a fixed order by content. Repeated rows are turns of their own.
    A null role or text is empty. Rows without a conversation id belong to none and are left out.
    ``without_turns`` has the ids (``conv_id``) of further conversations, which are at the root only. No
    conversations give no rows.
    """
    found = beginnings(turns).checkpoint()
    known = screened(found, most_cells).checkpoint()
    nothing = [F.lit(0).cast("long").alias(name) for name in ("depth", "high", "low", "above_high", "above_low", "bytes")]
    roots = found.where("depth = 1").select("conv_id", *nothing, F.lit(False).alias("last"))
    if without_turns is not None:
        ids = without_turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        roots = roots.unionByName(ids.select("conv_id", *nothing, F.lit(True).alias("last")))
    shared = known.where("tail_from is null").drop("tail_from").unionByName(roots)
    tails = known.where("tail_from is not null")
    firsts = tails.where("depth = tail_from")

    above = [(F.col("depth") - 1).alias("up_depth"), F.col("above_high").alias("up_high"), F.col("above_low").alias("up_low")]
    is_above = (F.col("depth") == F.col("up_depth")) & (F.col("high") == F.col("up_high")) & (F.col("low") == F.col("up_low"))
    grouped = shared.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.max("above_high").alias("above_high"), F.max("above_low").alias("above_low"),
    ).checkpoint()
    children = grouped.select(*above).unionByName(firsts.select(*above)).groupBy("up_depth", "up_high", "up_low").agg(F.count("*").alias("n_children"))
    nodes = grouped.join(children, is_above, "left").select(*grouped.columns, F.coalesce("n_children", F.lit(0)).alias("n_children")).checkpoint()

    # A node's saving and a leaf are credited to one conversation, and so to all beginnings of that.
    credits = nodes.select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saving"), (F.col("n_children") == 0).cast("long").alias("leaf")
    ).unionByName(tails.where("last").select("conv_id", "depth", F.lit(0).cast("long").alias("saving"), F.lit(1).cast("long").alias("leaf")))
    none = F.lit(None).cast("long")
    credited = shared.select("conv_id", *NODE, F.lit(0).cast("long").alias("saving"), F.lit(0).cast("long").alias("leaf")).unionByName(
        credits.select("conv_id", "depth", none.alias("high"), none.alias("low"), "saving", "leaf")
    )
    deeper = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    below = credited.select(
        *NODE, F.sum("saving").over(deeper).alias("saved_tokens"), F.sum("leaf").over(deeper).alias("n_leaves")
    ).where("high is not null")
    sums = below.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    parents = nodes.select(*[F.col(a).alias(b) for a, b in zip(NODE, ("p_depth", "p_high", "p_low"), strict=True)], F.col("conv_id").alias("parent_conv_id"))
    is_parent = (F.col("depth") - 1 == F.col("p_depth")) & (F.col("above_high") == F.col("p_high")) & (F.col("above_low") == F.col("p_low"))
    ended = digests_of_ends(shared.where("last").select("conv_id", *NODE))
    is_end = (F.col("depth") == F.col("end_depth")) & (F.col("high") == F.col("end_high")) & (F.col("low") == F.col("end_low"))
    exact = nodes.join(sums, NODE).join(ended, is_end, "left").join(parents, is_parent, "left")

    own_end = F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(""), 256)
    single = {"n_convs": F.lit(1), "n_children": (~F.col("last")).cast("long"), "n_leaves": F.lit(1), "saved_tokens": F.lit(0)}
    alone = tails.select("*", *[value.cast("long").alias(name) for name, value in single.items()], own_end.alias("ends_sha256"))
    hung = alone.where("depth = tail_from").join(parents, is_parent, "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id"))
    rest = alone.where("depth > tail_from").withColumn("parent_conv_id", F.col("conv_id"))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return exact.select(*columns, ends).unionByName(hung.select(*columns, "ends_sha256")).unionByName(rest.select(*columns, "ends_sha256"))
